"""Column expressions over establishment ids (CNPJ) and activity codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.functions.util import as_col

ID_LENGTH = 14
ROOT_LENGTH = 8


def digits_only(c) -> Column:
    """Keep the ASCII digits 0-9 of a string; NULL stays NULL."""
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def id_key(c="cnpj") -> Column:
    """Join key of an id: its ASCII digits, whatever their number."""
    return digits_only(c)


def is_full_id(key) -> Column:
    """True when a key has exactly 14 digits."""
    return F.coalesce(F.length(as_col(key)) == ID_LENGTH, F.lit(False))


def id_root(key) -> Column:
    """First 8 digits of a 14-digit key (the company group); NULL otherwise."""
    k = as_col(key)
    return F.when(is_full_id(k), F.substring(k, 1, ROOT_LENGTH))


def blank_to_null(c) -> Column:
    """NULL for NULL or empty strings."""
    col = as_col(c)
    return F.when(col != "", col)


def division_number(code="cnae_principal") -> Column:
    """The activity division as an int: the code's first two characters when both are
    ASCII digits, otherwise NULL."""
    head = F.substring(as_col(code), 1, 2)
    return F.when(head.rlike("^[0-9]{2}$"), head.cast("int"))

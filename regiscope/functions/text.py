"""Text folding for case- and accent-insensitive comparison.

Folding follows Unicode compatibility decomposition (NFKD), removes combining
marks and lower-cases. NFKD runs on the JVM through ICU4J, which ships with
Spark, so folding stays inside the executors' generated code path and never
round-trips through Python. ASCII-only values skip the decomposition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.functions.util import as_col

_NON_ASCII = "[^\\x00-\\x7F]"
_MARKS = "\\p{M}+"
_EDGE_SPACE = "^[\\s\\p{Z}]+|[\\s\\p{Z}]+$"
_SPACE_RUN = "[\\s\\p{Z}]+"


def nfkd(c) -> Column:
    """Unicode compatibility decomposition of a string column (NULL stays NULL)."""
    col = as_col(c)
    decomposed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), col, F.lit(True)
    )
    return F.when(col.rlike(_NON_ASCII), decomposed).otherwise(col)


def strip_marks(c) -> Column:
    """NFKD and removal of every combining mark."""
    return F.regexp_replace(nfkd(c), _MARKS, "")


def fold(c) -> Column:
    """NFKD, combining marks removed, lower case. White space is left as it is."""
    return F.lower(strip_marks(c))


def trim_space(c) -> Column:
    """Remove surrounding white space of any kind (tabs and no-break spaces too)."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def fold_label(c) -> Column:
    """Fold and trim: the form used to compare labels such as levels and statuses."""
    return trim_space(fold(c))


def fold_name(c) -> Column:
    """Fold, make each run of white space one space and trim: the form used to
    compare company names."""
    return trim_space(F.regexp_replace(fold(c), _SPACE_RUN, " "))


def is_present(c) -> Column:
    """True when a value is not NULL and not empty once surrounding blanks are trimmed."""
    return F.coalesce(trim_space(as_col(c)) != "", F.lit(False))

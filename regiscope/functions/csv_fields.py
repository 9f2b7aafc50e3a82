"""Splitting raw CSV lines into fields with column expressions.

Downloaded lists arrive as text lines whose layout differs per file. A field
boundary is a separator outside double quotes, read from left to right; a quote
that is never closed reaches to the end of the line. A quoted field loses its
enclosing quotes and a doubled quote inside it becomes one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.functions.util import as_col

BOM = "\ufeff"


def _field(sep: str) -> str:
    """A separator and the field after it; the possessive groups never go back, so long lines take linear time."""
    return f'{sep}((?:[^{sep}"]++|"[^"]*+(?:"|$))*+)'


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.rlike('(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line, sep) -> Column:
    """Split a line into unquoted fields; ``sep`` is a column holding ';' or ','."""
    text = as_col(line)
    separator = as_col(sep)
    marked = F.concat(separator, text)
    parts = F.when(separator == ";", F.regexp_extract_all(marked, F.lit(_field(";")), F.lit(1))).otherwise(
        F.regexp_extract_all(marked, F.lit(_field(",")), F.lit(1)))
    return F.transform(parts, unquote)


def header_text(line) -> Column:
    """A header line without its leading byte-order mark."""
    return F.regexp_replace(as_col(line), "^" + BOM, "")


def separator_of(header) -> Column:
    """';' when the header holds one, otherwise ','."""
    return F.when(as_col(header).contains(";"), F.lit(";")).otherwise(F.lit(","))

"""Parsing catalogue measurements typed by people.

Values mostly use a decimal comma (``12,5``) but also dots, thousands dots,
units and placeholders.  The silver rule is: remove edge white space, turn
every comma into a dot and accept only a plain decimal numeral (optional
sign, digits with at most one dot, at least one digit).  Anything else is
NULL, never an error, so a bad cell cannot fail a load.

All of it is built from JVM expressions (regex match and cast), so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with at most one dot and
# at least one digit on some side of it.
PLAIN_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Leading or trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def _as_col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_edges(column: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_as_col(column), EDGE_SPACE, "")


def parse_decimal(
    column: Column | str,
    decimal: str = ",",
    thousands: str | None = None,
    dtype: str = "float",
) -> Column:
    """Parse a decimal-comma numeral into ``dtype``; NULL when unreadable.

    ``thousands`` names a grouping character deleted first (opt in: with
    ``thousands='.'`` the text ``'1.234,5'`` gives 1234.5 but ``'12.5'``
    gives 125).
    """
    text = strip_edges(column)
    if thousands:
        text = F.replace(text, F.lit(thousands), F.lit(""))
    if decimal != ".":
        text = F.replace(text, F.lit(decimal), F.lit("."))
    return F.when(text.rlike(PLAIN_NUMERAL), text.try_cast(dtype)).cast(dtype)


def round_half_away(column: Column | str, scale: int = 1) -> Column:
    """Round a 32-bit float half away from zero, judged on its exact value.

    Spark rounds the exact binary value, so ``0.35f`` (0.34999999...) gives
    0.3 while ``0.25f`` gives 0.3 and ``2.45f`` gives 2.5.  The result stays
    a 32-bit float.
    """
    return F.round(_as_col(column).try_cast("float"), scale).cast("float")

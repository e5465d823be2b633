"""Text helpers: column-name slugs and text normal forms.

``slugify`` is applied to column names (schema metadata, a handful of
strings) on the driver.  When a report needs the slug or the case-folded
form of a data value, the pandas UDFs below run the same small helper on
executors, batch by batch; callers apply them after a ``distinct`` so each
distinct value is converted once.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_NON_ALNUM = re.compile(r"[^a-z0-9]+")
_SPACE_RUN = re.compile(r"\s+")


def slugify(name: str, sep: str = "_") -> str:
    """Lower-case ASCII slug of ``name``.

    Unicode NFKD decomposition, combining marks dropped, lower case, every
    run of characters other than ``a-z0-9`` replaced by one ``sep``, and
    ``sep`` trimmed from both ends.  ``'Peso Líquido (kg)'`` gives
    ``'peso_liquido_kg'``.  Slugging a slug returns it unchanged.
    """
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _NON_ALNUM.sub(sep, stripped.lower()).strip(sep)


def fold_text(value: str) -> str:
    """Unicode default case folding with edge white space removed."""
    return value.strip().casefold()


def normal_spacing_fold(value: str) -> str:
    """Case-folded text, edge white space removed, inner runs of white
    space replaced by one space."""
    return _SPACE_RUN.sub(" ", value.casefold().strip())


@pandas_udf(StringType())
def _slug_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else slugify(v))


@pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text(v))


@pandas_udf(StringType())
def _normal_spacing_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else normal_spacing_fold(v))


def slug_col(column: Column | str) -> Column:
    """Column expression: ``slugify`` of each value."""
    return _slug_udf(F.col(column) if isinstance(column, str) else column)


def fold_col(column: Column | str) -> Column:
    """Column expression: trimmed, case-folded value."""
    return _fold_udf(F.col(column) if isinstance(column, str) else column)


def normal_spacing_col(column: Column | str) -> Column:
    """Column expression: case-folded value with white space normalised."""
    return _normal_spacing_udf(F.col(column) if isinstance(column, str) else column)

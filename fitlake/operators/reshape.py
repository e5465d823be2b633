"""Reshaping operators: exploding packed lists and widening attribute rows."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(column: str | Column, sep: str = "|") -> Column:
    """Split text at every literal ``sep``; empty tokens are kept,
    including a trailing one, and an empty text gives one empty token."""
    col = F.col(column) if isinstance(column, str) else column
    return F.split(col, re.escape(sep), -1)


def explode_delimited(
    df: DataFrame, column: str, sep: str = "|", keep_null: bool = False, out: str | None = None
) -> DataFrame:
    """One row per token of a ``sep``-delimited column, under the same name
    (or ``out``).  Tokens are kept exactly: spaces, repeats and empty
    tokens stay.  A NULL list drops the row unless ``keep_null``."""
    explode = F.explode_outer if keep_null else F.explode
    return df.withColumn(out or column, explode(split_tokens(column, sep)))


def attribute_names(df: DataFrame, name_col: str) -> list[str]:
    """The distinct non-NULL attribute names, sorted.  Names are schema, not
    data: each becomes a column, and they do not grow with the catalogue."""
    rows = df.where(F.col(name_col).isNotNull()).select(name_col).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_attributes(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    columns: Mapping[str, str],
    pick: str = "min",
) -> DataFrame:
    """Widen (keys, name, value) rows to one row per key tuple.

    ``columns`` maps an attribute name to its output column, in output
    order.  A cell holds the smallest non-NULL value of that name for the
    key (``pick='min'``, repeatable) or an arbitrary one (``pick='first'``).
    Every key tuple gets a row, NULL keys included (grouping treats NULLs
    as equal), even when none of its rows names an attribute.

    This is one hash/sort aggregate with a conditional aggregate per
    column: partial aggregation runs map-side, so a product with many
    lines does not ship them all through the shuffle.
    """
    name = F.col(name_col)
    value = F.col(value_col)
    aggs = []
    for attribute, out in columns.items():
        cell = F.when(name == F.lit(attribute), value)
        if pick == "min":
            agg = F.min(cell)
        elif pick == "first":
            agg = F.first(cell, ignorenulls=True)
        else:
            raise ValueError(f"unknown pick: {pick!r}")
        aggs.append(agg.alias(out))
    if not aggs:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*aggs)

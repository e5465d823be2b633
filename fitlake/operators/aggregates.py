"""Aggregation operators: latest row per key, distinct counts, maxima and
top-k reports.

All of them are hash or sort aggregates with partial (map-side)
aggregation, so a hot key is pre-combined in every task before the
shuffle.  Top-k never sorts the whole input into one partition: the k-th
value is found with a distributed take-ordered, and ranks are computed on
a table of at most k distinct metric values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """One row per key tuple (NULLs equal): the row with the greatest
    ``order_by`` tuple; remaining ties go to the greatest other columns.
    Output keeps ``df``'s columns and order."""
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"__v_{c}") for c in rest]
    best = F.max(F.struct(*fields)).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"__best.__v_{c}").alias(c) for c in df.columns])


def count_distinct_by(
    df: DataFrame, by: Sequence[str], of: str | Sequence[str], out: str
) -> DataFrame:
    """Exact distinct count of ``of`` (a column or a tuple of columns; a
    tuple with any NULL is skipped) per ``by`` group.  Groups whose values
    are all NULL stay, with 0."""
    cols = [of] if isinstance(of, str) else list(of)
    return df.groupBy(*by).agg(F.count_distinct(*[F.col(c) for c in cols]).alias(out))


def column_maxima(df: DataFrame, columns: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """One row with the maximum of every column taken independently (the
    values may come from different rows).  Empty input gives a NULL row."""
    names = list(aliases or columns)
    return df.agg(*[F.max(c).alias(n) for c, n in zip(columns, names)])


def top_one(df: DataFrame, metric: str, tie_break: Sequence[Column]) -> DataFrame:
    """The single row with the greatest ``metric``; ties broken by
    ``tie_break`` (ascending expressions).  A distributed take-ordered,
    no global sort.  Empty input gives no row."""
    return df.orderBy(F.col(metric).desc(), *tie_break).limit(1)


def top_k_with_ties(df: DataFrame, metric: str, k: int, rank_col: str = "posicao") -> DataFrame:
    """Rows whose rank is at most ``k``, every row tied at the boundary
    included; ``rank_col`` = 1 + number of rows with a strictly greater
    metric.

    The boundary value comes from a take-ordered of k values (each task
    keeps only k), applied as a scalar subquery.  Ranks are computed on the
    histogram of kept metric values, which has at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    boundary = df.select(metric).orderBy(F.col(metric).desc()).limit(k).agg(F.min(metric)).scalar()
    kept = df.where(F.col(metric) >= boundary)
    hist = kept.groupBy(metric).agg(F.count(F.lit(1)).alias("__n"))
    above = F.sum("__n").over(
        Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.select(metric, (F.coalesce(above, F.lit(0)) + 1).cast("bigint").alias(rank_col))
    return kept.join(F.broadcast(ranks), metric)

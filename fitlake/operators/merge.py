"""Keyed upsert (merge) without a transactional table format.

Source rows win over target rows (update), keys only in the source are
inserted, keys only in the target are kept (or dropped with
``delete_missing``).  The plain merge is the target rows whose key the
source lacks (an anti join on the keys) plus the source.  With
``only_newer`` a target row is replaced only by a source row later in
``order_by``, which makes the result independent of how the input was
batched; that merge unions both sides and keeps the latest row per key.

Keys compare with NULL equal to NULL, so a row with a NULL key field is
updated like any other instead of being inserted again on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.operators.aggregates import latest_per_key


class DuplicateKeyError(ValueError):
    """The source holds a key more than once and the merge is strict."""


def _key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"__k_{k}") for k in keys])


def _null_safe_on(left: DataFrame, key_set: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(key_set[f"__k_{k}"])
        cond = part if cond is None else cond & part
    return cond


def duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples that occur on more than one source row, with their count."""
    return source.groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas")).where("linhas > 1")


def dedupe_source(
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (),
    on_duplicate: str = "latest",
) -> DataFrame:
    """One source row per key: the greatest ``order_by``, then the greatest
    remaining columns.  ``on_duplicate='error'`` raises instead (this runs a
    job to look for duplicates); ``'absent'`` states that the source has one
    row per key already and saves the grouping."""
    if on_duplicate == "absent":
        return source
    if on_duplicate == "error":
        dup = duplicate_keys(source, keys).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"source key occurs more than once: {dup[0].asDict()}")
        return source
    if on_duplicate != "latest":
        raise ValueError(f"unknown on_duplicate: {on_duplicate!r}")
    return latest_per_key(source, keys, order_by)


def without_keys(target: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``target`` whose key no row of ``gone`` has."""
    present = _key_set(gone, keys)
    return target.join(present, _null_safe_on(target, present, keys), "left_anti")


def with_keys(target: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``target`` whose key some row of ``wanted`` has."""
    present = _key_set(wanted, keys)
    return target.join(present, _null_safe_on(target, present, keys), "left_semi")


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    on_duplicate: str = "latest",
    delete_missing: bool = False,
    only_newer: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``; returns the new snapshot.

    A missing target (``None``) counts as empty.  The source is first
    reduced to one row per key (greatest ``order_by``), then to the
    target's columns.  ``only_newer`` requires the ``order_by`` columns in
    the target too.
    """
    src = dedupe_source(source, keys, order_by, on_duplicate)
    if target is None:
        return src
    src = src.select(*target.columns)
    if only_newer:
        if not order_by:
            raise ValueError("only_newer needs order_by")
        tgt = target
        if delete_missing:
            present = _key_set(src, keys)
            tgt = tgt.join(present, _null_safe_on(tgt, present, keys), "left_semi")
        side = "__side"
        both = tgt.withColumn(side, F.lit(0)).unionByName(src.withColumn(side, F.lit(1)))
        return latest_per_key(both, keys, [*order_by, side]).drop(side)
    if delete_missing:
        # Every kept key is in the source, and the source wins: the new
        # snapshot is the (de-duplicated) source itself.
        return src
    return without_keys(target, src, keys).unionByName(src)

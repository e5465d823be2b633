"""Mixing sources to target weights by Poisson replication.

A source that should make up a given share of the mix gets a repetition
rate: its target size over its present size.  Each document is then repeated
a random number of times, drawn from a Poisson distribution with that mean.
The draw inverts the distribution at a number made from the document's id
and a seed, so it needs no coordination, and reruns and lost executors give
the same mix.  The copies are dealt over the partitions and ordered by hash,
which shuffles the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

from fitlake.llm.common import mixed, small_side, stored

#: Largest mean inverted at once; a larger one is a sum of such draws.
STEP = 64.0


def poisson_counts(rates: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One Poisson draw for each rate, fixed by the 64-bit seed beside it."""
    counts = np.zeros(len(rates), dtype=np.int64)
    left, draw = np.maximum(rates, 0.0), 0
    while (open_ := left > 0).any():
        draw += 1
        rate = np.minimum(left, STEP)
        uniform = (mixed(seeds + np.uint64(draw) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) / 2.0**53
        chance = np.exp(-rate)
        below, k = chance.copy(), 0
        while (more := open_ & (uniform >= below) & (chance > 0)).any():
            k += 1
            counts[more] += 1
            chance = chance * rate / k
            below = below + chance
        left = left - rate
    return counts


@arrow_udf(IntegerType())
def _copies(rates: pa.Array, seeds: pa.Array) -> pa.Array:
    counts = poisson_counts(rates.to_numpy(zero_copy_only=False), seeds.to_numpy(zero_copy_only=False).view(np.uint64))
    return pa.array(counts.astype(np.int32))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = 7,
    source: str = "source", copy: str | None = "copy",
) -> DataFrame:
    """Repeat the rows of ``docs`` (doc_id, ``source``) so that sources reach
    their target shares of about ``size`` times the number of rows.

    ``weights`` gives each source's share before scaling to a sum of one;
    sources that it leaves out are dropped, and without it all sources weigh
    the same.  Rows without a source count as one source, which only equal
    weights include.  The column ``copy`` numbers a row's copies from 1
    (replacing one of that name); None leaves it out.  Rows that repeat a
    doc_id are repeated alike.  Other columns are kept."""
    counts = stored(docs.groupBy(F.col(source).alias("__source")).agg(F.count("*").alias("__rows")))
    if weights is None:
        target = counts.withColumn("__weight", F.lit(1.0))
    else:
        rows = [(k, float(v)) for k, v in weights.items() if v > 0]
        target = counts.join(docs.sparkSession.createDataFrame(rows, "__source string, __weight double"), "__source")
    sums = target.agg(F.sum("__weight").alias("weight")).first()
    total = counts.agg(F.sum("__rows")).first()[0] or 0
    rates = stored(
        target.select("__source", (F.col("__weight") / (sums["weight"] or 1.0) * size * total / F.col("__rows")).alias("__rate"))
    )
    rated = docs.join(small_side(rates), docs[source].eqNullSafe(F.col("__source"))).drop("__source")
    drawn = rated.withColumn("__n", _copies("__rate", F.xxhash64("doc_id", F.lit(seed)))).where("__n > 0")
    name = copy or "__copy"
    copied = drawn.drop(name).withColumn(name, F.explode(F.sequence(F.lit(1), F.col("__n"))))
    mixed_rows = copied.withColumn("__order", F.xxhash64("doc_id", name, F.lit(seed + 1)))
    out = [c for c in docs.columns if c != copy] + ([copy] if copy else [])
    return mixed_rows.repartition("__order").sortWithinPartitions("__order").select(*out)

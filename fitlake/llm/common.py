"""Helpers that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fitlake.session import checkpoint_root

#: Rows up to which a narrow table (keys and a few numbers) is broadcast.
BROADCAST_ROWS = 1_000_000
#: Bytes of a batch that goes to a Python worker.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    a lost executor costs a reread and nothing is computed twice."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting what its session sends to Python at once to a
    few megabytes.  A limit by rows alone does not bound memory where texts
    are long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name on shared storage that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (narrow rows, already stored) marked for broadcast if it has at
    most ``max_rows`` rows; beyond that Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= max_rows else df


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL gives an empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


class WordHashes(dict):
    """64-bit hashes of words, remembered for short words up to a fixed
    number of entries so that memory stays bounded."""

    def __init__(self, entries: int = 60_000):
        super().__init__()
        self.entries = entries

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.entries:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values whose every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def key_splits(df: DataFrame, key: str, shards: int, per_shard: int = 50) -> list[int]:
    """Boundaries that cut the integer column ``key`` into ``shards`` ranges
    of about equal row counts.

    They come from the keys whose hash falls in a fixed class, about
    ``per_shard`` for each range, so the same rows give the same boundaries
    however they are partitioned."""
    if shards <= 1:
        return []
    keys = df.select(key).where(F.col(key).isNotNull())
    every = max(1, keys.count() // (shards * per_shard))
    sample = sorted(r[0] for r in keys.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).distinct().collect())
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []


def range_of(key: Column, splits: list[int]) -> Column:
    """The number of the range of ``key``; NULL lies in the first."""
    if not splits:
        return F.lit(0)

    @pandas_udf("int")
    def number(keys):
        import pandas as pd

        known = keys.notna()
        out = np.zeros(len(keys), dtype=np.int32)
        out[known.to_numpy()] = np.searchsorted(splits, keys[known].astype("int64").to_numpy(), side="right")
        return pd.Series(out)

    return number(key.cast("long"))


def in_key_order(df: DataFrame, key: str, splits: list[int], *ties: Column) -> DataFrame:
    """``df`` with the column ``shard``, one partition for each range of
    ``key``, each sorted by ``key`` and then ``ties``."""
    numbered = df.withColumn("shard", range_of(F.col(key), splits))
    return numbered.repartitionById(len(splits) + 1, F.col("shard")).sortWithinPartitions(
        "shard", F.col(key).asc_nulls_first(), *ties
    )


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterable[pa.RecordBatch]:
    """Record batches of at most ``size`` of the given rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

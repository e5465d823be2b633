"""Near-duplicate texts by one-permutation MinHash.

Every text becomes the set of its five-word shingles.  One hash pass deals
the shingles over bins and keeps the smallest value of each; an empty bin
borrows the value of a randomly chosen full one (optimal densification).
Runs of bins form bands, and texts that agree on a whole band share a bucket.

A bucket yields a star: each member is compared with the smallest document
of the bucket, so pairs grow with the members, not with their square.  Pairs
that pass are confirmed on the full shingle sets.  Two members can resemble
each other without resembling the centre.  Buckets that still hold several
components are therefore searched again, between components only, and what
the sizes and sketches leave possible is confirmed in the same way.

Texts with the same shingle set count as one text throughout, so a large
group of copies costs one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import WordHashes, in_small_batches, mixed, small_side, stored, texts_of, words_of
from fitlake.operators.graph import connected_components

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 20, 6
BINS = BANDS * BAND_BINS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: A sketch keeps three bits of the smallest shingle of each of 512 bins, and
#: whether the bin has one, as planes of 8 numbers of 64 bits.
SKETCH_BINS, PLANES = 512, 4
#: Percentage points that a sketch may show below the true similarity.  Its
#: standard deviation is 1.6 in long texts; short ones fit in the bins.
NEAR_CENTRE, BETWEEN_GROUPS = 10, 5

_EDGES, _SKETCH_EDGES = ((np.arange(n, dtype=np.uint64) << np.uint64(32)) // np.uint64(n) for n in (BINS, SKETCH_BINS))
_DONORS = np.random.RandomState(20240607).randint(0, BINS, size=(2048, BINS))
_BAND_FACTORS = mixed(np.arange(1, BAND_BINS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALT = mixed(np.arange(101, 101 + BANDS, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, given the words'
    hashes; a shorter text is one shingle and an empty one has none."""
    if not len(words):
        return words
    width = min(size, len(words))
    last = len(words) - width + 1
    value = words[:last].copy()
    for k in range(1, width):
        value = value * _FACTOR + words[k : k + last]
    return np.unique(mixed(value))


def _smallest(sets: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest value in each bin, and which bins have one.  A bin is a
    range of hash values, so it is the first value at or after its start."""
    at = np.searchsorted(sets >> np.uint64(32), edges)
    full = at < np.append(at[1:], len(sets))
    return np.where(full, sets[np.minimum(at, len(sets) - 1)], EMPTY), full


def signature(sets: np.ndarray) -> np.ndarray:
    """The smallest shingle of each bin, empty bins filled from full ones."""
    values, full = _smallest(sets, _EDGES)
    empty = ~full
    for donors in _DONORS:
        if not empty.any():
            break
        take = empty & full[donors]
        values[take] = values[donors[take]]
        empty &= ~take
    values[empty] = sets[0]
    return values


def sketch_of(sets: np.ndarray) -> np.ndarray:
    """The planes of a set's sketch, one after another."""
    values, full = _smallest(sets, _SKETCH_EDGES)
    bits = [full, *(full & ((values >> np.uint64(k)) & np.uint64(1)).astype(bool) for k in range(PLANES - 1))]
    return np.packbits(np.concatenate(bits)).view(np.int64)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


_SIGNED = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64())),
        ("sketch", pa.list_(pa.int64())),
    ]
)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
            own = shingles(hashes.of(words_of(text)))
            if not len(own):
                rows.append((doc_id, 0, None, None, None))
                continue
            values = signature(own)
            bands = mixed((values.reshape(BANDS, BAND_BINS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SALT)
            rows.append((doc_id, len(own), xxhash.xxh128_digest(own.tobytes()), _signed(bands), sketch_of(own)))
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SIGNED, strict=True)], schema=_SIGNED)


_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [_signed(shingles(hashes.of(words_of(t)))) for t in texts_of(batch.column("text"))]
        yield pa.record_batch([batch.column("doc_id"), pa.array(sets, _SETS.field(1).type)], schema=_SETS)


def _possible(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow the similarity."""
    for side in "ab":
        own = docs.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("n_shingles", "sketch")))
        pairs = pairs.join(own, side)
    return pairs.where(_alike(percent, NEAR_CENTRE)).select("a", "b")


def _alike(percent: int, slack: int) -> Column:
    """Whether the sizes of two sets allow ``percent`` of similarity, and
    their sketches no more than ``slack`` less."""
    width = SKETCH_BINS // 64
    differ = (
        " | ".join(f"(a_sketch[{p * width + k}] ^ b_sketch[{p * width + k}])" for p in range(PLANES)) for k in range(width)
    )
    different = " + ".join(f"bit_count({x})" for x in differ)
    either = " + ".join(f"bit_count(a_sketch[{k}] | b_sketch[{k}])" for k in range(width))
    return F.expr(
        f"100 * least(a_n_shingles, b_n_shingles) >= {percent} * greatest(a_n_shingles, b_n_shingles)"
        f" and 100 * ({different}) <= {100 - percent + slack} * ({either})"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = texts.join(small_side(ids), "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles array<long>")
    sets = stored(sets)
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def near_text_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents whose texts are near copies.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are not
    read.  Two documents are linked when their five-word shingle sets share
    at least ``percent`` of their union.  Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (the document is that smallest one).

    NULL, empty and blank texts have no shingles and are linked with
    nothing.  Repeated rows each get the same result.  Rows without a
    doc_id are linked with nothing, have no component and are kept."""
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, same binary, bands array<long>, sketch array<long>")
    )
    copies = stored(
        signed.where("same is not null and doc_id is not null").groupBy("same")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    docs_once = signed.join(copies, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("first_id")), "doc_id").alias("text_id"),
        "bands", "sketch",
    )
    docs_once = stored(docs_once)
    single = docs_once.where("doc_id = text_id and n_shingles > 0").drop("text_id")

    banded = single.select("doc_id", F.explode("bands").alias("bucket"))
    centres = stored(
        banded.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("other")).where("b < other").drop("other")
    )
    members = stored(banded.join(centres, "bucket").select("bucket", F.col("doc_id").alias("a"), "b"))

    facts = single.drop("bands")
    stars = stored(_possible(members.where("a <> b").select("a", "b").distinct(), facts, percent))
    links = stored(_confirmed(stars, texts, percent))
    groups = stored(connected_components(links, "a", "b"))

    labelled = members.select("bucket", F.col("a").alias("node")).distinct().join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    labelled = stored(labelled)
    open_buckets = stored(
        labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    )
    rest = stored(
        labelled.join(open_buckets, "bucket").join(facts.withColumnRenamed("doc_id", "node"), "node")
    )
    left, right = (rest.select("bucket", *(F.col(c).alias(f"{s}_{c}") for c in rest.columns if c != "bucket")) for s in "ab")
    across = (
        left.join(right, (left["bucket"] == right["bucket"]) & (F.col("a_component") < F.col("b_component")) & _alike(percent, BETWEEN_GROUPS))
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
        .join(stars.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
    )
    more = stored(_confirmed(stored(across), texts, percent))
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more), "a", "b"))
    return docs_once.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "text_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "text_id"), F.lit(True)).alias("kept"),
    )


def keep_first_of_near_texts(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest doc_id.  Columns stay as they are.

    Rows that repeat a doc_id and its text are reduced to one.  Rows that
    share a doc_id but not the text are documents of their own: none is lost
    unless its own text is a near copy."""
    again = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id", F.lit(True).alias("__again")))
    own_row = F.when(F.col("__again"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id").cast("long"))
    marked = docs.join(small_side(again), "doc_id", "left").withColumn("__row", own_row)
    groups = near_text_groups(marked.select(F.col("__row").alias("doc_id"), "text"), percent)
    dropped = stored(groups.where("not kept").select(F.col("doc_id").alias("__row")).distinct())
    rest = marked.join(small_side(dropped), "__row", "left_anti")
    once = rest.where("__again").dropDuplicates(["__row"])
    return rest.where("__again is null").unionByName(once).select(*docs.columns)

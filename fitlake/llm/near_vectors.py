"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a key: the signs of its projections on fresh
random directions, one bit after another.  Vectors are sorted by that key,
so those that point the same way tend to lie close together, and each is
compared with a fixed number of followers.  Links found in any pass are
joined into components.  Equal vectors are reduced to one beforehand, since
copies would fill the windows.

The number of passes follows from the number of vectors that are compared
with one another: enough that a pair just at the threshold shares, in one of
them, a prefix short enough to fall into one window.

A window shows each vector only some of its partners, so links are counted
afterwards within the components, block against block.  Sorted runs and
components are both cut into blocks of bounded size; no task holds a whole
label or group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.llm.common import small_side, stored
from fitlake.operators.graph import connected_components

BITS = 62
BLOCK = 2048


def passes_needed(rows: int, threshold: float, window: int, recall: float = 0.999) -> int:
    """Passes after which a pair at ``threshold`` among ``rows`` vectors has
    met in a window with probability ``recall``."""
    same = 1 - math.acos(threshold) / math.pi
    together = same ** max(0.0, math.log2(max(rows, 1) / window) + 1)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(together, 0.999))))


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of one length as rows of length one, in double precision."""
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _lengths(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Row numbers for each length of vector."""
    sizes = table.column("size").to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column("size").to_numpy()
    return [np.flatnonzero(sizes == s) for s in np.unique(sizes)]


def _keys(vectors: np.ndarray, passes: int, seed: int) -> np.ndarray:
    """The sort keys of each vector, one column per pass."""
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    out = np.empty((len(vectors), passes), dtype=np.int64)
    for k in range(passes):
        directions = np.random.RandomState(seed + k).normal(size=(vectors.shape[1], BITS))
        out[:, k] = (vectors @ directions > 0) @ weights
    return out


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that each of ``n`` rows reaches by a-b links."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def near_vector_groups(
    vectors: DataFrame, threshold: float = 0.93, window: int = 64, recall: float = 0.999, seed: int = 5
) -> DataFrame:
    """Link the vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, embedding (an array of numbers) and label.
    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable by links) and
    kept (the vector is that smallest one).

    Linked with nothing are vectors without a label or vec_id, and those
    that are NULL, empty, zero or hold NULL or non-finite numbers.  Vectors
    of different length are not compared.  Rows that repeat another row
    count once and all get its result; a row without a vec_id is kept."""
    plain = vectors.select("vec_id", "embedding", "label")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    named = (
        plain.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .select("vec_id", F.xxhash64("label", F.size("embedding")).alias("space"), F.size("embedding").alias("size"), "embedding")
        .withColumn("content", F.xxhash64("space", "embedding"))
    )
    owners = stored(named.select("vec_id", "content").distinct())
    copies = owners.groupBy("content").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    # The row of the smallest vec_id stands for all copies.
    valid = stored(named.join(copies, ["content", "vec_id"]).dropDuplicates(["content", "vec_id"]))
    firsts = small_side(stored(valid.where("copies > 1").select("content", F.col("vec_id").alias("first"))))
    same = owners.join(firsts, "content").where("vec_id != first").select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    largest = valid.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, threshold, window, recall)

    def project(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                keys = np.zeros((part.num_rows, passes), dtype=np.int64)
                for rows in _lengths(part):
                    keys[rows] = _keys(_unit(part.column("embedding").take(pa.array(rows))), passes, seed)
                yield part.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    kind = valid.schema["embedding"].dataType.simpleString()
    projected = valid.select("vec_id", "space", "size", "embedding").mapInArrow(project, f"vec_id long, space long, size int, embedding {kind}, keys array<long>")
    by_key = ["round", "space", "key"]
    ordered = stored(
        projected.select("*", F.posexplode("keys").alias("round", "key")).drop("keys").repartitionByRange(*by_key)
        .sortWithinPartitions(*by_key, "vec_id").withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    ranked = ordered.withColumn("part", part).join(small_side(offsets), "part").withColumn(
        "rank", F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1)
    )
    block = F.floor(F.col("rank") / BLOCK)
    blocks = ranked.withColumn(
        "block", F.explode(F.when(F.col("rank") % BLOCK < window, F.array(block, block - 1)).otherwise(F.array(block)))
    ).select("block", "rank", "round", "space", "size", "vec_id", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        space, turn, ids = (table.column(c).to_numpy() for c in ("space", "round", "vec_id"))
        found_a, found_b = [], []
        for rows in _lengths(table):
            unit = _unit(table.column("embedding").take(pa.array(rows)))
            for k in range(1, min(window, len(rows) - 1) + 1):
                a, b = rows[:-k], rows[k:]
                near = (space[a] == space[b]) & (turn[a] == turn[b]) & (np.einsum("ij,ij->i", unit[:-k], unit[k:]) >= threshold)
                found_a.append(a[near])
                found_b.append(b[near])
        a, b = (np.concatenate(x) if x else np.zeros(0, dtype=int) for x in (found_a, found_b))
        root = _roots(len(ids), a, b)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    links = blocks.groupBy("block").applyInArrow(compare, "a long, b long")
    groups = stored(connected_components(links.unionByName(same), "a", "b"))

    grouped = valid.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    sized = stored(grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    members = grouped.join(small_side(sized), "component")
    shared = max(1, groups.count() // BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(shared))).alias("g"),
        F.when(F.col("blocks") > 1, F.least("own", "other")).otherwise(-1).alias("i"), F.greatest("own", "other").alias("j"),
        "own", "component", "space", "size", "vec_id", "content", "copies", "embedding",
    )

    def count(table: pa.Table) -> pa.Table:
        mine, component, space, ids, copies = (table.column(c).to_numpy() for c in ("own", "component", "space", "vec_id", "copies"))
        links = np.zeros(len(ids), dtype=np.int64)
        apart = mine.min() != mine.max()
        for rows in _lengths(table):
            unit = _unit(table.column("embedding").take(pa.array(rows)))
            for at in range(0, len(rows), 512):
                some = rows[at : at + 512]
                near = (unit[at : at + 512] @ unit.T >= threshold) & (component[some, None] == component[rows]) & (space[some, None] == space[rows])
                near &= ids[some, None] != ids[rows]
                if apart:
                    near &= mine[some, None] != mine[rows]
                links[some] = near @ copies[rows]
        return pa.table({"content": table.column("content"), "n_links": links})

    others = dealt.groupBy("g", "i", "j").applyInArrow(count, "content long, n_links long").groupBy("content").agg(F.sum("n_links").alias("n_links"))
    each = stored(others.join(valid.select("content", "copies"), "content").select("content", (F.col("n_links") + F.col("copies") - 1).alias("n_links")))
    counted = owners.join(small_side(each), "content").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    result = stored(counted.join(groups.withColumnRenamed("node", "vec_id"), "vec_id"))
    linkable = F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))
    mine = F.when(linkable, F.col("component"))
    return plain.join(result, "vec_id", "left").select(
        "vec_id", F.when(linkable & F.col("n_links").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
        F.coalesce(mine, "vec_id").alias("component_id"), F.coalesce(F.col("vec_id") == F.coalesce(mine, "vec_id"), F.lit(True)).alias("kept"),
    )

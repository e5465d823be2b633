"""The tree of turns that conversations share from their start.

A node is a distinct sequence of first turns; its members are the
conversations that begin with it.  Text that several members share needs to
be processed once, so each node says how many bytes its subtree saves.

Each turn gets a fixed-width id (a digest of role and text), so that a
conversation is a byte string and its prefixes at multiples of that width
are the tree's nodes.  Spark sorts these keys over all tasks, which splits
conversations that many copies share, and each task builds an adaptive radix
tree of its own run.  Nodes within one run are final.  Those that a run
shares with its neighbours lie on its first or last key; each run counts its
part of them, and Spark adds the parts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import arrow_batches, small_side, stored
from fitlake.llm.radix_tree import RadixTree

#: Bytes of a turn id.
WIDTH = 16
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = ", ".join(f"{c} long" for c in _NUMBERS) + ", ends_sha256 string, node binary, parent binary, run int, ends string"
_PARTS = pa.schema([
    *((c, pa.int64()) for c in _NUMBERS), ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()),
    ("run", pa.int32()), ("ends", pa.string()),
])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``key`` (the ids of its turns in
    order, joined) and ``sizes`` (the UTF-8 bytes of each turn's text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    written = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", "turn", F.md5(written.cast("binary")).alias("id"), F.octet_length(text).alias("size"))
    held = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "id", "size"))).alias("held"))
    keys = held.select("conv_id", F.unhex(F.array_join("held.id", "")).alias("key"), F.col("held.size").alias("sizes"))
    if conversations is None:
        return keys
    others = conversations.select("conv_id").distinct().join(keys.select("conv_id"), "conv_id", "left_anti")
    return keys.unionByName(others.select("conv_id", F.lit(b"").alias("key"), F.array().cast("array<int>").alias("sizes")))


def _common_turns(a: bytes, b: bytes) -> int:
    turns = min(len(a), len(b)) // WIDTH
    return next((k for k in range(turns) if a[WIDTH * k : WIDTH * (k + 1)] != b[WIDTH * k : WIDTH * (k + 1)]), turns)


def _shared_depths(runs: DataFrame) -> dict[int, tuple[int, int]]:
    """For each sorted run the depth down to which its first key is also that
    of the run before, and its last key that of the run after; -1 at the ends
    of the table."""

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, first, last = None, None, None
        for batch in batches:
            if batch.num_rows:
                run = batch["run"][0]
                first = batch["key"][0] if first is None else first
                last = batch["key"][-1]
        if run is not None:
            yield pa.record_batch([pa.array([v.as_py()], t) for v, t in ((run, pa.int32()), (first, pa.binary()), (last, pa.binary()))], names=["run", "first", "last"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for row in batch.to_pylist():
                same = -1 if before is None else _common_turns(before, row["first"])
                yield pa.record_batch([pa.array([row["run"]], pa.int32()), pa.array([same], pa.int32())], names=["run", "same"])
                before = row["last"]

    firsts = runs.select("run", "key").mapInArrow(ends, "run int, first binary, last binary")
    found = sorted(tuple(r) for r in firsts.coalesce(1).sortWithinPartitions("run").mapInArrow(compare, "run int, same int").collect())
    after = [same for _, same in [*found, (0, -1)][1:]]
    return {run: (same, then) for (run, same), then in zip(found, after, strict=True)}


def _digest(conv_ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def tree_of_run(rows: Iterable[tuple[int, bytes, list[int]]], before: int, after: int, run: int) -> Iterator[tuple]:
    """The nodes of one sorted run of (conv_id, key, sizes).

    A node that the run shares with the one before is new there, so here it
    counts neither as a child nor with its own text; one shared with the run
    after may still get children, so that run decides whether it is a leaf."""
    tree, first, last, count = RadixTree(), None, b"", 0
    for conv_id, key, sizes in rows:
        first = key if first is None else first
        tree.insert(key, (count, conv_id, sizes))
        last, count = key, count + 1
    if first is None:
        return
    nodes = list(tree.nodes())
    for node, above, end in reversed(nodes):
        below = [child.found for child in node.children]
        members = len(node.values) + sum(b["members"] for b in below)
        low = min([v[0] for v in node.values[:1]] + [b["low"] for b in below])
        high = max([v[0] for v in node.values[-1:]] + [b["high"] for b in below])
        conv_id = min([v[1] for v in node.values] + [b["conv_id"] for b in below])
        tops, new_tops, leaves, saved = (sum(b[k] for b in below) for k in ("tops", "new_tops", "leaves", "saved"))
        levels = []
        for depth in range(end // WIDTH, above // WIDTH, -1):
            on_first, on_last = low == 0 and depth <= before, high == count - 1 and depth <= after
            size = node.sample[2][depth - 1] if depth else 0
            leaves += not tops and not on_last
            saved += (members - (not on_first)) * size
            place = hashlib.md5((first if on_first else last)[: WIDTH * depth]).digest() if on_first or on_last else None
            levels.append((depth, new_tops, leaves, saved, place))
            tops, new_tops = 1, int(not on_first)
        node.found = {"members": members, "low": low, "high": high, "conv_id": conv_id, "tops": tops, "new_tops": new_tops,
                      "leaves": leaves, "saved": saved, "levels": levels, "parent": (None, None)}
    for node, _, end in nodes:
        (parent_conv_id, parent), found = node.found["parent"], node.found
        for depth, children, leaves, saved, place in reversed(found["levels"]):
            ends = [v[1] for v in node.values] if WIDTH * depth == end else []
            yield (
                found["conv_id"], depth, None if parent else parent_conv_id, found["members"], children, leaves, saved,
                None if place else _digest(ends), place, parent, run, ",".join(map(str, ends)) if place else None,
            )
            parent_conv_id, parent = found["conv_id"], place
        for child in node.children:
            child.found["parent"] = parent_conv_id, parent


def _digests_of_parts(parts: DataFrame) -> DataFrame:
    """The SHA-256 of each shared node's conversation ids, which its runs
    hold in order; they are read as a stream, never together."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        node, state = None, None
        for batch in batches:
            for at, ends in zip(batch["node"].to_pylist(), batch["ends"], strict=True):
                if at != node:
                    if node is not None:
                        yield node, state.hexdigest()
                    node, state = at, hashlib.sha256()
                    state.update(ends.as_py().encode())
                else:
                    state.update(b"," + ends.as_py().encode())
        if node is not None:
            yield node, state.hexdigest()

    some = parts.where("ends != ''").select("node", "run", "ends").repartition("node").sortWithinPartitions("node", "run")
    return some.select("node", "ends").mapInArrow(lambda batches: arrow_batches(digests(batches), schema), "node binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, run_convs: int = 50_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (depth 0).

    ``turns`` has conv_id, turn, role and text; a conversation's turns are
    ordered by ``turn`` (NULL first; ties by a digest of role and text), and
    NULL role or text counts as empty.  ``conversations`` may name further
    conv_ids, which have no turns and end at the root.

    conv_id is the node's smallest member, parent_conv_id that of the node
    above (NULL for the root); n_convs counts members, n_children and
    n_leaves nodes (a childless node is its own leaf).  saved_tokens adds up,
    over the subtree, (members - 1) times the bytes of the node's last text.
    ends_sha256 is the SHA-256 of the conv_ids that end at the node, ascending
    and joined by commas.  No conversations give no rows.

    A task holds the keys of about ``run_convs`` conversations."""
    keys = stored(conversation_keys(turns, conversations))
    wanted = max(1, -(-keys.count() // run_convs))
    in_order = keys.repartitionByRange(wanted, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    runs = stored(in_order.withColumn("run", F.spark_partition_id()))
    shared = _shared_depths(runs)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = None

        def rows() -> Iterator[tuple[int, bytes, list[int]]]:
            yield from zip(*(head[c].to_pylist() for c in ("conv_id", "key", "sizes")), strict=True)
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "key", "sizes")), strict=True)

        for head in batches:
            if head.num_rows:
                run = head["run"][0].as_py()
                yield from arrow_batches(tree_of_run(rows(), *shared[run], run), _PARTS)

    parts = stored(runs.mapInArrow(build, PARTS))
    divided = parts.where(F.col("node").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = divided.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    merged = stored(merged.join(_digests_of_parts(divided), "node", "left").fillna(_digest([]), "ends_sha256"))
    above = small_side(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    final = parts.where(F.col("node").isNull()).select("parent", *COLUMNS)
    every = final.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent", *COLUMNS))
    every = every.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return every.select(*COLUMNS)

"""Packing documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  How many pieces of each
length there are says everything about the problem, so its size depends on
the sequence length alone.  The configuration linear program (cover all
pieces with as few full sequences as possible) is solved by multiplicative
weights: lengths that lag behind gain weight, and a knapsack over one
sequence finds the most valuable mix of lengths for the current weights.
The mixes are used as often as whole sequences allow, the next program
covers what is left, and the last few pieces are packed best-fit.

The solution says which numbers of each length go where.  Spark numbers the
pieces of each length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from fitlake.llm.common import in_small_batches, small_side, stored
from fitlake.llm.words_cache import RememberedWords, word_level

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"
_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64()),
])
_ENCODERS: dict[int, RememberedWords] = {}


def _encoder(tokenizer: str) -> RememberedWords:
    key = xxhash.xxh64_intdigest(tokenizer)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = word_level(Tokenizer.from_str(tokenizer))
    return _ENCODERS[key]


# -- the configuration linear program -----------------------------------------


class Mix(NamedTuple):
    """``times`` sequences that each hold ``copies[k]`` pieces of length
    ``lengths[k]``."""

    times: int
    lengths: np.ndarray
    copies: np.ndarray


def best_mix(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The lengths, with copies, of greatest total value that fit into
    ``capacity``: an unbounded knapsack, solved by dynamic programming over
    the filled length.  ``lengths`` ascend."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    smallest = int(lengths[0])
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for filled in range(smallest, capacity + 1):
        some = fitting[filled]
        totals = best[filled - lengths[:some]] + values[:some]
        k = int(totals.argmax())
        best[filled], chosen[filled] = totals[k], k
    at, picks = capacity, []
    while at >= smallest:
        picks.append(chosen[at])
        at -= int(lengths[chosen[at]])
    return np.unique(np.array(picks, np.int64), return_counts=True)


def solve_mixes(lengths: np.ndarray, counts: np.ndarray, capacity: int, steps: int) -> list[Mix]:
    """An approximate solution of the program that covers ``counts`` pieces
    of each of the ``lengths``: mixes, each as often as the program uses it
    (rounded down), best filled first.

    A step uses the best mix for a share of what its scarcest length allows:
    for all of it where there are many lengths, for less where there are few
    and their balance matters."""
    share = min(1.0, max(0.05, len(lengths) / steps))
    covered, values = np.zeros(len(lengths)), lengths / capacity
    used: dict[bytes, list] = {}
    for _ in range(steps):
        which, copies = best_mix(lengths, values, capacity)
        times = share * float((counts[which] / copies).min())
        covered[which] += times * copies / counts[which]
        used.setdefault(which.tobytes() + copies.tobytes(), [0.0, which, copies])[0] += times
        if covered.min() >= 1:
            break
        # Lengths that lie behind the others gain weight.
        values = lengths / capacity * np.exp(covered.mean() - np.minimum(covered, 50))
    mixes = [Mix(int(times + 1e-6), which, copies) for times, which, copies in used.values()]
    return sorted(mixes, key=lambda m: -int(lengths[m.lengths] @ m.copies))


def pack_best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Mix]:
    """Every piece, longest first, into the fullest sequence that holds it.
    Sequences with equal contents are handled together, so the work depends
    on the number of lengths and not on that of the pieces."""
    groups: list[list] = []  # room, times, {length: copies}
    for k in np.argsort(-lengths):
        size, left = int(lengths[k]), int(counts[k])
        for group in sorted((g for g in groups if g[0] >= size), key=lambda g: g[0]):
            if not left:
                break
            each = min(group[0] // size, max(1, left // group[1]))
            times = min(group[1], left // each)
            if times < group[1]:
                groups.append([group[0], group[1] - times, dict(group[2])])
            group[0], group[1] = group[0] - each * size, times
            group[2][size] = each
            left -= each * times
        each = capacity // size
        for times, copies in ((left // each, each), (1, left % each)):
            if times and copies:
                groups.append([capacity - copies * size, times, {size: copies}])
    return [Mix(times, np.array(list(held), np.int64), np.array(list(held.values()), np.int64)) for _, times, held in groups]


def plan_sequences(counts: dict[int, int], capacity: int, steps: int = 100, rounds: int = 12) -> list[Mix]:
    """Sequences of at most ``capacity`` that together hold ``counts[n]``
    pieces of each length n.

    Each round solves the program for what is left and uses its mixes as
    often as there are pieces for whole sequences, unless a mix leaves more
    room than best-fit packing does on average.  The rounds end when they
    place little more, or when best-fit packing does better on the rest."""
    lengths = np.array(sorted(n for n, c in counts.items() if c), np.int64)
    left = np.array([counts[n] for n in lengths.tolist()], np.int64)
    plan: list[Mix] = []
    rest = pack_best_fit(lengths, left, capacity)
    for _ in range(rounds):
        some, total = np.flatnonzero(left), int(lengths @ left)
        if total <= capacity:
            break
        fewest, after, placed = sum(m.times for m in rest), left.copy(), []
        for times, which, copies in solve_mixes(lengths[some], left[some], capacity, steps):
            which = some[which]
            times = min(times, int((after[which] // copies).min()))
            if times and int(lengths[which] @ copies) * fewest >= total:
                after[which] -= times * copies
                placed.append(Mix(times, lengths[which], copies))
        then = pack_best_fit(lengths, after, capacity)
        if sum(m.times for m in [*placed, *then]) > fewest:
            break
        plan, left, rest = [*plan, *placed], after, then
        if total - int(lengths @ left) < total // 20:
            break
    return plan + rest


# -- pieces and their places ---------------------------------------------------


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """The token ids of each whole ``text``, with ``end_id`` behind them, in
    pieces of at most ``capacity``: doc_id, piece (from 0), start, length,
    ids_crc32 and, with ``keep_ids``, the ids as little-endian unsigned
    32-bit numbers.

    NULL and empty texts give one piece with the end id alone; rows that
    repeat a doc_id are cut each.  ``task`` and ``nth`` number the pieces of
    each length within the task that made them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = np.array([end_id], "<u4")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = _encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, rows = encode(batch["text"]), []
            for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
                whole = np.concatenate([ids.of(k).astype("<u4"), end])
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    part = whole[start : start + capacity]
                    nth = seen.get(len(part), 0)
                    seen[len(part)] = nth + 1
                    held = part.tobytes()
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(held), held if keep_ids else None, task, nth))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Every document's pieces (see ``cut_documents``) with the sequence that
    holds each and its offset there.  Sequences are numbered from 0, hold at
    most ``capacity`` ids and have no gaps.  No documents give no rows.

    Only the number of pieces of each length comes to the driver: at most
    ``capacity`` numbers."""
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, end_id, keep_ids))
    per_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    numbered = pieces.join(small_side(first), ["task", "length"])
    place = places_of(plan_sequences(counts, capacity), counts)
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return numbered.withColumn("__place", place("length", F.col("first") + F.col("nth"))).select(
        *kept, F.col("__place.sequence_id").alias("sequence_id"), F.col("__place.offset").alias("offset")
    )


def places_of(plan: list[Mix], counts: dict[int, int]):
    """A function of (length, number among the pieces of that length) that
    gives the sequence and the offset where ``plan`` puts the piece."""
    # Runs of pieces with one length that go to the same mix, by the first
    # piece's number among all pieces ordered by length.
    base, total = {}, 0
    for length in sorted(counts):
        base[length], total = total, total + counts[length]
    taken, runs, sequence = dict(base), [], 0
    for times, lengths, copies in plan:
        offset = 0
        for length, each in zip(lengths.tolist(), copies.tolist(), strict=True):
            runs.append((taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    first, each, start, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    known, bases = np.array(list(base), np.int64), np.array(list(base.values()), np.int64)

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = bases[np.searchsorted(known, length)] + number
        run = np.searchsorted(first, at, side="right") - 1
        within, copy = np.divmod(at - first[run], each[run])
        return pa.StructArray.from_arrays([pa.array(start[run] + within), pa.array(offset[run] + copy * length)], ["sequence_id", "offset"])

    return place


def sequences_of(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id, length and ids, from
    packed pieces that kept their ids."""
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), held.alias("held"))
    return grouped.select("sequence_id", "length", F.aggregate("held", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))

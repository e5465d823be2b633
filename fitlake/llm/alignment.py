"""Aligning the tokens of two tokenizers over the same texts.

Tokens of both are laid over a text's bytes.  Where a token of each ends at
the same byte, the two are linked, and the text is cut into groups.  A
link's weight is how often the corpus links the same two ids.

All tokens of a batch are flat Arrow and NumPy columns: cumulative sums give
each token's end, a hash join on the ends finds the links, and a grouped
count of them goes to Spark, which adds up the counts of all batches.  Texts
are encoded once; each document's links are kept compressed until the counts
are known.

Of two linked tokens the shorter is how the longer one ends.  So there are
never many more pairs than the tokens of both vocabularies have bytes, however
large the corpus, and the counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from fitlake.llm.common import in_small_batches, stored
from fitlake.llm.pieces import codec_of
from fitlake.llm.token_files import byte_level_encoder
from fitlake.llm.words_cache import Ids, offsets_of, runs_of

#: Tokens of each tokenizer that are aligned at once, if texts allow.
TOKENS = 300_000
#: Different pairs that a task holds before it hands their counts on.
PAIRS = 2_000_000

LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, links binary"
_LINKED = pa.schema([
    ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
    ("groups_sha256", pa.string()), ("groups", pa.large_string()), ("links", pa.binary()),
])


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, and the characters from
    U+0100 on for the other bytes in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenBytes:
    """The bytes of each token of a vocabulary."""

    def __init__(self, written: list[bytes]):
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.lengths = np.array([len(w) for w in written], np.int64)
        self.starts = offsets_of(self.lengths)[:-1]

    def of(self, ids: np.ndarray) -> np.ndarray:
        return runs_of(self.bytes, self.starts[ids], self.lengths[ids])


class Aligned(NamedTuple):
    """Tokens of some texts and their links: the places, within the tokens
    of either tokenizer, that end together."""

    a: Ids
    b: Ids
    a_ends: np.ndarray
    b_ends: np.ndarray

    def links(self, start: int, end: int) -> bytes:
        """The ids of some links, compressed: those of a, then those of b."""
        ids = self.a.values[self.a_ends[start:end]], self.b.values[self.b_ends[start:end]]
        kind = "<u2" if all(i.max(initial=0) < 1 << 16 for i in ids) else "<u4"
        return kind.encode() + zstandard.compress(np.concatenate(ids).astype(kind).tobytes(), 1)


def pairs_of(links: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The two ids of each link in one number, and where each document's
    links start."""
    found = []
    for held in links:
        a, b = np.frombuffer(zstandard.decompress(held[3:]), held[:3].decode()).reshape(2, -1).astype(np.int64)
        found.append(a << 32 | b)
    return np.concatenate([np.zeros(0, np.int64), *found]), offsets_of(np.array([len(f) for f in found], np.int64))


class Aligner:
    """Aligns texts between a byte-level BPE tokenizer (a) and a
    SentencePiece model (b), which puts a space before a text; a gets the
    same space."""

    def __init__(self, tokenizer: str, model: bytes):
        self.encode_a, self.codec = byte_level_encoder(tokenizer, special=False), codec_of(model)
        letters, vocabulary = byte_of_character(), Tokenizer.from_str(tokenizer).get_vocab()
        written = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            written[k] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.a_bytes = TokenBytes(written)
        self.b_bytes = self.codec

    def __call__(self, texts: pa.Array) -> Iterator[Aligned]:
        """The alignment of successive texts, some at a time.  Texts that are
        NULL or empty, or that the tokens do not give back, have no tokens."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        spaced = pc.if_else(pc.equal(texts, ""), "", spaced)
        a, b = self.encode_a(spaced), self.codec.encode(texts)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(a.offsets, a.offsets[at] + TOKENS, side="right")) - 1
            end = min(len(texts), max(at + 1, end))
            yield self._align(spaced[at:end], _part(a, at, end), _part(b, at, end))
            at = end

    def _align(self, spaced: pa.Array, a: Ids, b: Ids) -> Aligned:
        want = np.frombuffer(b"".join(spaced.cast(pa.large_binary()).to_pylist()), np.uint8)
        edges = offsets_of(pc.binary_length(spaced).to_numpy())
        wrong = _differs(self.a_bytes, a, want, edges) | _differs(self.b_bytes, b, want, edges)
        if wrong.any():
            a, b = _without(a, wrong), _without(b, wrong)
        # Where each token ends within its text, and the text in the batch.
        a_keys, b_keys = (_ends(t, ids, edges) for t, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        left = pa.table({"end": a_keys, "a": np.arange(len(a_keys))})
        right = pa.table({"end": b_keys, "b": np.arange(len(b_keys))})
        links = left.join(right, "end", join_type="inner", use_threads=False)
        partner = np.full(len(a_keys), -1)
        partner[links["a"].to_numpy()] = links["b"].to_numpy()
        a_ends = np.flatnonzero(partner >= 0)
        return Aligned(a, b, a_ends, partner[a_ends])


def _part(ids: Ids, start: int, end: int) -> Ids:
    offsets = ids.offsets[start : end + 1]
    return Ids(ids.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def _without(ids: Ids, dropped: np.ndarray) -> Ids:
    counts = np.diff(ids.offsets)
    return Ids(ids.values[np.repeat(~dropped, counts)], offsets_of(np.where(dropped, 0, counts)))


def _differs(tokens, ids: Ids, want: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which texts are not what their tokens' bytes give when joined."""
    given = runs_of(tokens.bytes, tokens.starts[ids.values], tokens.lengths[ids.values])
    if len(given) == len(want) and np.array_equal(given, want):
        return np.zeros(len(edges) - 1, bool)
    at = offsets_of(tokens.lengths[ids.values])[ids.offsets]
    return np.array([not np.array_equal(given[at[k] : at[k + 1]], want[edges[k] : edges[k + 1]]) for k in range(len(edges) - 1)], bool)


def _ends(tokens, ids: Ids, edges: np.ndarray) -> np.ndarray:
    """The text's start plus the token's end in it, for each token."""
    ends = np.cumsum(tokens.lengths[ids.values])
    before = np.concatenate([[0], ends])[ids.offsets[:-1]]
    return ends + np.repeat(edges[:-1] - before, np.diff(ids.offsets))


class GroupWriter:
    """Writes the groups of aligned texts as ``a1,a2|b1;a3|b2,b3``."""

    SIGNS = (",", "|", ";", "")

    def __init__(self, largest: int):
        # Eight bytes hold an id's digits and the sign behind it.
        if largest >= 10_000_000:
            raise ValueError("ids of more than seven digits")
        self.words = np.array([f"{k}{sign}".encode() for k in range(largest + 1) for sign in self.SIGNS], "S8").view(np.uint64)

    def __call__(self, found: Aligned) -> list[bytes]:
        a, b, a_ends, b_ends = found
        # Tokens go group by group, a's before b's.
        a_closes, b_closes = np.zeros(len(a.values), np.int64), np.zeros(len(b.values), np.int64)
        a_closes[a_ends] = b_closes[b_ends] = 1
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        b_before = np.concatenate([[0], b_ends + 1])
        codes = np.empty(len(a.values) + len(b.values), np.int64)
        codes[np.arange(len(a.values)) + b_before[a_group]] = 4 * a.values.astype(np.int64) + a_closes
        signs = 2 * b_closes
        signs[b.offsets[1:][np.diff(b.offsets) > 0] - 1] = 3
        codes[np.arange(len(b.values)) + (a_ends + 1)[b_group]] = 4 * b.values.astype(np.int64) + signs
        letters = self.words[codes].view(np.uint8)
        written = letters != 0
        ends = np.concatenate([[0], np.cumsum(written.reshape(-1, 8).sum(axis=1))])[a.offsets + b.offsets]
        text = letters[written].tobytes()
        return [text[s:e] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


_BUILT: dict[tuple[int, int], tuple[Aligner, GroupWriter]] = {}


def _built(tokenizer: str, model: bytes) -> tuple[Aligner, GroupWriter]:
    key = hash(tokenizer), hash(model)
    if key not in _BUILT:
        aligner = Aligner(tokenizer, model)
        _BUILT.clear()
        _BUILT[key] = aligner, GroupWriter(max(len(aligner.a_bytes.lengths), len(aligner.b_bytes.lengths)))
    return _BUILT[key]


def _files(tokenizer_file: str, model_file: str) -> tuple[str, bytes]:
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        return f.read(), g.read()


def link_documents(docs: DataFrame, tokenizer_file: str, model_file: str, keep_groups: bool = False) -> DataFrame:
    """For each document the number of tokens of either tokenizer, of groups
    and links, the groups' SHA-256 (with ``keep_groups`` the groups too) and
    its links, compressed."""
    tokenizer, model = _files(tokenizer_file, model_file)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, write = _built(tokenizer, model)
        for batch in batches:
            at = 0
            for found in aligner(batch["text"]):
                n = len(found.a.offsets) - 1
                # Links before each text's first one.
                edges = np.searchsorted(found.a_ends, found.a.offsets)
                groups = write(found)
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                numbers = [np.diff(x) for x in (found.a.offsets, found.b.offsets, edges, edges)]
                texts = pa.array([g.decode() for g in groups] if keep_groups else [None] * n, pa.large_string())
                links = pa.array([found.links(s, e) for s, e in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)], pa.binary())
                ids = batch["doc_id"].slice(at, n)
                yield pa.record_batch([ids, *map(pa.array, numbers), pa.array(digests, pa.string()), texts, links], schema=_LINKED)
                at += n

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, LINKED)


def count_links(linked: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair of ids: pair, count,
    and ``best`` (no other partner of the b id has more)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            new = pa.table({"pair": pairs_of(batch["links"].to_pylist())[0]}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            held = pa.concat_tables([held, new.rename_columns(["pair", "n"])])
            if len(held) > PAIRS:
                held = _added(held)
                if 2 * len(held) > PAIRS:
                    yield from held.to_batches()
                    held = held.slice(0, 0)
        yield from _added(held).to_batches()

    partial = linked.select("links").mapInArrow(count, "pair long, n long")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("count") == highest)


def _added(counts: pa.Table) -> pa.Table:
    return counts.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])


def align_documents(docs: DataFrame, tokenizer_file: str, model_file: str, keep_groups: bool = False) -> DataFrame:
    """For each document the number of tokens of either tokenizer, of groups
    and links, of links whose pair is the commonest of its b id, the sum of
    the links' counts, and the groups' SHA-256; with ``keep_groups`` the
    groups themselves, as ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that the tokens do not give back byte by
    byte, have no tokens: zeros and empty texts.  Rows that repeat a doc_id
    are aligned each and all counted; no documents give no rows."""
    linked = stored(link_documents(docs, tokenizer_file, model_file, keep_groups))
    counts = stored(count_links(linked)).toArrow()
    columns = (counts[c].to_numpy() for c in ("pair", "count", "best"))
    known = docs.sparkSession.sparkContext.broadcast(tuple(columns))

    @arrow_udf("struct<n_best:long,count_sum:long>")
    def weigh(links: pa.Array) -> pa.Array:
        pairs, count, best = known.value
        found, edges = pairs_of(links.to_pylist())
        places = pc.index_in(pa.array(found), value_set=pa.array(pairs)).to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[places], dtype=np.int64)])[edges]) for x in (best, count)]
        return pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_best", "count_sum"])

    weighed = linked.withColumn("__sums", weigh("links"))
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "__sums.n_best", "__sums.count_sum", "groups_sha256", *(["groups"] if keep_groups else [])
    )

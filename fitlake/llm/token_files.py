"""Token ids in compressed files with access to single documents.

Each document's ids are one zstandard frame.  All frames share a dictionary
trained on ids of sampled documents, which makes short documents small.

A file holds, in this order: the magic bytes, the dictionary's 64-bit hash,
the frames, the index (for each document its id, frame start, frame length
and token count, as little-endian 64-bit numbers), and the number of indexed
documents.  The dictionary lies beside the files; a reader checks its hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from fitlake.llm.common import in_key_order, in_small_batches, key_splits, stored
from fitlake.llm.files import OpenFile, manifest, read_files, write_files
from fitlake.llm.words_cache import RememberedWords, byte_level

MAGIC = b"IDFRAMES"
NO_ID = -(2**63)
_BYTE_LEVEL: dict[tuple[int, bool], RememberedWords] = {}
ROWS = "doc_id long, start long, n_tokens long, ids binary"
_ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def byte_level_encoder(tokenizer: str, special: bool = True) -> RememberedWords:
    """An encoder for a serialized byte-level BPE tokenizer, built once in
    each Python process.  Without ``special``, the strings of special tokens
    in a text are ordinary text."""
    key = xxhash.xxh64_intdigest(tokenizer), special
    if key not in _BYTE_LEVEL:
        built = Tokenizer.from_str(tokenizer)
        built.encode_special_tokens = not special
        _BYTE_LEVEL.clear()
        _BYTE_LEVEL[key] = byte_level(built)
    return _BYTE_LEVEL[key]


def _encoded(texts: pa.Array, tokenizer: str, end: bytes) -> Iterator[bytes]:
    ids = byte_level_encoder(tokenizer)(texts)
    return (ids.of(k).astype("<u4").tobytes() + end for k in range(len(texts)))


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for ``samples``; too few of them for training
    are themselves the dictionary, and none give an empty one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, sample_docs: int = 2000,
    shard_docs: int = 20_000, roll_bytes: int = 1 << 30,
) -> DataFrame:
    """Encode the whole ``text`` of ``docs``, append ``end_id`` to each and
    write the ids in ascending doc_id order to the new ``folder``.

    About ``sample_docs`` documents train the dictionary (their first 64 KB
    of ids at most).  A task writes about ``shard_docs`` documents.  NULL
    and empty texts hold only the end id.  Rows without a doc_id come first;
    rows that repeat a doc_id are all written, ordered by their text's hash.
    Returns the manifest, whose ``units`` are tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = end_id.to_bytes(4, "little")
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    count = rows.count()

    @arrow_udf("binary")
    def sample(texts: pa.Array) -> pa.Array:
        return pa.array([ids[: 64 << 10] for ids in _encoded(texts, tokenizer, end)], pa.binary())

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count // sample_docs))) == 0
    samples = [bytes(r.ids) for r in rows.where(chosen).limit(2 * sample_docs).select("doc_id", sample("text").alias("ids")).collect()]
    dictionary = train_dictionary(sorted(samples))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    @arrow_udf("struct<frame:binary,n_tokens:long>")
    def compress(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary))
        frames, counts = [], []
        for ids in _encoded(texts, tokenizer, end):
            frames.append(packer.compress(ids))
            counts.append(len(ids) // 4)
        return pa.StructArray.from_arrays([pa.array(frames, pa.binary()), pa.array(counts, pa.int64())], ["frame", "n_tokens"])

    frames = rows.withColumn("packed", compress("text")).select("doc_id", "packed.frame", "packed.n_tokens")
    splits = key_splits(rows, "doc_id", min(100_000, 1 + count // shard_docs))

    def begin(file: OpenFile) -> None:
        file.write(MAGIC + xxhash.xxh64_intdigest(dictionary).to_bytes(8, "little"))

    def add(file: OpenFile, row: dict) -> None:
        file.index.append((NO_ID if row["doc_id"] is None else row["doc_id"], file.bytes, len(row["frame"]), row["n_tokens"]))
        file.write(row["frame"])
        file.units += row["n_tokens"]

    def finish(file: OpenFile) -> None:
        file.write(np.array(file.index, dtype="<i8").tobytes() + len(file.index).to_bytes(8, "little"))

    ordered = in_key_order(frames, "doc_id", splits, F.xxhash64("frame"))
    return write_files(ordered, folder, ".ids", add, begin, finish, roll_bytes)


def _dictionary(folder: str) -> bytes:
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(f"{path}/dictionary") as f:
        return f.read()


def _index(file: pa.NativeFile, size: int) -> np.ndarray:
    """Doc id, frame start, frame length and token count of each document."""
    n = int.from_bytes(file.read_at(8, size - 8), "little")
    return np.frombuffer(file.read_at(32 * n, size - 8 - 32 * n), "<i8").reshape(n, 4)


def read_document(file: str, dictionary: bytes, doc_id: int) -> np.ndarray | None:
    """The ids of one document, read by its index entry; None if absent."""
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as f:
        index = _index(f, f.size())
        at = np.searchsorted(index[:, 0], doc_id)
        if at == len(index) or index[at, 0] != doc_id:
            return None
        _, start, length, _ = index[at].tolist()
        return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_shared(dictionary)).decompress(f.read_at(length, start)), "<u4")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files that the manifest lists: doc_id,
    start (the ids of all documents before it), n_tokens and the ids as
    little-endian unsigned 32-bit numbers."""
    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(files.withColumn("start", F.coalesce(F.sum("units").over(before), F.lit(0))))
    dictionary = _dictionary(folder)

    def read(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        size, head = stream.size(), stream.read(16)
        if head[:8] != MAGIC or int.from_bytes(head[8:], "little") != xxhash.xxh64_intdigest(dictionary):
            raise ValueError(f"{entry['file']} was written with another dictionary")
        unpack = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
        start, rows = entry["start"], []
        index = _index(stream, size).tolist()
        stream.seek(len(head))
        for doc_id, _, length, count in index:
            rows.append((None if doc_id == NO_ID else doc_id, start, count, unpack.decompress(stream.read(length))))
            start += count
            if len(rows) == 500:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return read_files(placed, folder, read, ROWS)


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ROWS, strict=True)], schema=_ROWS)


@arrow_udf(LongType())
def crc32_of(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of binary values."""
    return pa.array([None if (v := x.as_py()) is None else zlib.crc32(v) for x in ids], pa.int64())


__all__ = ["crc32_of", "manifest", "read_document", "read_token_files", "write_token_files"]

"""SentencePiece models run by the tokenizers library.

The model file is read as a protocol buffer.  Its normaliser, the space
marker, the piece scores (unigram models) or merges (BPE models) and the
byte fallback are rebuilt as a tokenizer that encodes batches on several
threads.  A fixed set of texts is encoded by both libraries when a tokenizer
is built; a model that they read differently raises an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from fitlake.llm.common import in_small_batches
from fitlake.llm.words_cache import Ids, RememberedWords, joined, offsets_of, runs_of

MARK = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
#: Bytes of text encoded at once, and words that a Python process remembers;
#: every core of an executor runs such a process beside the JVM.
PART_BYTES, REMEMBERED = 2 << 20, 200_000
#: Runs of spaces belong together, so only single spaces between words
#: separate them.
_WHOLE = rf"^ |  | $|{MARK} "
_SAMPLES = (
    "", " ", "a", "a b ", " two  spaces ", "Hello, world!\nNew line\tand tab", "ÀÉÎ ñandú straße", "数据 处理 😀 👩‍👩‍👧",
    "1234567890 3.14 +49", "x" * 200, f"mark{MARK} inside {MARK}", "<s> </s> <0x0A>", "é     end",
)


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first."""
    found = []
    for piece, score in scores.items():
        halves = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
        found += [(-score, scores_rank, a, b) for scores_rank, (a, b) in enumerate(halves) if a in scores and b in scores]
    return [(a, b) for _, _, a, b in sorted(found)]


def tokenizer_of(model: bytes) -> Tokenizer:
    """The tokenizer that a serialized SentencePiece model describes."""
    proto = model_pb2.ModelProto.FromString(model)
    rules, pieces = proto.normalizer_spec, proto.pieces
    unknown = next((k for k, p in enumerate(pieces) if p.type == UNKNOWN), None)
    fallback = any(p.type == BYTE for p in pieces)
    if proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM:
        backend = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif proto.trainer_spec.model_type == proto.trainer_spec.BPE:
        backend = models.BPE(
            {p.piece: k for k, p in enumerate(pieces)}, _merges({p.piece: p.score for p in pieces if p.type == NORMAL}),
            unk_token=None if unknown is None else pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback,
        )
    else:
        raise ValueError("only unigram and BPE models can be read")
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))
    out = Tokenizer(backend)
    out.normalizer = normalizers.Sequence(steps)
    ends = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return out


class PieceCodec:
    """Encodes and decodes texts as one SentencePiece model does."""

    def __init__(self, model: bytes):
        self.tokenizer = tokenizer_of(model)
        rules = model_pb2.ModelProto.FromString(model)
        pieces = rules.pieces
        crossing = any(MARK in p.piece.lstrip(MARK) for p in pieces if p.type == NORMAL)
        self.prefix = rules.normalizer_spec.add_dummy_prefix
        plain = self.prefix and not (
            crossing or rules.normalizer_spec.precompiled_charsmap or rules.normalizer_spec.remove_extra_whitespaces
        )
        opens = np.array([p.piece.startswith(MARK) for p in pieces], dtype=bool)
        self.encode = RememberedWords(self.tokenizer, _WHOLE if plain else "^", f"^$|{MARK}", opens, entries=REMEMBERED)
        written = [bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE else p.piece.replace(MARK, " ").encode() for p in pieces]
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.lengths = np.array([len(w) for w in written], np.int64)
        self.starts = offsets_of(self.lengths)[:-1]
        theirs = SentencePieceProcessor(model_proto=model).encode(list(_SAMPLES))
        ours = self.encode(pa.array(_SAMPLES))
        for k, (text, ids) in enumerate(zip(_SAMPLES, theirs, strict=True)):
            if ours.of(k).tolist() != ids:
                raise ValueError(f"the tokenizer differs from the model on {text!r}")

    def bytes_of(self, ids: Ids) -> Ids:
        """The bytes that the ids of each text stand for, without the space
        that the model puts before a text."""
        starts, lengths = self.starts[ids.values], self.lengths[ids.values]
        if self.prefix:
            firsts = ids.offsets[:-1][np.diff(ids.offsets) > 0]
            firsts = firsts[self.bytes[starts[firsts]] == 32]
            starts[firsts] += 1
            lengths[firsts] -= 1
        return Ids(runs_of(self.bytes, starts, lengths), offsets_of(lengths)[ids.offsets])

    def decode(self, ids: Ids) -> pa.Array:
        """The text of each list of ids.  The library decodes those whose
        bytes are no valid UTF-8."""
        found = self.bytes_of(ids)
        buffers = [None, pa.py_buffer(found.offsets), pa.py_buffer(found.values)]
        joined_bytes = pa.Array.from_buffers(pa.large_binary(), len(ids.offsets) - 1, buffers)
        try:
            return joined_bytes.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([self._text(b, ids.of(k)) for k, b in enumerate(joined_bytes.to_pylist())], pa.large_string())

    def _text(self, written: bytes, ids: np.ndarray) -> str:
        try:
            return written.decode()
        except UnicodeDecodeError:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


_CODECS: dict[bytes, PieceCodec] = {}


def codec_of(model: bytes) -> PieceCodec:
    """The codec of ``model``, built once in each Python process."""
    if model not in _CODECS:
        _CODECS.clear()
        _CODECS[model] = PieceCodec(model)
    return _CODECS[model]


def encode_in_parts(codec: PieceCodec, texts: pa.Array) -> Ids:
    """The ids of each text, found for about ``PART_BYTES`` of text at a time.
    Memory that this leaves unused goes back to the system."""
    step = max(1, len(texts) * PART_BYTES // max(texts.nbytes, 1))
    found = joined([codec.encode(texts.slice(at, step)) for at in range(0, max(len(texts), 1), step)])
    pa.default_memory_pool().release_unused()
    return found


def _lists(ids: Ids) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ids.offsets.astype(np.int32)), pa.array(ids.values.view(np.int32)))


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """``docs`` with the array ``into`` of each whole text's piece ids.

    The model file is read once where the job starts and sent to the tasks.
    NULL and empty texts get an empty array; a column named ``into`` is
    replaced."""
    model = _model(model_file)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _lists(encode_in_parts(codec_of(model), texts))

    return in_small_batches(docs).withColumn(into, encode(F.col(text)))


def decode_pieces(rows: DataFrame, model_file: str, ids: str = "piece_ids", into: str = "text") -> DataFrame:
    """``rows`` with the text ``into`` that the ids of each row stand for;
    NULL ids give NULL, no ids an empty text."""
    model = _model(model_file)

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
        texts = codec_of(model).decode(Ids(column.flatten().to_numpy().astype(np.int64), offsets_of(lengths)))
        return pc.if_else(pc.is_valid(column), texts, None).cast(pa.string())

    return in_small_batches(rows).withColumn(into, decode(F.col(ids)))


def round_trip(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with each text's piece ids and the text that they decode to,
    in one pass; NULL counts as empty."""
    model = _model(model_file)

    @arrow_udf("struct<ids:array<int>,back:string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        codec = codec_of(model)
        found = encode_in_parts(codec, texts)
        return pa.StructArray.from_arrays([_lists(found), codec.decode(found).cast(pa.string())], ["ids", "back"])

    both = in_small_batches(docs).withColumn("__both", there_and_back(F.col(text)))
    return both.withColumns({ids: F.col("__both.ids"), into: F.col("__both.back")}).drop("__both")

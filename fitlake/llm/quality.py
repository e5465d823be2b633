"""A quality classifier for whole texts.

Each text becomes a short vector of statistics (lengths, character classes,
repetition).  Random Fourier features of that vector approximate a Gaussian
kernel, so a linear model in them draws curved boundaries.  Its ridge
solution needs only sums over the training texts: each partition adds up its
normal equations and Spark adds the partitions.  An isotonic fit on training
texts kept apart turns raw scores into probabilities.

Scores depend on the text alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fitlake.llm.common import in_small_batches, small_side, stored, texts_of

_UPPER, _LOWER, _DIGIT = (np.frombuffer(x, np.uint8) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
_SYMBOL, _STOP, _SHOUT = (np.frombuffer(x, np.uint8) for x in (b"#*$%&|<>~^=_{}[]\\", b".,;:'\"()-", b"!?"))
N_STATISTICS = 16


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one text; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    n, size = len(words), len(text)
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = [float(chars[c].sum()) / size for c in (_UPPER, _LOWER, _DIGIT, _SYMBOL, _STOP, _SHOUT)]
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = set(zip(words, words[1:], strict=False))
    return [
        np.log1p(n), np.log1p(lengths.mean()), np.log1p(lengths.std()), *(np.sqrt(s) for s in share),
        float(chars[128:].sum()) / size, len(counts) / n ** 0.9, max(counts.values()) / n,
        1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)), 1 - (len(pairs) + 1) / n, float((lengths == 1).mean()),
    ]


@dataclass(frozen=True)
class QualityModel:
    """``centre`` and ``scale`` standardize the statistics, ``waves`` and
    ``phases`` make the Fourier features, ``weights`` the raw score, and
    ``raw`` and ``probability`` are the steps of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -8, 8)
        waves = np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if not len(self.raw):
            return np.full(len(statistics), 0.5)
        return np.interp(self.raw_scores(statistics), self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _statistics_of(text: Column) -> Column:
    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = (text_statistics(t) for at in range(0, len(texts), 256) for t in texts_of(texts.slice(at, 256)))
        return pa.array(list(rows), pa.list_(pa.float64()))

    return statistics(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_labels: int = 1_000_000, features: int = 384,
    ridge: float = 1e-3, seed: int = 11,
) -> QualityModel:
    """Learn from the texts of ``docs`` whose doc_id has a 0/1 ``label``.

    At most about ``max_labels`` labels are used, chosen by a hash of the
    doc_id.  Labels that are NULL are ignored and rows that disagree on a
    doc_id count by their mean.  Without labels of both kinds every text
    scores the same."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.avg(label).alias("label"))
    known = stored(known)
    share = max_labels / max(known.count(), max_labels)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(
        in_small_batches(docs).select("doc_id", "text").join(small_side(known, 2 * max_labels), "doc_id")
        .select(_statistics_of(F.col("text")).alias("x"), "label", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0).alias("apart"))
    )
    moments = rows.agg(
        *(f(F.col("x")[k]).alias(f"{n}{k}") for k in range(N_STATISTICS) for n, f in (("m", F.avg), ("s", F.stddev_pop))),
        F.min("label").alias("low"), F.max("label").alias("high"),
    ).first()
    random = np.random.RandomState(seed)
    waves = random.normal(size=(N_STATISTICS, features)) / np.sqrt(N_STATISTICS)
    phases = random.uniform(0, 2 * np.pi, features)
    none = np.zeros(0)
    if moments["low"] is None or moments["low"] == moments["high"]:
        flat = np.zeros(N_STATISTICS)
        return QualityModel(flat, flat + 1, waves, phases, np.zeros(features + 1), none, none)
    centre = np.array([moments[f"m{k}"] for k in range(N_STATISTICS)])
    scale = np.maximum([moments[f"s{k}"] for k in range(N_STATISTICS)], 1e-6)
    bare = QualityModel(centre, scale, waves, phases, np.zeros(features + 1), none, none)

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = bare.features(_matrix(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.record_batch([pa.array(range(features + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    def added(table: pa.Table) -> pa.Table:
        sums = np.array(table.column("sums").to_pylist()).sum(axis=0)
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    shape = "row int, sums array<double>"
    parts = rows.where("not apart").select("x", "label").mapInArrow(equations, shape)
    total = np.array([r.sums for r in sorted(parts.groupBy("row").applyInArrow(added, shape).collect())])
    system = total[:, :-1] + ridge * max(total[-1, -2], 1.0) * np.eye(features + 1) / features
    fitted = QualityModel(centre, scale, waves, phases, np.linalg.solve(system, total[:, -1]), none, none)

    @arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(fitted.raw_scores(_matrix(x)))

    bins = (
        rows.where("apart").select(F.round(raw("x"), 2).alias("raw"), "label").groupBy("raw")
        .agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("raw").collect()
    )
    if not bins:
        return QualityModel(centre, scale, waves, phases, fitted.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    steps = isotonic(np.array([b["mean"] for b in bins]), np.array([float(b["n"]) for b in bins]))
    return QualityModel(centre, scale, waves, phases, fitted.weights, np.array([b["raw"] for b in bins]), np.clip(steps, 0, 1))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability ``into`` that each whole text is good.
    NULL texts score as empty ones; a column named ``into`` is replaced."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [
            model.scores(np.array([text_statistics(t) for t in texts_of(texts.slice(at, 256))])) for at in range(0, len(texts), 256)
        ]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return in_small_batches(docs).withColumn(into, score(F.col(text)))

"""Verdicts on texts whose sources are small, unnamed or repetitive.

All texts but the labelled ones are made up for these tests.  Languages are
judged apart, so each case has one of its own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitlake.llm.outliers import judge_texts

WORDS = [f"w{k}" for k in range(3000)]


def rows(first: int, n: int, lang: str, source: str | None, mark: str = "") -> list[tuple]:
    random = np.random.RandomState(first % 100_000)
    return [(-first - k, " ".join(w + mark for w in random.choice(WORDS, 150)), lang, source) for k in range(n)]


@pytest.fixture(scope="module")
def verdicts(spark, odd_dir):
    made = rows(100_000, 600, "few", "large") + rows(110_000, 195, "few", "small", "#longer")
    made += rows(200_000, 600, "more", "large") + rows(210_000, 205, "more", "small", "#longer")
    made += rows(300_000, 600, "unnamed", None, "#longer") + rows(310_000, 60, "unnamed", "a") + rows(320_000, 60, "unnamed", "b")
    plain = rows(400_000, 300, "repeats", "a")
    words = plain[0][1].split()
    lines = [" ".join(words[k : k + 5]) for k in range(0, 50, 5)]
    made += [*plain, (-1, " ".join(words[:116] + words[:34]), "repeats", "a"), (-2, "\n".join([*lines, lines[0]]), "repeats", "a")]
    labelled = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", F.concat(F.lit("odd "), "lang").alias("lang"), "source")
    texts = spark.createDataFrame(made, labelled.schema).unionByName(labelled)
    return {r.doc_id: r for r in judge_texts(texts).collect()}


def test_a_verdict_does_not_turn_as_its_source_grows(verdicts):
    few, more = ([verdicts[-first - k].distance for k in range(195)] for first in (110_000, 210_000))
    assert max(*few, *more) < 20
    assert np.median(few) == pytest.approx(np.median(more), rel=0.3)


def test_an_unnamed_source_does_not_decide_for_small_ones(verdicts):
    assert all(verdicts[-first - k].kept for first in (310_000, 320_000) for k in range(60))


def test_repeated_words_are_enough_to_reject(verdicts):
    assert verdicts[-1].n_repeat_words == 68 and not verdicts[-1].base_failed and not verdicts[-1].kept
    assert verdicts[-2].n_dup_lines == 1 and verdicts[-2].kept


def test_good_labelled_texts_stay(spark, odd_dir, verdicts):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").collect()
    good, bad = ([v for r in labels if r.quality == q and not (v := verdicts[r.doc_id]).base_failed] for q in (1, 0))
    assert sum(v.kept for v in good) >= 0.99 * len(good) and not any(v.kept for v in bad)

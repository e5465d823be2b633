"""Packing documents into sequences, against the tokenizer and plain bounds.

All texts are made up for these tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitlake.llm import packing

TEXTS = ["one two three", None, "", " \n", "Repeat, repeat.", "Repeat, repeat.", "x y " * 700, "<|endoftext|> a", "naïve café № 9", "long " * 5000]


def packed_counts(plan, capacity):
    found = Counter()
    for times, lengths, copies in plan:
        assert lengths @ copies <= capacity and times > 0
        for length, each in zip(lengths.tolist(), copies.tolist()):
            found[length] += times * each
    return found


@pytest.mark.parametrize("lengths", [[], [7], [100] * 9, list(range(1, 101)) * 3, [34, 33, 67, 50] * 60 + [51] * 20])
def test_plans_hold_every_piece_in_few_sequences(lengths):
    counts = dict(Counter(lengths))
    plan = packing.plan_sequences(counts, 100)
    assert packed_counts(plan, 100) == counts
    if lengths:
        known = np.array(sorted(counts))
        plain = packing.pack_best_fit(known, np.array([counts[n] for n in known.tolist()]), 100)
        used = sum(m.times for m in plan)
        assert -(-sum(lengths) // 100) <= used <= sum(m.times for m in plain)


def test_best_mix_is_that_of_all_mixes():
    lengths, values = np.array([3, 5, 7]), np.array([0.3, 0.55, 0.71])
    best = max((a * 0.3 + b * 0.55 + c * 0.71) for a in range(8) for b in range(5) for c in range(4) if 3 * a + 5 * b + 7 * c <= 23)
    which, copies = packing.best_mix(lengths, values, 23)
    assert values[which] @ copies == pytest.approx(best) and lengths[which] @ copies <= 23


def test_documents_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(k % 9, t, "clash", 3) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int").repartition(3)
    packed = packing.pack_documents(docs, path, capacity=256, keep_ids=True).collect()
    whole = Tokenizer.from_file(path)
    want = []
    for doc_id, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(doc_id, k, 256 * k, tuple(ids[256 * k : 256 * k + 256])) for k in range(-(-len(ids) // 256))]
    assert sorted((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in packed) == sorted(want)
    assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in packed)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1


def test_sequences_carry_their_ids_and_empty_tables_give_none(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(k, f"text number {k}") for k in range(40)], "doc_id long, text string")
    packed = packing.pack_documents(docs, path, capacity=32, keep_ids=True)
    found = packing.sequences_of(packed).collect()
    assert all(len(r.ids) == 4 * r.length <= 128 for r in found)
    assert sum(np.frombuffer(r.ids, "<u4").tolist().count(1) for r in found) == 40
    assert packing.pack_documents(docs.limit(0), path).count() == 0

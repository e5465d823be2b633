"""Token alignment against a plain version, token by token.

All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fitlake.llm import alignment

TEXTS = [
    "The cat sat on the mat.", None, "", " ", "  two  spaces ", "naïve café 数据 😀", "a▁b", "▁", "<|endoftext|> and <s>", "x" * 300,
    "The cat sat on the mat.", "line\none\n\ntwo\t", "1234567 ###", "the the the cat", "long words " * 3000,
]
FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain_tokens():
    letters = alignment.byte_of_character()
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    out = []
    for text in TEXTS:
        a = [(k, bytes(letters[c] for c in a_model.id_to_token(k))) for k in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(k, b_model.id_to_piece(k)) for k in b_model.encode(text or "")]
        b = [(k, bytes([int(p[3:5], 16)]) if b_model.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces]
        whole = (" " + (text or "")).encode()
        same = text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b)
        out.append((a, b) if same else ([], []))
    return out


def ends(tokens):
    return np.cumsum([len(x) for _, x in tokens]).tolist()


def test_alignment_equals_that_of_single_tokens(spark):
    tokens = plain_tokens()
    links = [[(a[x][0], b[y][0]) for x, e in enumerate(ends(a)) for y, f in enumerate(ends(b)) if e == f] for a, b in tokens[:-1]]
    a, b = tokens[-1]
    place = {e: k for k, e in enumerate(ends(b))}
    links.append([(a[x][0], b[place[e]][0]) for x, e in enumerate(ends(a)) if e in place])
    counts = Counter(p for some in links for p in some)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'clash' as n_a").repartition(3)
    got = {r.doc_id: r for r in alignment.align_documents(docs, *FILES, keep_groups=True).collect()}
    assert len(got) == len(TEXTS)
    for k, ((a, b), some) in enumerate(zip(tokens, links)):
        shared, parts, x, y = sorted(set(ends(a)) & set(ends(b))), [], 0, 0
        a_ends, b_ends = ends(a), ends(b)
        for end in shared:
            p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
            parts.append(",".join(str(t) for t, _ in a[x:p]) + "|" + ",".join(str(t) for t, _ in b[y:q]))
            x, y = p, q
        groups = ";".join(parts)
        row = got[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(shared), len(some))
        assert row.groups == groups and row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(counts[p] for p in some)
        assert row.n_best == sum(counts[p] == highest[p[1]] for p in some)
    assert alignment.align_documents(docs.limit(0), *FILES).count() == 0

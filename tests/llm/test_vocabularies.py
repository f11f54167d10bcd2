"""Token counts and alignments against the tokenizer libraries, on odd and random texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from innsight.llm.alignment import align_documents, coalesce, overlaps
from innsight.llm.tokencounts import token_count

SCHEMA = "doc_id long, text string, n_a int, row string, links string"
FIXED = [None, "", " ", "a", "a ", " a", "  a  b ", "don't we'll", "x\n\n y\t", "<|endoftext|> <s> </s>", "▁ odd", "a▁b", "nul \0 end",
         "a" * 3000, "字" * 500, "\r\n" * 50, "ab " * 2000, "é é ²½ 😀"]


def texts(seed: int = 5) -> list:
    """Random strings of characters that tokenizers treat in different ways."""
    rng = random.Random(seed)
    signs = [*"abcdee  \n\t'.,!?012ñüß中文のл　\xa0\x1c\x85​😀²", "<|endoftext|>", " the", "'ll", "   ", " 12", " word"]
    return FIXED + ["".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 50 else None, t, 1, "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(5)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_are_the_library_s(spark, docs):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = docs.select("text", token_count(docs["text"], path("byte_bpe_50k.json")).alias("n")).collect()
    assert len(found) == len(texts()) + 20
    for r in found:
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text
    none = docs.limit(0)
    assert none.select(token_count(none["text"], path("byte_bpe_50k.json"))).count() == 0


def expected_alignment(rows: list) -> list[tuple]:
    a = Tokenizer.from_file(path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    found = []
    for text in rows:
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        data = (" " + (text or "")).encode()
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        side_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        # What a byte-level token holds: its characters stand for bytes, and the library can turn them back.
        side_a = [(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]
        if not text or b"".join(x for _, x in side_b) != data:
            found.append((0, 0, [], []))
            continue
        ends_a = dict(zip(np.cumsum([n for _, n in side_a]).tolist(), range(1, 10**6)))
        ends_b = dict(zip(np.cumsum([len(x) for _, x in side_b]).tolist(), range(1, 10**6)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(str(t) for t, _ in side_a[i : ends_a[end]]) + "|" + ",".join(str(t) for t, _ in side_b[j : ends_b[end]]))
            i, j = ends_a[end], ends_b[end]
            links.append((side_a[i - 1][0], side_b[j - 1][0]))
        found.append((len(side_a), len(side_b), groups, links))
    return found


@pytest.mark.parametrize("broadcast", [True, False])
def test_alignment_equals_a_plain_one(spark, docs, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr("innsight.llm.alignment.BROADCAST_PAIRS", 10)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    plain = expected_alignment([t for _, t in rows])
    weights = Counter(link for *_, links in plain for link in links)
    top = {}
    for (_, b), n in weights.items():
        top[b] = max(n, top.get(b, 0))
    expected = Counter()
    for (doc_id, _), (a, b, groups, links) in zip(rows, plain):
        best, total = sum(weights[x] == top[x[1]] for x in links), sum(weights[x] for x in links)
        checksum = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        expected[doc_id, a, b, len(groups), len(links), best, total, checksum] += 1
    found = align_documents(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    assert Counter(map(tuple, found.collect())) == expected
    assert align_documents(docs.limit(0), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0


def test_ranges_fall_into_groups_where_all_have_ended():
    a, b = (np.array([0, 2, 5]), np.array([2, 5, 6])), (np.array([0, 1, 3, 5]), np.array([1, 3, 5, 6]))
    assert [x.tolist() for x in coalesce(*a, *b)] == [[0, 0, 1], [0, 0, 0, 1]]
    assert list(zip(*(x.tolist() for x in overlaps(*a, *b)))) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 3)]

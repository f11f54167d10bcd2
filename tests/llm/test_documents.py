"""The corpus operators against brute force on small rows, with NULLs, repeats, ties and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innsight.llm import decontamination, mixing, passages, quality, sharding, similarity, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, key string"


def sentence(start: int, words: int) -> str:
    return " ".join(f"w{(start * 7919 + i * i * 31 + i) % 99991}" for i in range(words))


BASE = sentence(1, 120)
# Made-up rows: copies, near copies, a shared passage, repeated words, a long text, and odd values.
TEXTS = [
    BASE, BASE, BASE.replace("w", "W", 3), BASE.rsplit(" ", 2)[0] + " changed end", sentence(2, 80),
    sentence(3, 40) + " " + sentence(1, 30) + " " + sentence(4, 40), "tick tock " * 60, "a b", "a b", "", None, " \n ",
    "one line\none line\n\n#$ other <b>", sentence(5, 30000), "ü" * 70, "é" + "ü" * 69,
]
ROWS = [(i, t, [None, "b", "a"][i % 3], i, "x") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[0], (None, BASE, "a", 1, "x"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def count(text):
    return len(WORD.findall(text or ""))


def test_mix_spends_each_budget_exactly(docs, nothing):
    mix = mixing.mix_sources(docs)
    rows = mix.select("document.*", mix["size"].alias("words"), "source_size", "target", "taken").collect()
    total = sum(count(r[1]) for r in ROWS)
    assert len(rows) == len(ROWS)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= 2
        assert all(0 <= r.taken <= 2 * r.words for r in own)
    assert sum(count(r.text) for r in mixing.mixed_rows(mix).collect()) == sum(r.taken for r in rows)
    assert mixing.mixed_rows(mix).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_are_numbered_and_stable(docs, nothing):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == len(ROWS)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert sharding.assign_shards(nothing).count() == 0


def test_shard_weights(spark):
    shares = spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1, 3]).alias("s"))
    assert shares.where("s = 1").count() == pytest.approx(15000, rel=0.03)


def test_quality_measures(docs, nothing):
    for r in quality.judge_documents(docs).collect():
        text = next(x[1] for x in ROWS if x[0] == r.doc_id) or "" if r.doc_id is not None else None
        if text is None:
            continue
        words, seen = WORD.findall(text), {}
        for i in range(len(words) - 4):
            seen.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality.judge_documents(nothing).count() == 0


def test_a_failing_host_loses_its_clean_documents(spark):
    rows = [(i, sentence(i, 30) if i % 10 == 0 or i >= 300 else "short", "bad" if i < 300 else "good") for i in range(600)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("kept").select("host").distinct().collect() == [("good",)]
    assert judged.where("kept").count() == 300


def test_one_host_alone_is_judged_by_its_own_rate(spark):
    rows = [(1, "a b c", "h"), (2, sentence(7, 30), "h"), (3, sentence(8, 30), "h")]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.kept for r in judged} == {1: False, 2: True, 3: True}
    assert {round(r.host_rate, 6) for r in judged} == {round(1 / 3, 6)}


def test_similar_documents_match_brute_force(docs, nothing):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    found = similarity.similar_documents(docs).collect()
    assert len(found) == len(ROWS)
    for r in found:
        at = next(i for i, x in enumerate(ROWS) if x[0] == r.doc_id and len(sets[i]) == r.n_shingles)
        ids = [x[0] for x, g in zip(ROWS, group, strict=True) if g == group[at] and x[0] is not None]
        assert r.component_id == min(ids, default=None)
    named = docs.withColumn("n", F.lit(1)).withColumn("kept_key", F.lit(2)).withColumn("group", F.lit(3))
    assert similarity.one_of_each(named).count() == len(set(group))
    assert similarity.similar_documents(nothing).count() == 0


def test_near_copies_of_one_text_stay_linked(spark):
    words = BASE.split()
    texts = [" ".join(w if i != k else "new" + str(k) for i, w in enumerate(words)) for k in range(len(words))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in similarity.similar_documents(rows).collect()} == {0}


def without_passages(rows):
    """Brute force: id, bytes, removed bytes and runs, and hash of the rest of each row; NULL ids come last."""
    earlier: set[bytes] = set()
    expected = []
    for key in sorted({r[0] for r in rows}, key=lambda k: (k is None, k or 0)):
        own = set()
        for data in [(r[1] or "").encode() for r in rows if r[0] == key]:
            heads = [data[i : i + 50] for i in range(len(data) - 49)]
            gone = {i + k for i, h in enumerate(heads) if h in earlier for k in range(50)}
            own.update(heads)
            kept = bytes(b for i, b in enumerate(data) if i not in gone)
            expected.append((key, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
        earlier |= own
    return sorted(expected, key=str)


def removed_passages(df):
    found = passages.remove_passages(df).collect()
    return sorted(((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in found), key=str)


def test_texts_are_not_shuffled_to_drop_a_few_copies(spark, monkeypatch):
    monkeypatch.setattr(similarity, "attach", partial(similarity.attach, rows=20))
    rows = [(i, sentence(100 + i % 60, 30)) for i in range(65)]
    kept = similarity.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_passages_match_brute_force(docs, nothing):
    assert removed_passages(docs) == without_passages(ROWS)
    assert passages.remove_passages(nothing).count() == 0


@pytest.mark.parametrize("size", [60, 200])
def test_passages_repeated_in_one_document(spark, size):
    passage, x, y = sentence(21, 60)[:size], sentence(22, 20), sentence(23, 20)
    twice = f"{x}{passage}{y}{x}{passage}{y}"
    rows = [(1, passage), (2, twice), (2, twice), (3, sentence(24, 20)), (4, y + passage + x), (4, "a" + y + passage + x)]
    rows += [(None, f"{passage[9:]}{n}{sentence(25, 20)}{passage[9:]}{n}{sentence(25, 20)}") for n in "ab"]
    assert removed_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == without_passages(rows)


def test_each_round_cuts_its_share_of_the_stretches():
    texts = pa.array([sentence(7, 2000).encode(), sentence(8, 2000).encode()], pa.binary())
    batch = pa.RecordBatch.from_pydict({"id": pa.array([1, 2]), "mark": pa.array([0, 0]), "text": texts})
    rounds = [[x for found in passages.cut_texts(iter([batch]), turn) for x in found.to_pylist()] for turn in range(passages.ROUNDS)]
    places = sorted((r["id"], r["place"] >> 32, r["place"] >> 26 & 63) for found in rounds for r in found)
    # Together the rounds hold every head of both texts once.
    heads = [(key, start + i) for key, start, size in places for i in range(size)]
    assert heads == [(key + 1, i) for key, text in enumerate(texts) for i in range(len(text.as_py()) - passages.PASSAGE + 1)]
    assert max(map(len, rounds)) < 1.2 * len(places) / passages.ROUNDS


def test_benchmark_items_are_found(spark, docs, nothing):
    items = spark.createDataFrame([(1, sentence(1, 30)), (2, sentence(9, 30)), (3, None), (4, "a b")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 1), (5, 1), (None, 1), (7, 4), (8, 4)}
    kept = decontamination.without_items(docs, items)
    assert kept.count() == len(ROWS) - 9 and kept.columns == docs.columns
    assert decontamination.find_items(nothing, items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_edited_copies_of_items_with_common_runs_are_found(spark):
    items = [(i, f"{sentence(1, 60)} {sentence(30 + i, 6)}") for i in range(5)]
    edited = items[0][1].split()
    edited[30] = "changed"
    docs = spark.createDataFrame([(1, " ".join(edited))], "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame([*items, (9, items[0][1])], "item_id int, text string"))
    assert {r.item_id for r in found.collect()} == {0, 9}


def test_items_in_scripts_without_spaces_are_found(spark):
    # Made-up strings of Chinese and Thai letters, and a short item of each kind.
    han, thai = ("".join(chr(first + i * 7 % 40) for i in range(30)) for first in (0x4E00, 0x0E01))
    items = spark.createDataFrame([(1, han), (2, thai), (3, han[4:7]), (4, "two words"), (5, "words two")], "item_id int, text string")
    rows = [(1, f"before{han}\u3002after"), (2, thai[::-1] + thai), (3, "Only two, words."), (4, han[:5])]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 3), (2, 2), (3, 4)}


def test_items_without_an_id_are_found(spark, docs):
    items = spark.createDataFrame([(None, sentence(1, 30)), (None, sentence(2, 40)), (7, sentence(2, 40))], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(0, None), (1, None), (2, None), (3, None), (4, None), (4, 7), (5, None), (None, None)}


def test_token_files_round_trip(docs, nothing, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    files = tokens.write_tokens(docs, str(tmp_path / "a"), path, end_id=2)
    found = sorted(tokens.read_tokens(files, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in ROWS), key=lambda x: -1 if x is None else x)
    for r in found:
        assert r.start == start
        start += len(r.ids) // 4
        if r.doc_id is not None:
            text = next(x[1] for x in ROWS if x[0] == r.doc_id) or ""
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
    empty = tokens.write_tokens(nothing, str(tmp_path / "b"), path, end_id=2)
    assert tokens.read_tokens(empty, str(tmp_path / "b")).count() == 0


def test_pieces_encoded_together_equal_whole_texts():
    path = tokens.default_tokenizer()
    encoder, library = tokens.Encoder(path, 2), Tokenizer.from_file(path)
    texts = [
        "it's one  two", "new words\there ", " leading space", "end\n", "a\u00a0b c\u00a0 d", "\u0120x \u0120 y", " ", "x 's 've 12ab ...!",
        "\u65e5\u672c \u8a9e \U0001f600 e\u0301", "words here new\x1c \x1cend", "one two",
    ]
    for text in texts * 2:
        ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_texts_encoded_together_are_cut_at_words():
    path, rng = tokens.default_tokenizer(), random.Random(3)
    signs = [" ", " ", " ", "\n", "\t", "\x1c", "\u3000", "a", "the", "word", "word.", "5,", "'s", "?!", "\u00e9", "\u65e5", "\u0120"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)] + ["One line.\n\nThe next paragraph, whole."]
    encoder, library = tokens.Encoder(path, 2), Tokenizer.from_file(path)
    ids, counts = encoder.encode_all(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text
    # An empty line does not keep the words of a text from being looked up one by one.
    assert {" line.\n\nThe", " paragraph,"} <= encoder.known.keys()


def test_an_encoder_forgets_rare_pieces():
    encoder = tokens.Encoder(tokens.default_tokenizer(), 2)
    for text in (" ".join(map(str, range(n, n + 50_000))) for n in range(0, 400_000, 50_000)):
        ids = np.frombuffer(encoder.encode(text), encoder.kind)
        assert encoder.tokenizer.decode(ids[:-1].tolist()) == text
        assert len(encoder.known) <= 300_001


def test_boundaries_give_back_every_number():
    values = np.cumsum(np.random.default_rng(1).integers(0, 5000, 2000)).astype(np.uint64)
    marks = tokens.Boundaries.of(values)
    assert [marks[i] for i in range(len(values))] == values.tolist()
    assert marks.low.nbytes + marks.high.nbytes < 2 * len(values) * 2

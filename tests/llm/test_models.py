"""Held-out accuracy of the trained models, and page extraction by example."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from innsight.llm import queries, toxicity
from innsight.llm.extraction import extract_text, main_text
from innsight.llm.language import identify, train
from innsight.llm.toxicity import judge
from innsight.llm.toxicity import train as train_toxicity

PROSE = "The end of the road is a place that we had not been to, and it was as good as they said it would be."


def test_toxic_documents_held_out(spark, data_root):
    tables = str(data_root / "sf0.1")
    found = queries.toxic_documents(spark, tables).where("held_out").join(queries.table(spark, tables, "labels"), "doc_id")
    assert found.where("predicted = toxic").count() >= 0.96 * found.count()


def test_toxicity_is_learnt_outside_the_driver(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: np.array([os.getpid(), len(texts), sum(labels)], np.float32))
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 // 2) for i in range(9)], "doc_id long, toxic int")
    process, texts, toxic = toxicity.toxicity_model(docs, labels).tolist()
    assert process != os.getpid()
    assert (texts, toxic) == (9, 3)


def test_languages_held_out(spark, data_root):
    tables = str(data_root / "sf0.01")
    found = queries.document_languages(spark, tables).where("held_out").join(queries.table(spark, tables, "documents"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.94 * found.where("lang IS NOT NULL").count()


def test_offending_sentence_is_located():
    # Made-up texts: one invented insult marks the toxic ones.
    texts = [f"Number {i} is fine. " + (f"Mr{i} blatherskite. " if i % 4 == 0 else "") + "All is well." for i in range(200)]
    weights = train_toxicity(texts, [int(i % 4 == 0) for i in range(200)])
    score, offending = judge("All is well. What a blatherskite. Number 7 is fine.", weights)
    assert score >= 0.5 and len(offending) == 1 and "blatherskite" in offending[0]
    assert judge("All is well.", weights)[0] < 0.5
    assert judge(None, weights) == (0.0, []) == judge("", weights)


def test_odd_texts_have_no_language():
    net = train(["aaaa bbbb " * 20, "cccc dddd " * 20], ["x", "y"], steps=60)
    assert identify(net, ["bbbb aaaa", "dddd", None, "", "12 !"])[0] == ["x", "y", "und", "und", "und"]


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>Hello &amp; <b>wel</b>come\n now", "Hello & welcome now"),
    (f"<nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Title</h1><p>{PROSE}<p>Short.</article><footer>x</footer>",
     f"Title\n{PROSE}\nShort."),
    (f"<div class=comments><p>{PROSE}</p></div><main><p>{PROSE}</p><form>{PROSE}</form></main><script>'<p>{PROSE}'</script>", PROSE),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='has-sidebar'", "div id=social-page"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_a_wrapper_around_the_page_does_not_empty_it(wrapper, element):
    around = f"<div class=comments><p>{PROSE}</p></div><form>{PROSE}</form><div class=related>{PROSE}</div>"
    page = f"<{element}><h1>Title</h1>{f'<p>{PROSE}</p>' * 4}</{element}>{around}"
    text = "\n".join(["Title", *[PROSE] * 4])
    assert main_text(f"<body>{page}</body>") == text
    assert main_text(f"<body><{wrapper}>{page}</{wrapper.split()[0]}></body>") == text
    assert main_text(f"<body><form><{wrapper}>{page}</{wrapper.split()[0]}></form></body>") == text


def test_an_article_counts_inside_a_named_part_of_the_page():
    page = f"<div class='header-area'><article><p>{PROSE}</p><p>{PROSE}</p></article></div><div><p>{PROSE}</p></div>"
    assert main_text(page) == "\n".join([PROSE] * 3)


@pytest.mark.parametrize("value", ["x" * 600 + "> y", "<p class=sidebar hidden>" * 40, "a > b < c " * 5000])
def test_attribute_values_of_any_length_are_no_text(value):
    many = " ".join(f"data-{i}='{i}>'" for i in range(300))
    page = f"<article><div data-a=\"{value}\" {many}><p>{PROSE}</p></div><script data-a='{value}'>{PROSE}</script><p>{PROSE}</p></article>"
    assert main_text(page) == f"{PROSE}\n{PROSE}"


def test_unclosed_quotes_lose_no_text():
    # Made-up broken markup: values whose quote is never closed, or only by the next value's.
    parts = ["<p title=\"a>", "<p class='b>", "<p title=\"a>"]
    assert main_text("".join(f"{p}{PROSE}</p><p class=\"c\">{PROSE}</p>" for p in parts)) == "\n".join([PROSE] * 6)
    assert main_text(f"<p>{PROSE} 1 <b and 2</p>") == f"{PROSE} 1 <b and 2"
    start = time.process_time()
    main_text("<a b=\"<a b=\" c=\"<a b=\" " * 20000)
    main_text("<a b='" * 50000)
    assert time.process_time() - start < 10


def test_an_advert_stays_out_beside_an_article_of_odd_words():
    words = "Erung ieauver pfschber erververtz eneinen deseint " * 4
    assert main_text(f"<div class=ad>{PROSE}</div><article><p>{words}</p></article>") == words.strip()


BAR = "<div><a href=/>Home</a> <a href=/n>News</a> <a href=/k>Contact</a></div>"
# The same made-up news item in languages with and without stop words of their own.
ITEMS = [
    "The council has decided to build a bridge over the river so that people on both sides can get to work and to school faster.",
    "Городской совет принял решение построить новый мост через реку, чтобы жители обоих берегов могли быстрее добираться до работы.",
    "市议会决定在河上修建一座新桥，使两岸居民每天都能更快地上班和上学。工程将于明年春天开始，预计需要两年时间才能完成。",
    "Kaupunginvaltuusto päätti rakentaa uuden sillan joen yli, jotta molempien rantojen asukkaat pääsisivät nopeammin töihin.",
]


@pytest.mark.parametrize("item", ITEMS)
def test_articles_stay_whole_in_any_language_beside_link_bars(item):
    lines = [item[:9], item, item[:20].strip(), item]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{x}</p>" for x in lines[1:])
    assert main_text(f"<body>{BAR}<div>{article}</div>{BAR}</body>") == "\n".join(lines)
    short = f"<p>{item[:18].strip()}</p>"
    assert main_text(f"<body>{BAR}<div>{short}</div></body>") == item[:18].strip()


def test_a_list_of_sources_stays_in_its_article_and_menus_go():
    sources = "<h2>Sources</h2><ul><li><a href=1>Bridge report</a></li><li><a href=2>Minutes</a></li></ul>"
    menu = "<ul class=menu><li><a href=/>Home</a></li></ul>"
    page = f"<body><nav>{BAR}</nav><article>{menu}<p>{PROSE}</p>{sources}</article>{BAR}</body>"
    assert main_text(page) == f"{PROSE}\nSources\nBridge report\nMinutes"


def test_pages_without_rows_or_with_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, f"<p>{PROSE}</p>", "c")], "page_id int, html string, text string")
    assert [r.t for r in pages.orderBy("page_id").select(extract_text(pages["html"]).alias("t")).collect()] == ["", "", PROSE]
    assert pages.limit(0).select(extract_text(pages["html"])).count() == 0

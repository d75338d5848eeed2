"""Each kind of evidence for a page's language on its own. Pages are made up for the test."""

import random

import pytest

from jobledger.llm.language import identify_languages, train

TONGUES = {"aa": "lorem dolor amet sit", "bb": "quick brown fox jumps"}


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    say = lambda lang: " ".join(draw.choice(TONGUES[lang].split()) for _ in range(30))
    return say, train(spark.createDataFrame([(i, say(x), x) for i in range(20) for x in TONGUES], "doc_id long, text string, lang string"))


@pytest.mark.parametrize("url", ["http://h{n}.com/{lang}/x", "http://h{n}.{lang}/en-x/1"])
def test_addresses_speak_for_pages_without_text(spark, model, url):
    say, fitted = model
    pages = [(i, url.format(n=i, lang=lang), f"<p>{say(lang)}</p>") for i, lang in enumerate(["aa", "bb"] * 40)]
    pages += [(100, url.format(n=100, lang="aa"), ""), (101, url.format(n=101, lang="bb"), None)]
    got = {r.page_id: r.lang for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), fitted).collect()}
    assert got[100] == "aa" and got[101] == "bb" and len(got) == 82


def test_no_pages(spark, model):
    assert identify_languages(spark.createDataFrame([], "page_id long, url string, html string"), model[1]).collect() == []

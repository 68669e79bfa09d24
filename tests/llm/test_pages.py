import numpy as np
import pytest

from starhouse.llm import pages
from tests.llm.odd_rows import sentence


def page(article, before="<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>", after="<footer>&copy; Site</footer>"):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var x = '</p>';</script></head><body>{before}{article}{after}</body></html>"


@pytest.fixture(scope="module")
def model(spark):
    sample = [(i, page("<article>" + "".join(f"<p>{sentence(10 * i + k, 30)}</p>" for k in range(6)) + "</article>")) for i in range(60)]
    return pages.fit(spark.createDataFrame(sample, "page_id long, html string"))


LONG = [sentence(900 + i, 40) for i in range(8)]
BODY = "".join(f"<p>{t}</p>" for t in LONG[:4])
WHOLE = " ".join(LONG[:4])
PAGES = {
    page(f"<article>{BODY}</article>"): WHOLE,
    page(f"<div class='entry-content'>{BODY}</div>"): WHOLE,
    page(f"<main><h1>A  title</h1>{BODY}</main>"): f"A title {WHOLE}",
    page(f"<article>{BODY}</article><section class=comments><p>{LONG[5]}</p><p>{LONG[6]}</p></section>"): WHOLE,
    page(f"<article>{BODY}</article><aside class=sidebar><p>{LONG[5]}</p></aside>"): WHOLE,
    page(f"<div class=ad>{LONG[7]}</div><article>{BODY}<form><input> Sign up</form></article>"): WHOLE,
    f"<body><article><p>{LONG[0]}<p>Caf&eacute; &amp;\n <b>bar</b>s<br>end": f"{LONG[0]} Café & bars end",
}


def test_main_text(model):
    for source, text in PAGES.items():
        assert pages.main_text(source, model) == text


def test_generated_layouts(model):
    rng, wrong, total = np.random.default_rng(77), 0, 0
    for _ in range(150):
        nodes = pages.parse(pages.training_page(LONG, rng))
        odds = sum(tree.predict(pages.node_features(nodes)) for tree in model)
        for node, kept in zip(nodes, pages.decode(nodes, odds.tolist())):
            total += bool(node.parts)
            wrong += bool(node.parts) and kept != node.attributes.endswith(" main")
    assert wrong < 0.05 * total


def test_odd_pages(spark, model):
    odd = [None, "", "<", "<<<>>>", "</p></div>", "<p", "<!-- open", "<script>never closed", "<div>" * 3000 + "deep", "&#xZZ; &bogus; &am"]
    rows = [(i, "u", h, 1) for i, h in enumerate(odd)]
    source = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = pages.extracted(source, model).orderBy("page_id").collect()
    assert len(got) == len(odd) and all(r["text"] is not None for r in got) and [r["text"] for r in got[:2]] == ["", ""]
    assert pages.extracted(source.limit(0), model).collect() == []
    assert pages.fit(source.limit(0)) == []


def test_quotes_and_word_breaks_lose_no_text():
    parts = lambda page: [t for node in pages.parse(page) for _, t in node.parts]
    assert parts("<p data-x=don't>Hello world</p><p>It isn't lost</p><p class=\"a\"b'>End</p>") == ["Hello world", "It isn't lost", "End"]
    assert parts("<p title='a > b'>super<wbr>cali</p>") == ["super", "cali"]


def test_unclosed_tags_are_read_in_linear_time():
    """Made-up broken markup: a parser that walked up all open tags would take minutes."""
    for unit in ("<b>x</i>", "</p><b>", "<b>x<p>", "<i><div><b></i>"):
        assert len(pages.parse(unit * 50_000)) > 50_000

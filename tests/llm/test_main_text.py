"""Page parsing, and the recurrent labeller on pages it has not seen. All pages are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from regiscope.llm import main_text
from regiscope.llm.html_blocks import blocks

WORDS = "the old river town keeps its mills and bridges while people walk along slow water every spring evening".split()


def _sentence(rnd: random.Random) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(6, 30))).capitalize() + "."


def _page(rnd: random.Random, body: str) -> tuple[str, str]:
    text = [_sentence(rnd) for _ in range(rnd.randrange(2, 7))]
    return body.replace("MAIN", "".join(f"<p>{t}" for t in text)).replace("OTHER", _sentence(rnd)), "\n\n".join(text)


SEEN = '<html><head><title>t</title></head><body><nav><ul><li><a href="/a">a</a></li></ul></nav><div class="ad">OTHER</div><article>MAIN</article><footer>OTHER</footer></body></html>'
#: Layouts that occur in no page to learn from.
NEW = [
    '<body><div id="header"><a href="/">Home</a></div><div class="content">MAIN<div class="advert">OTHER</div></div><div class="sidebar">OTHER</div></body>',
    '<body><div class="cookie-notice">OTHER</div><main>MAIN</main><section id="comments"><article><p>OTHER</article><article><p>OTHER</article></section>',
    '<div class="navbar"><a href="/x">x</a></div><div class="post">MAIN<form><label>OTHER</label><button>Send</button></form></div><div id="footer">OTHER</div>',
]


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(1)
    return main_text.train(spark.createDataFrame([(_page(rnd, SEEN)[0],) for _ in range(60)] + [(None,), ("",)], "html string"))


def test_main_text_of_known_and_new_layouts(spark, model):
    rnd, rows = random.Random(2), []
    for number in range(120):
        rows.append((number, *_page(rnd, [SEEN, *NEW][number % 4]), "x"))
    pages = spark.createDataFrame(rows, "page_id long, html string, wanted string, text string")
    got = main_text.extract_main_text(pages, model).collect()
    assert len(got) == 120 and sum(r.text == r.wanted for r in got) >= 114


def test_odd_pages(spark, model):
    rows = [(None,), ("",), ("<nav>menu</nav>",), ("<",), ("<!-- open",), ("<article><p>One &amp;amp; two<script>no</article>",), ("<article><p>Again",), ("<article><p>Again",)]
    got = [r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "html string").coalesce(1), model).collect()]
    assert got[:2] == ["", ""] and got[2] == "" and got[4] == "" and got[5:] == ["One &amp; two", "Again", "Again"]
    assert main_text.extract_main_text(spark.createDataFrame([], "html string"), model).count() == 0


def test_blocks_of_untidy_markup():
    page = '<div class="postBody" id=x><p>One<b> bold</b>word<br>next &eacute;&nbsp;&lt;b&gt;<p title="a > b">Two<ul><li>x<li><a href=y>link</a></ul></div> end < 3<p'
    assert [(b.text, b.linked) for b in blocks(page)] == [("One boldword next é <b>", 0), ("Two", 0), ("x", 0), ("link", 1), ("end < 3", 0)]
    assert {"post", "body", "<p>"} <= set(blocks(page)[0].path) and "<p>" not in blocks(page)[2].path


def test_a_very_long_page_takes_linear_time(model):
    page = "<article>" + "<div><p>word <b>x" * 60_000 + "<" * 50_000 + '<a "' * 50_000
    found = blocks(page)
    assert len(found) >= 60_000 and len(main_text.label(model, [found, [], found[:3]])[0]) == len(found)


def test_gradients_equal_differences():
    rnd = np.random.default_rng(0)
    z, inner, zero = rnd.normal(size=(5, 2, 48)), rnd.normal(size=(12, 48)) * 0.3, np.zeros((2, 12))
    slope = rnd.normal(size=(5, 2, 12))

    def value() -> float:
        return float((np.stack([s[-1] for s in main_text._run(z, inner, zero, zero)[0]]) * slope).sum())

    gates, weights = main_text._back(main_text._run(z, inner, zero, zero)[0], slope, inner)
    for array, gradient, at in ((z, gates, (1, 0, 7)), (z, gates, (0, 1, 40)), (inner, weights, (3, 20))):
        base, array[at] = value(), array[at] + 1e-6
        assert abs((value() - base) / 1e-6 - gradient[at]) < 1e-3
        array[at] -= 1e-6

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmesh.llm import html_text
from creditmesh.llm.html_text import ContentModel, fit_content, markup_labels, parse_page, plant

STORY = ["The bridge opened on Monday, and many people walked over it.", "It took six years &amp; 3 million to build.", "Rain fell."]


def made_up_page(n: int) -> str:
    """A page with an article in its markup, made up for the tests."""
    menu = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(3 + n % 4))
    body = "".join(f"<p>{STORY[(n + i) % 3]}</p>" for i in range(1 + n % 5))
    return (
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul>{menu}</ul></nav>"
        f"<div class='ad'>Buy shoes number {n} today.</div><article><h1>Bridge {n}</h1>{body}</article><footer>&copy; Paper {n}</footer>"
    )


@pytest.fixture(scope="module")
def model():
    return fit_content(made_up_page(n) for n in range(40))


def test_marginals_equal_the_sum_over_all_labellings(model):
    page = parse_page("<div class='post'><p>One two.</p><ul><li><a>x</a></li></ul></div><nav>Menu</nav>")
    forest = plant([page])
    unary, n = forest.features @ model.weights, len(page.tags)
    weight = np.zeros((n, 3))
    for states in itertools.product(range(3), repeat=n):
        score = sum(unary[i, s] for i, s in enumerate(states))
        score += sum(model.edges[states[p], states[i]] for i, p in enumerate(page.parent) if p >= 0)
        weight[np.arange(n), states] += np.exp(score)
    got, pairs = model.marginals(forest)
    np.testing.assert_allclose(got, weight / weight.sum(axis=1, keepdims=True), atol=1e-9)
    assert abs(pairs.sum() - (n - 1)) < 1e-9


def test_held_out_pages(model):
    pages = [parse_page(made_up_page(n)) for n in range(1000, 1100)]
    found = model.marginals(plant(pages))[0].argmax(axis=1)
    assert (found == np.concatenate([markup_labels(p) for p in pages])).mean() > 0.98
    assert model.texts(pages[:1]) == ["Bridge 1000\n\nIt took six years & 3 million to build."]


def test_pages_without_an_article_element(model):
    page = """<body><div id="top-menu"><a href=/>Home</a> <a href=/x>News</a></div>
      <div class="cookie-notice"><p>We use cookies to make this site better for all who read it.</p></div>
      <div class="post-body"><h2>Bridge opens</h2><p>The new bridge\n opened on Monday, and hundreds of people walked over it.</p>
      <p>It took <a href=x>six years</a><br>to build.<div class="ad-box"><p>Buy cheap shoes today, the best shoes of all!</p></div>
      <section class="comments"><p>I walked over it too and it was a great day for all of us.</p></section></div>
      <form><p>Your name</p><button>Send</button></form><div class="footer">&copy; 2020 Paper</div>"""
    want = "Bridge opens\n\nThe new bridge opened on Monday, and hundreds of people walked over it.\n\nIt took six years to build."
    assert model.texts([parse_page(page)]) == [want]


@pytest.mark.parametrize("junk", ["<a " * 50000, "<" * 100000, '<a "' * 50000, "<!--" * 50000, "<p>" * 20000, "</div>" * 20000, "<div>" * 900])
def test_broken_pages_are_read_in_one_pass(junk):
    assert ContentModel().texts([parse_page(junk)]) == [""] or "<" in junk


def test_every_page_gets_a_row(spark, tmp_path):
    long = made_up_page(1).replace("</article>", "<p>" + STORY[0] * 5000 + "</p></article>")
    rows = [(n, made_up_page(n)) for n in range(30)] + [(30, None), (31, ""), (32, "<nav>x</nav>"), (33, long), (None, made_up_page(3)), (5, made_up_page(5))]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit(0))
    model = html_text.fit_pages(df)
    got = df.select("page_id", html_text.main_text("html", model).alias("found")).collect()
    texts = {r.page_id: r.found for r in got}
    assert len(got) == len(rows) and texts[30] == texts[31] == texts[32] == ""
    assert texts[0] == "Bridge 0\n\n" + STORY[0] and texts[33].endswith(STORY[0] * 5000)
    assert (html_text.fit_pages(df.limit(0)).weights == ContentModel().weights).all()

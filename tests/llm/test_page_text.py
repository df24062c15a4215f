import random

import numpy as np
import pytest

from workflux.llm.page_text import Page, choose, laid_out_page, main_text, train

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home page</a><li><a href="/b">About us</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy this now, it is cheap.</div>
<article><h1>A  title &amp; more</h1><p><b>First &lt;part&gt;<br>goes on.<p>Second
 part with some more words.</p></article><div class="comments"><p>I liked this a lot, thanks.</p></div><footer>&copy; us"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>" * 3000, "x"), (5, "<a href='", "x"), (1, PAGE, "x")]
    rows += [(10 + i, "<p>" + " ".join(f"w{i * j % 97}" for j in range(1, 5 + i % 40)) + "</p>", "x") for i in range(60)]
    return spark.createDataFrame(rows, "page_id long, html string, text string")


def test_main_text(pages):
    trees = train(pages)
    got = {r.page_id: r.text for r in main_text(pages, trees).collect()}
    assert got[1] == "A title & more\nFirst <part> goes on.\nSecond part with some more words."
    assert got[2] == got[3] == got[4] == "" and len(got) == 65
    rng, right, total = random.Random(77), 0, 0  # pages that the training hasn't seen
    for _ in range(100):
        page = Page(laid_out_page(rng, ["some words in a row", "a few", "one more paragraph, a little longer than others"]))
        kept = choose(trees.log_odds(page.features()), page.parent)
        right += sum(kept[e] == ("data-main" in page.attributes[e]) for e, _, _ in page.texts)
        total += len(page.texts)
    assert right > 0.9 * total


def test_choice_is_the_best_consistent_one():
    rng = np.random.default_rng(0)
    for _ in range(50):
        n = 9
        parent = [-1, *(int(rng.integers(0, i)) for i in range(1, n))]
        odds = rng.normal(size=n)
        sets = [s for s in ([bool(k >> i & 1) for i in range(n)] for k in range(1 << n)) if all(not s[i] or s[parent[i]] for i in range(1, n))]
        assert np.isclose(odds[choose(odds, parent)].sum(), max(odds[s].sum() for s in map(np.array, sets)))


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0

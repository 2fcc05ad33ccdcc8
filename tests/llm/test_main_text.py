"""Main text of made-up pages, and exact marginals against all labellings of small trees."""

from __future__ import annotations

import random
import time
from itertools import product

import numpy as np
import pytest

from tabml.llm.main_text import Page, extract_main_text, marginals, markup

PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/x">{menu}</a></li><li><a href="/y">{menu} two</a></li></ul></nav><!-- <p>no</p> -->'
    '<div class="{ad}">Buy {menu} now.</div><article><h1>{title}</h1><p><b>{title} &amp;  goes\n on.<br><p>{body}</p></article>'
    "<footer>&copy; {menu}</footer>{end}"
)


def made_up_pages(n, ad="ad"):
    draw = random.Random(n)
    word = lambda k: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(k))
    for i in range(n):
        title, body = word(4), word(draw.randrange(3, 90))
        end = "</body></html>" if i % 3 else ""
        yield PAGE.format(menu=word(1), ad=ad, title=title, body=body, end=end), f"{title}\n{title} & goes on.\n{body}"


def test_extracted_text_of_new_pages(spark):
    labelled = spark.createDataFrame(list(made_up_pages(60)), "html string, main_text string")
    test = [*made_up_pages(41), *made_up_pages(42, "sidebar")]
    rows = [(i, html, "clash") for i, (html, _) in enumerate(test)] + [(900, None, ""), (900, None, ""), (None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = extract_main_text(pages, labelled).collect()
    texts = {r.page_id: r.main_text for r in got}
    assert len(got) == len(rows) and texts[900] == texts[None] == ""
    assert [texts[i] for i in range(len(test))] == [text for _, text in test]
    assert extract_main_text(pages.limit(0), labelled.limit(0)).count() == 0


def test_blocks_of_broken_markup():
    page = Page("one <b>two<div>three<li>a<li>b</div>four &lt;x&gt; 1 < 2<p>five<script>never ends")
    assert page.texts == ["one two", "three", "a", "b", "four <x> 1 < 2", "five"]


@pytest.mark.parametrize("html,texts", [
    ("<p>one</p><button-group>two</button-group><title-card>three</title-card>", ["one", "two", "three"]),
    ("<p>one<svg/></p><p>two</p><p>three<svg><text>no</text></svg>", ["one", "two", "three"]),
    ("<p>one</p><button>no</button ><p>two<button>three</p>", ["one", "twothree"]),
    ("<p class=\"a\"\" id=it's>one</p><p title='>'>two</p><p a=\"b>three</p>", ["one", "two", "three"]),
    ("one<hr>two<hr/>three<br>four", ["one", "two", "three four"]),
    ("one<!-->two<!-- no --><?php no ?>three<!-- no", ["onetwothree"]),
    ("one<SCRIPT src=x/>no</script\n>two<p", ["onetwo"]),
])
def test_blocks_of_odd_markup(html, texts):
    assert Page(html).texts == texts


@pytest.mark.parametrize("piece", ["<a ", "<", "<p a=\"", "<button>", "</p", "<!--", "<p a='\">", "<svg>", "</script ", "<div>"])
def test_a_megabyte_of_broken_markup(piece):
    start = time.process_time()
    html = piece * (1_000_000 // len(piece)) + "b=\" > \""
    assert sum(1 for _ in markup(html)) <= len(html)
    assert time.process_time() - start < 5


def test_marginals_against_all_labellings():
    draw = np.random.default_rng(3)
    for _ in range(20):
        n = int(draw.integers(1, 8))
        parents = np.array([-1] + [int(draw.integers(-1, i)) for i in range(1, n)])
        evidence, pairs = draw.normal(size=n), draw.normal(size=(2, 2))
        weight, good = 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=n):
            own = np.exp(sum(evidence[i] * labels[i] for i in range(n)) + sum(pairs[labels[p], labels[i]] for i, p in enumerate(parents) if p >= 0))
            weight += own
            good += own * np.array(labels)
        assert marginals(parents, evidence, pairs) == pytest.approx(good / weight)

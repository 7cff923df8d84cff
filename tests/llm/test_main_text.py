"""Main text of pages made up for the test: exact marginals, text outside blocks, adverts, form fields, deep nesting."""

from __future__ import annotations

import math
import time
from itertools import product

import pytest

from strata.llm import main_text


@pytest.fixture(scope="module")
def model():
    return main_text.ContentModel(main_text.LABELLED_PAGES)


@pytest.mark.parametrize("html", [
    "<div><p>One<p>Two <a>three</a></div><ul class=menu><li><a>x</a><li>y</ul>",
    "<div class=ad>Buy</div><article><h1>T</h1><div><p>Some words of a story.</p></div></article>loose",
    "", "text",
])
def test_messages_give_the_marginals_of_all_labellings(model, html):
    blocks = main_text.PageTree(html).blocks
    size = sum(b.chars for b in blocks)
    total, content = 0.0, [0.0] * len(blocks)
    for labels in product((0, 1), repeat=len(blocks)):
        p = math.exp(sum(model.own[t][x] for b, x in zip(blocks, labels) for t in main_text.traits(b, size) if t in model.own))
        for b, x in zip(blocks, labels):
            p *= model.page[x] if b.parent < 0 else model.child[labels[b.parent]][x]
        total += p
        content = [c + p * x for c, x in zip(content, labels)]
    assert model.marginals(blocks) == pytest.approx([c / total for c in content])


@pytest.mark.parametrize("html, text", [
    ("<body>Only text in the body of this page.</body>", "Only text in the body of this page."),
    ("<p>Fragment only.</p>", "Fragment only."),
    ("Plain text", "Plain text"),
    ("<main><p>The story goes on for a while and then ends.</p></main><div class=promo><p>Buy one, get one free today</p></div>",
     "The story goes on for a while and then ends."),
    ("<article><p>Choose <input> one <select><option>a</select> or <button>x</button> two.</p></article>", "Choose one or two."),
    ("<article><p>Say <script>1</script>it</p></article>", "Say it"),
    ("<noscript><p>no</noscript><article><p>Hello there all of you.</p></article>", "Hello there all of you."),
])
def test_text_of_odd_pages(model, html, text):
    assert model.main_text(html) == text


def test_deep_pages_take_time_in_proportion(model):
    start = time.perf_counter()
    assert model.main_text("<div>" * 30_000 + "text" + "</x></div>" * 30_000) == "text"
    assert time.perf_counter() - start < 20  # about one second; a scan of all open elements for each one takes minutes

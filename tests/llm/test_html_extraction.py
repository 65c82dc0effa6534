"""Main text of made-up pages not seen in training, of the test pages, and consistent choices."""

import html
import itertools
import random
import re
import time

import numpy as np
import pytest

from netweave.llm import html_extraction as ext


@pytest.fixture(scope="module")
def trees():
    return ext.train()


def test_held_out_pages(trees):
    rng, hit, said, wanted = random.Random(99), 0, 0, 0
    pages = [ext.training_page(rng) for _ in range(200)]
    for page, text in zip(pages, ext.main_texts(pages, trees)):
        want = re.findall(r"\bx[a-z]+", re.sub("<[^>]*>", " ", page))
        found = text.split()
        hit += sum(w.startswith("x") for w in found)
        said += len(found)
        wanted += len(want)
    assert hit / said > 0.97 and hit / wanted > 0.97


def test_articles_of_the_test_pages(spark, tables, trees):
    rows = spark.read.parquet(f"{tables}/pages.parquet")
    wrong = 0
    for r in ext.extract_main_text(rows, trees).join(rows.select("page_id", "html"), "page_id").collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        want = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        wrong += r.text.split() != want
    assert wrong == 0


def test_markup_and_odd_pages(trees):
    pages = [None, "", "   ", "<", "<script>x", "<article><h1>A &amp;  b</h1><p>One<br>two,\n <i>th</i>ree and more.<p>Last &lt;p&gt;.</article>"]
    assert ext.main_texts(pages, trees)[:3] == [""] * 3
    assert ext.main_texts(pages, trees)[4:] == ["", "A & b\n\nOne two, three and more.\n\nLast <p>."]


def test_head_without_end_tag(trees):
    article = "<article><h1>A title</h1><p>One, two, three and more.<p>The last one, at the end.</article>"
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p {}</style>\n"
    want = "A title\n\nOne, two, three and more.\n\nThe last one, at the end."
    pages = [f"{head}{between}{article}" for between in ("</head><body>", "<body>", "")]
    assert ext.main_texts(pages, trees) == [want] * 3
    assert "".join(ext.Page(f"{head}Bare text").runs[-1][1]).strip() == "Bare text"


def test_choices_are_consistent_and_best():
    rng = np.random.default_rng(3)
    for _ in range(40):
        parents = [-1, *(int(rng.integers(i)) for i in range(1, 8))]
        odds = rng.normal(size=8)
        legal = [c for c in itertools.product((0, 1), repeat=8) if all(c[i] <= c[p] for i, p in enumerate(parents) if i)]
        assert tuple(ext.consistent(parents, odds).astype(int)) == max(legal, key=lambda c: odds @ np.array(c))


def test_buttons_give_no_text_and_unclosed_tags_no_delay(trees):
    # Made-up pages.
    prose = "<p>" + "Some words of prose, and more of them. " * 8
    page = f"<body><nav><a href=x>Home</a></nav><article>{prose}<button class=b>Buy</button>{prose}</article></body>"
    text = ext.main_texts([page], trees)[0]
    assert "Buy" not in text and text.count("\n\n") == 1

    def seconds(n):
        begin = time.process_time()
        ext.Page("<article>" + "<b>word</i> " * n)
        return time.process_time() - begin

    seconds(500)
    assert seconds(32_000) < 20 * max(seconds(4_000), 0.005)

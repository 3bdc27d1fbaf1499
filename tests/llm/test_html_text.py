"""Main text of pages made up for the tests, and the minimum cut against all labellings."""

import itertools
import random
import time

from salesmart.llm.html_text import extract, main_text, source_side

PARAGRAPH = "A paragraph that says something at length about the subject of the page. " * 3


def test_cut_is_the_cheapest_of_all_labellings():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 9)
        margins = [rng.randint(-9, 9) / 4 for _ in range(n)]
        edges = [(i - 1, i, rng.randint(1, 6) / 4) for i in range(1, n)]
        edges += [(*sorted(rng.sample(range(n), 2)), rng.randint(1, 6) / 4) for _ in range(n // 2)] if n > 1 else []

        def cost(kept):
            wrong = sum(abs(m) for m, k in zip(margins, kept) if k != (m > 0))
            return wrong + sum(c for a, b, c in edges if kept[a] != kept[b])

        least = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(source_side(margins, edges)) - least) < 1e-6


def test_lists_and_tables_between_paragraphs_stay():
    page = f"<div><p>{PARAGRAPH}</p><ul><li>One egg<li>Salt</ul><table><tr><td>Oven<td>180 C</table><p>{PARAGRAPH}</p></div>"
    text = PARAGRAPH.strip()
    assert main_text(f"<ul><li><a href=/>Home</a><li><a href=/b>About us</a></ul>{page}") == f"{text}\nOne egg\nSalt\nOven\n180 C\n{text}"


def test_a_page_of_one_short_text_is_that_text():
    assert main_text("<html><body><div>Back soon.</div></body></html>") == "Back soon."


def test_sections_named_after_their_subject_stay():
    for name in ("share-prices", "text-search"):
        tools = "<div class=share-buttons>Share this</div>"
        page = f"<article><p>{PARAGRAPH}</p><section class={name}><p>{PARAGRAPH}</p></section>{tools}</article>"
        assert main_text(page) == f"{PARAGRAPH.strip()}\n{PARAGRAPH.strip()}"


def test_a_page_with_very_many_blocks_takes_seconds():
    start = time.monotonic()
    text = main_text("<nav><a href=/>Home</a></nav><article>Some text here</article><div class=ad>Buy</div>" * 17_000)
    assert text.count("Some text here") == 17_000 and "Buy" not in text
    assert time.monotonic() - start < 30


def test_null_empty_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "<p>Hello", "x")]
    found = extract(spark.createDataFrame(rows, "page_id long, html string, n_chars string")).collect()
    assert [r.text for r in found] == ["", "", "Hello"]
    assert extract(spark.createDataFrame([], "page_id long, html string")).count() == 0

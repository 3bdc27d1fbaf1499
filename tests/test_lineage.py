"""The outcome of each line, and files taken back, on order lines made up for the tests."""

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from fixtures import CLEAN, DIRTY, fact_df, fact_row, feed_df, feed_rows

from salesmart.operators import normalize, products
from salesmart.plans.warehouse import FACT_TABLE

START = dt.datetime(2025, 3, 5)


def priced(line, quantity):
    return (*line[:5], quantity, *line[6:])


FILES = {
    1: CLEAN[:3],
    2: [priced(CLEAN[1], "7"), CLEAN[3]],
    3: DIRTY + CLEAN[4:],
    4: CLEAN[:3],  # The first file once more.
    5: [priced(CLEAN[2], "9"), priced(CLEAN[1], "8"), CLEAN[4]],
}
HISTORY = [fact_row(1, "2025-03-01"), fact_row(1, "2025-03-01"), fact_row(50, "2025-03-02")]


def feed_of(spark, files):
    return feed_df(spark, [r for i, f in files.items() for r in feed_rows(f, i, START + dt.timedelta(hours=i))])


def rows(wh):
    return Counter(tuple(r) for r in wh.table(FACT_TABLE).collect())


def test_lines_that_contradict_their_product(spark):
    sold = [("Toys", "10"), ("Books", "10"), ("Books", "20"), ("Toys", "30")]
    history = products.sales_history(fact_df(spark, [fact_row(i, "2025-01-01", c, price=p) for i, (c, p) in enumerate(sold)]))
    assert [tuple(r) for r in history.collect()] == [("P1", "Books", Decimal(10))]

    def line(i, category, price, product="P1"):
        return (i, "2025-03-01", "C1", product, category, "1", price, "0", "S1", "Card")

    lines = [
        line(1, "Books", "20.00"), line(2, "Books", "20.0001"), line(3, "Books", "5"), line(4, "books", "4.9999"),
        line(5, " ", None), line(6, None, None), line(7, "Toys", "99", "P2"), line(8, "Toys", "99", None),
    ]
    found = products.contradicting_lines(normalize.normalize_types(feed_df(spark, feed_rows(lines, 1))), history)
    assert {r.line_no: r.findings for r in found.collect()} == {2: ["price"], 4: ["category", "price"], 5: ["category"]}

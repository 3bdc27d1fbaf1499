"""Small hand-checked feeds and fact tables built in the tests.

The order lines below are made up for the tests; ids, customers and stores do
not refer to anything real.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.schemas import FACT, FEED_RAW

T0 = dt.datetime(2025, 3, 5, 2, 0, 0)

CLEAN = [
    # order_id, order_date, customer_id, product_id, category, quantity, unit_price, discount, store_id, payment_method
    (1, "2025-03-01", "C1", "P1", "Books", "3", "20.00", "0.10", "S1", "Card"),
    (2, "2025-03-01", "C2", "P2", "Toys", "1", "0.10", "0.25", "S2", "Cash"),
    (3, "2025-03-02", "C1", "P3", "Toys", "2", "50.00", "0", "S1", "Card"),
    (4, "2025-03-02", "C3", "P4", "Books", "1", "80.00", "1", "S2", "Cash"),
    (5, "2025-03-03", "C2", "P5", "Samples", "4", "0", "0", "S1", "Cash"),
    (6, "2025-03-03", "C3", "P6", "Books", "5", "25.00", "0.20", "S2", "Card"),
]

DIRTY = [
    (11, "2025-03-04", "C1", "P1", "Books", "0", "20.00", "0.10", "S1", "Card"),
    (12, "2025-03-04", "C1", "P1", "Books", "-1", "-5.00", "1.50", "S1", "Card"),
    (13, "2025-03-04", None, "P1", None, "1", "20.00", "-0.01", "S1", "Card"),
    (14, "2025-13-01", "C1", "P1", "Books", "x", "20.00", "0.10", "S1", "Card"),
    (15, "2025-03-04", "C1", "P1", "Books", "1", "20.00", "0.10", "S1", "Card"),
    (15, "2025-03-04", "C2", "P2", "Toys", "1", "10.00", "0.10", "S2", "Cash"),
    (None, "2025-03-04", "C1", "P1", "Books", "1", "20.00", "0.10", "S1", "Card"),
    (None, "2025-03-04", "C2", "P2", "Toys", "1", "10.00", "0.10", "S2", "Cash"),
]


def feed_rows(lines, batch_id: int, start: dt.datetime = T0, first_line: int = 1):
    """Raw feed rows for one batch: line numbers from ``first_line``, one second apart."""
    out = []
    for i, line in enumerate(lines):
        out.append(tuple(line) + (batch_id, first_line + i, start + dt.timedelta(seconds=i)))
    return out


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_RAW)


def fact_df(spark, rows=()):
    return spark.createDataFrame(list(rows), FACT)


def fact_row(order_id, day, category="Books", store="S1", quantity=1, price="10.00", discount="0", net=None):
    price, discount = Decimal(price), Decimal(discount)
    gross = (quantity * price).quantize(Decimal("0.01"))
    disc = (quantity * price * discount).quantize(Decimal("0.01"))
    net = Decimal(net) if net is not None else (quantity * price * (1 - discount)).quantize(Decimal("0.01"))
    return (order_id, dt.date.fromisoformat(day), "C1", "P1", category, quantity, price, discount, store, "Card", gross, disc, net)

"""The three money measures of an order line, computed in exact decimals.

Each measure is rounded half up to cents on its own, from the unrounded product,
so net sales is not always gross sales minus the discount amount.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MEASURE


def _one() -> Column:
    """decimal(1,0) one: keeps 1 - discount at decimal(10,6), so that
    int * decimal(16,4) * decimal(10,6) is exactly decimal(38,10)."""
    return F.lit(Decimal(1))


def _cents(x: Column) -> Column:
    return F.round(x, 2).cast(MEASURE)


def gross_sales(quantity: Column, unit_price: Column) -> Column:
    return _cents(quantity * unit_price)


def discount_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    return _cents(quantity * unit_price * discount)


def net_sales(quantity: Column, unit_price: Column, discount: Column) -> Column:
    return _cents(quantity * unit_price * (_one() - discount))

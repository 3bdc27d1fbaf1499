"""Add gross, discount and net amounts to typed lines, and show a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money


def enrich(typed: DataFrame) -> DataFrame:
    """Typed lines plus the three measures; a measure is null when an input is null."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount")
    return typed.withColumns(
        {
            "gross_sales": money.gross_sales(q, p),
            "discount_amount": money.discount_amount(q, p, d),
            "net_sales": money.net_sales(q, p, d),
        }
    )


PREVIEW_COLUMNS = [
    "order_id",
    "batch_id",
    "line_no",
    "order_date",
    "category",
    "quantity",
    "gross_sales",
    "discount_amount",
    "net_sales",
]


def sales_preview(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines by order id (then batch, line), a quick look after enrichment.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best n rows,
    so nothing close to the whole feed is sorted or moved.
    """
    return (
        enriched.where(F.col("order_id").isNotNull())
        .orderBy("order_id", "batch_id", "line_no")
        .limit(n)
        .select(PREVIEW_COLUMNS)
    )

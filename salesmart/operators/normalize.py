"""Type raw feed lines: dates, whole quantities, exact decimal prices and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import (
    parse_discount,
    parse_iso_date,
    parse_price,
    parse_whole_quantity,
)
from salesmart.schemas import LINE_KEY, ORDER_COLUMNS, TEXT_COLUMNS, TYPED_LINE


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): a line landed twice is a copy and counts once.

    Copies agree in everything but the time they were landed, so they are equal rows
    without it. That is a hash aggregate, with no sort, whose shuffle spreads every
    batch and order id over all tasks; copies collapse map-side first.
    """
    return feed.select(*LINE_KEY, *ORDER_COLUMNS).distinct()


def type_lines(lines: DataFrame) -> DataFrame:
    """Type every line in one projection; malformed values become null, no line is dropped.

    Text columns pass through untouched (no trimming, case kept, blanks stay).
    """
    return lines.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("order_id").cast("bigint").alias("order_id"),
        parse_iso_date("order_date").alias("order_date"),
        *[F.col(c).alias(c) for c in TEXT_COLUMNS[:3]],
        parse_whole_quantity("quantity").alias("quantity"),
        parse_price("unit_price").alias("unit_price"),
        parse_discount("discount").alias("discount"),
        *[F.col(c).alias(c) for c in TEXT_COLUMNS[3:]],
    ).select([f.name for f in TYPED_LINE.fields])


def normalize_types(feed: DataFrame) -> DataFrame:
    """The typed feed: distinct lines, each field typed by the rules above."""
    return type_lines(distinct_lines(feed))

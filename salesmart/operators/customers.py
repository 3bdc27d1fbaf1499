"""Different customers of any period, from one mergeable summary per day.

Daily customer counts cannot be added up: a customer who orders on two days would count
twice. A HyperLogLog sketch can. The summary table has a sketch and a row count per day,
and days that receive more orders get a further row with those alone, since sketches
merge. A period is then counted without reading an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_TABLE = "customer_days"
# 2 ** 16 registers: a standard error of 0.4 %, at most 64 KB a day.
PRECISION = 16


def day_summaries(orders: DataFrame) -> DataFrame:
    """order_date, order_count, customers: what to append to the summary table after these orders were loaded."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"), F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")
    )


def rolling_active_customers(summaries: DataFrame, days: int) -> DataFrame:
    """Per day its trailing period's customers (estimated, within 2 %) and orders (exact).

    The window runs over one row per calendar day.
    """
    by_day = summaries.groupBy("order_date").agg(
        F.sum("order_count").alias("order_count"), F.hll_union_agg("customers").alias("customers")
    )
    period = Window.orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
    return by_day.select(
        "order_date",
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(period)).cast("double").alias("active_customers"),
        F.sum("order_count").over(period).alias("order_count"),
    )

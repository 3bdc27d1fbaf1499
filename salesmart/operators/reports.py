"""Reports over the fact table and the marts.

Reports that only re-order or re-read a mart take the mart DataFrame, which is
tiny, so their sorts and single-partition windows cost nothing. Reports on the
fact table are aggregates or a top-k and never sort the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.ratios import percent_half_up
from salesmart.operators import marts
from salesmart.operators.marts import money_sum

FACT_TOP_COLUMNS = [
    "order_id",
    "order_date",
    "category",
    "quantity",
    "gross_sales",
    "discount_amount",
    "net_sales",
    "store_id",
    "payment_method",
]


def overall_summary(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count("*").cast("bigint").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount_amount").alias("total_discount"),
        money_sum("net_sales").alias("net_sales"),
    )


def discount_analysis(fact: DataFrame) -> DataFrame:
    """Per category: gross, discount, net and discount as a percent of gross."""
    return (
        fact.groupBy("category")
        .agg(
            money_sum("gross_sales").alias("gross_sales"),
            money_sum("discount_amount").alias("total_discount"),
            money_sum("net_sales").alias("net_sales"),
        )
        .withColumn("discount_percentage", percent_half_up(F.col("total_discount"), F.col("gross_sales")))
        .orderBy(F.desc("total_discount"), F.asc("category"))
    )


def category_share(category_mart: DataFrame) -> DataFrame:
    """Each category's percent of all net sales, from the (small) category mart.

    The window has no partition key on purpose: it runs over one row per
    category, never over order rows.
    """
    total = F.sum("net_sales").over(Window.partitionBy())
    return (
        category_mart.select("category", "net_sales")
        .withColumn("sales_percentage", percent_half_up(F.col("net_sales"), total))
        .orderBy(F.desc("net_sales"), F.asc("category"))
    )


def top_orders(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the largest net sales, ties by order id, ranked 1..k.

    ``orderBy(..).limit(k)`` plans as TakeOrderedAndProject: each task keeps k
    rows, so the ranking window below sees at most k rows.
    """
    order = [F.desc("net_sales"), F.asc("order_id")]
    top = fact.select(FACT_TOP_COLUMNS).orderBy(*order).limit(k)
    ranked = top.withColumn("order_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(["order_rank"] + FACT_TOP_COLUMNS).orderBy("order_rank")


def daily_performance(daily_mart: DataFrame) -> DataFrame:
    return daily_mart.orderBy("order_date")


def category_performance(category_mart: DataFrame) -> DataFrame:
    return category_mart.orderBy(F.desc("net_sales"), F.asc("category"))


def store_performance(store_mart: DataFrame) -> DataFrame:
    return store_mart.orderBy(F.desc("net_sales"), F.asc("store_id"))


def payment_performance(payment_mart: DataFrame) -> DataFrame:
    return payment_mart.orderBy(F.desc("net_sales"), F.asc("payment_method"))


def net_totals(mart: DataFrame, key: str, by_value: bool) -> DataFrame:
    """Total net sales per key read back from a mart; largest first unless by key."""
    out = mart.groupBy(key).agg(money_sum("net_sales").alias("total_net_sales"))
    if by_value:
        return out.orderBy(F.desc("total_net_sales"), F.asc(key))
    return out.orderBy(key)


def table_verification(fact: DataFrame) -> DataFrame:
    """Rows, unique orders, duplicates, first and last date of a fact table."""
    per_id = fact.groupBy("order_id").agg(
        F.count("*").alias("_rows"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count("order_id").cast("bigint").alias("unique_orders"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    ).select(
        "total_rows",
        "unique_orders",
        (F.col("total_rows") - F.col("unique_orders")).cast("bigint").alias("duplicate_orders"),
        "first_date",
        "last_date",
    )


def approx_unique_orders(fact: DataFrame, register_bits: int = 16) -> DataFrame:
    """Estimated distinct order ids per date, with the exact row count.

    The sketch counts exactly while a date has few ids, where one missed id would already be
    several percent, and has a standard error under 0.5% beyond. Its buffer has a fixed size.
    """
    return fact.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(register_bits))).cast("double").alias("approx_unique_orders"),
        F.count("*").cast("bigint").alias("row_count"),
    )


def mart_consistency_check(fact: DataFrame) -> DataFrame:
    """Each mart's order count and net sales against the overall totals.

    One grouping-sets scan yields the four marts and the grand total together.
    """
    rows = marts.mart_rows(fact, with_overall=True)
    per_mart = rows.groupBy("mart").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        money_sum("net_sales").alias("net_sales"),
    )
    everything = Window.partitionBy()
    overall_count = F.max(F.when(F.col("mart") == "overall", F.col("order_count"))).over(everything)
    overall_net = F.max(F.when(F.col("mart") == "overall", F.col("net_sales"))).over(everything)
    return (
        per_mart.withColumn(
            "consistent",
            (F.col("order_count") == overall_count) & (F.col("net_sales") == overall_net),
        )
        .where(F.col("mart") != "overall")
        .select("mart", "order_count", "net_sales", "consistent")
    )


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Order ids stored more than once, and whether all their copies are identical.

    Ids are counted on their own first, so whole rows are only read for the few that
    repeat. Copies are identical when the smallest and largest whole row of the id are equal.
    """
    repeated = fact.groupBy("order_id").count().where(F.col("count") > 1).select(F.col("order_id").alias("repeated_id"))
    row = F.struct(*[F.col(c) for c in fact.columns if c != "order_id"])
    copies = fact.join(repeated, F.col("order_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    per_id = copies.groupBy("order_id").agg(
        F.count("*").cast("bigint").alias("row_count"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return per_id.select(
        "order_id", "row_count", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def partition_filter(fact: DataFrame, day: dt.date | str = dt.date(2024, 12, 24)) -> DataFrame:
    """All fact rows of one order date; on a date-partitioned table this reads one folder."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return fact.where(F.col("order_date") == F.lit(day))


def cluster_filter_sum(fact: DataFrame, category: str = "Electronics") -> DataFrame:
    """Total net sales of one category, matched exactly; the filter reaches the scan,
    where row-group statistics of the category-sorted files skip the rest."""
    return (
        fact.where(F.col("category") == F.lit(category))
        .groupBy("category")
        .agg(money_sum("net_sales").alias("total_sales"))
    )

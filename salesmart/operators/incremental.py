"""Insert-only loading: which feed lines are new to the fact table.

The target's keys are never collected: new lines come from a left anti join on
order_id, which Spark runs as a shuffle join (or a broadcast, when adaptive
execution sees a small side). Lines without an order id never match, so they
are split off before the join instead of piling into one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import ENRICHED_LINE

COMPARED_COLUMNS = [
    "order_date",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "store_id",
    "payment_method",
]


def existing_keys(fact: DataFrame) -> DataFrame:
    """The distinct order ids already in the fact table (reads only that column)."""
    return fact.select("order_id").distinct()


def new_lines(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines whose order id is not in the fact table; null ids are always new.

    A changed line with a known id is skipped; repeats of a new id all survive.
    """
    keyed = lines.where(F.col("order_id").isNotNull())
    unkeyed = lines.where(F.col("order_id").isNull())
    fresh = keyed.join(fact.select("order_id"), "order_id", "left_anti").select(lines.columns)
    return fresh.unionByName(unkeyed)


def tag_known(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines plus ``known``: true when the order id already occurs in the fact table."""
    keys = existing_keys(fact).withColumn("known", F.lit(True))
    keyed = (
        lines.where(F.col("order_id").isNotNull())
        .join(keys, "order_id", "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
        .select(lines.columns + ["known"])
    )
    unkeyed = lines.where(F.col("order_id").isNull()).withColumn("known", F.lit(False))
    return keyed.unionByName(unkeyed)


def load_reconciliation(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Source, already-loaded and new line counts, taken before anything is written."""
    tagged = tag_known(lines, fact)
    return tagged.agg(
        F.count("*").cast("bigint").alias("source_records"),
        F.count_if(F.col("known")).cast("bigint").alias("already_loaded"),
        F.count_if(~F.col("known")).cast("bigint").alias("new_records"),
    )


def changed_resends(typed: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines re-sending a loaded order with different values, and which columns differ.

    A column differs when the line's value is not equal (by value, nulls equal)
    to that column in at least one fact row of the id. Instead of pairing each
    line with each fact row, the fact side is first reduced to one row per id
    holding, per column, min, max and null count: "all rows equal v" is then
    ``min == max == v`` with no nulls (or all null when v is null).
    """
    aggs = [F.count("*").alias("_n")]
    for c in COMPARED_COLUMNS:
        aggs += [
            F.min(c).alias(f"_lo_{c}"),
            F.max(c).alias(f"_hi_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"_nul_{c}"),
        ]
    # Only the orders that the feed sends again are compared.
    sent = typed.select("order_id").where("order_id is not null").distinct()
    per_id = fact.join(sent, "order_id", "left_semi").groupBy("order_id").agg(*aggs)
    joined = typed.where(F.col("order_id").isNotNull()).join(per_id, "order_id", "inner")
    flags = []
    for c in COMPARED_COLUMNS:
        all_null = F.col(f"_nul_{c}") == F.col("_n")
        all_equal = (
            (F.col(f"_nul_{c}") == 0)
            & (F.col(f"_lo_{c}") == F.col(c))
            & (F.col(f"_hi_{c}") == F.col(c))
        )
        same = F.when(F.col(c).isNull(), all_null).otherwise(F.coalesce(all_equal, F.lit(False)))
        flags.append(F.when(~same, F.lit(c)))
    changed = F.array_compact(F.array(*flags))
    return (
        joined.select("batch_id", "line_no", "order_id", changed.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def enriched_columns() -> list[str]:
    return [f.name for f in ENRICHED_LINE.fields]

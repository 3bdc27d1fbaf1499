"""Positions of rows in an order, and running sums, without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

BLOCK = 4096


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """``rows`` plus ``place`` (from 0, in ``order``, within ``group``) and ``size`` (the group's rows).

    The rows are range-sorted and written with their number in the sorted partition. How many
    rows of a group lie in earlier partitions is then a sum over one row per group and
    partition, so a group may spread over any number of tasks. ``group`` must not be null.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    written = staged(spark, ordered.withColumn("_at", F.monotonically_increasing_id()), label)
    written = written.withColumn("_part", F.shiftright("_at", 33))
    runs = written.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group, "_part", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("size"),
    )
    return (
        written.join(runs, [group, "_part"])
        .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_at", "_part", "_first", "_before", "_n")
    )


def with_running_sum(rows: DataFrame, group: str, place: str, value: Column, name: str) -> DataFrame:
    """``rows`` plus the sum of ``value`` over the group's rows up to and including each one.

    ``place`` numbers a group's rows without gaps. Sums run inside blocks of rows,
    then over one row per block.
    """
    rows = rows.withColumn("_value", value).withColumn("_block", F.floor(F.col(place) / BLOCK))
    blocks = rows.groupBy(group, "_block").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, "_block", F.sum("_total").over(earlier).alias("_before"))
    inside = Window.partitionBy(group, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.sum("_value").over(inside))
        .join(blocks, [group, "_block"])
        .withColumn(name, F.col("_inside") + F.coalesce("_before", F.lit(0)))
        .drop("_value", "_block", "_inside", "_before")
    )

"""Mixing sources to target weights.

Each source gets a share of the words asked for, by weight, but at most ``max_epochs``
times what it has; what a source cannot take goes to the others by weight. Within a
source the documents stand in an order drawn from a hash of their id. That order is cut
into equal ranges of the hash, each range sums its words, the sums of the ranges before
it are its start, and so every document knows how many words come before it without
one task seeing the whole source. A source's budget runs through this order, whole
passes first, and ends inside the document where it is used up.

Weights follow the sources' names by code point, a null source last. Documents without
words take nothing. The result depends only on the rows, not on how they are stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import free_name, numbered_among, staged

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
RANGE_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """source, source_size, n_rows, target: one row per source of ``sizes`` (source, size).

    A source takes ``weight * level`` words or its cap, whichever is less. The level that
    spends the whole budget is found from running sums over the sources in the order
    in which they reach their caps. The windows here see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("reach", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("budget", share * F.sum("source_size").over(every))
        .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(every))
        .select("source", "source_size", "n_rows", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"))
    )


def mix(
    spark: SparkSession,
    docs: DataFrame,
    row_key: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
    drawn_by: Sequence[Column] = (),
) -> DataFrame:
    """The ``row_key`` columns of every row, with size, source_size, target and taken.

    A row's place in its source's order is drawn from ``drawn_by``, or else from its key.
    """
    keys = [F.col(k).alias(f"key{i}") for i, k in enumerate(row_key)]
    names = [f"key{i}" for i in range(len(keys))]
    sizes = staged(
        spark,
        docs.select(*keys, F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
                    F.xxhash64(F.lit(seed), *(drawn_by or [F.col(k) for k in row_key])).alias("place")),
        "mixture-sizes",
    )
    targets = staged(spark, source_targets(sizes, weights, share, max_epochs), "mixture-targets")
    # Hashes are uniform, so ranges of equal width hold about equally many rows.
    ranged = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "range", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("n_rows") / RANGE_ROWS)).cast("long")
    )
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("of", "range").agg(F.sum("size").alias("words")).select(
        F.col("of").alias("start_of"), F.col("range").alias("start_range"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"),
    )
    inside = Window.partitionBy("of", "range").orderBy("place", *names, "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.floor(F.when(F.col("source_size") > 0, budget / F.col("source_size")).otherwise(0)).cast("long")
    rest = budget - passes * F.col("source_size")
    return (
        ranged.withColumn("earlier", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("of").eqNullSafe(F.col("start_of")) & (F.col("range") == F.col("start_range")))
        .withColumn("earlier", F.col("earlier") + F.col("start"))
        .withColumn("taken", passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("earlier"))))
        .select(*[F.col(n).alias(k) for n, k in zip(names, row_key)], "size", "source_size", "target", "taken")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    return mix(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` repeated or left out as the mix takes them, all columns as they were.

    The document in which a source's budget ends stays whole if at least half of it is taken.
    Places are drawn by id and text, so that the mix does not depend on how the rows are stored; rows that
    share both stand next to each other.
    """
    number = free_name(docs, "row")
    numbered = staged(spark, docs.withColumn(number, F.monotonically_increasing_id()), "mixture-rows")
    taken = mix(spark, numbered, (number,), text_col, drawn_by=(F.col(id_col), F.col(text_col)))
    copies = staged(spark, taken.select(number, F.round(F.col("taken") / F.nullif("size", F.lit(0))).alias("copies")), "mixture-copies")
    # One pass over the texts for each time that a document may be taken, instead of a shuffle of them.
    passes = [numbered_among(numbered, copies.where(F.col("copies") >= n), number) for n in range(1, math.ceil(MAX_EPOCHS) + 1)]
    return reduce(DataFrame.unionByName, passes).select(*docs.columns)

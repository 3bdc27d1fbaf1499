"""Exact duplicates, found with keyed state that lives on disk and never expires.

Every text is reduced to its letters (white space deleted) and digested. A streaming
aggregation keeps, for each digest, how many rows had it and which row stays; RocksDB
holds that state, so it may outgrow memory, and each further run over new rows could
go on from the same checkpoint. Digests only propose: the whole normalised texts behind
each digest are compared, and where they differ, their rows are grouped by text instead.
Only DataFrame operations touch the rows.

Equal texts: the row with the most code points in the original text stays, then the one
with the smallest id (a null id comes last), then the first one written. A null text counts
as empty. Rows that repeat an id are rows of their own: one of them stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import discard, folder_of, free_name, numbered_among, staged
from salesmart.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Files of small partitions take the room they need, not a preallocated block each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def normalised(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _best() -> Column:
    """Orders the rows of a group: the largest value belongs to the row that stays."""
    return F.max(F.struct("n_points", F.bitwise_not("id").alias("not_id"), F.bitwise_not("row").alias("not_row")))


def _state(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """One row per digest: its rows so far and the best of them, from the stream's state."""
    home = new_run_dir(spark, "dedup-state")

    def emit(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{home}/changed/batch={batch}")

    stream = spark.readStream.schema(rows.schema).parquet(path)
    grouped = stream.groupBy("digest").agg(F.count("*").alias("group_size"), _best().alias("best"))
    with _settings(spark, STATE_SETTINGS):
        query = (
            grouped.writeStream.outputMode("update")
            .option("checkpointLocation", f"{home}/checkpoint")
            .trigger(availableNow=True).foreachBatch(emit).start()
        )
        query.awaitTermination()
    changed = spark.read.schema(grouped.schema).parquet(f"{home}/changed")
    return changed.groupBy("digest").agg(F.max(F.struct("group_size", "best")).alias("last")).select("digest", "last.*")


def exact_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, digest, row.

    ``row`` is ``row_col``, a unique number in ``docs``, or else one given here.
    ``digest`` maps the normalised text to the state's key.
    """
    return _duplicates_and_texts(spark, docs, id_col, text_col, row_col, digest)[0]


def _duplicates_and_texts(
    spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, row_col: str | None, digest: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """What ``exact_duplicates`` returns, and the staged table that it still reads.

    Rows that have a number already can be read again, so their texts are not written once more.
    """
    body = normalised(F.col(text_col))
    whole = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_points"),
        digest(body).alias("digest"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        body.alias("body"),
    )
    if row_col:
        written = rows = staged(spark, whole.drop("body"), "dedup-digests")
    else:
        written = whole = staged(spark, whole, "dedup-texts")
        rows = whole.drop("body")
    state = _state(spark, rows, folder_of(written))

    differing = staged(
        spark,
        whole.select("digest", "body").distinct().groupBy("digest").count().where("count > 1").select("digest"),
        "dedup-differing",
    )
    out = rows.join(state, "digest").select(
        "id", F.bitwise_not("best.not_id").alias("keep_id"), "group_size",
        (F.col("row") == F.bitwise_not("best.not_row")).alias("kept"), "digest", "row",
    )
    if differing.isEmpty():
        return out, written
    out = out.join(differing, "digest", "left_anti").select(*out.columns).unionByName(
        _by_text(whole.join(differing, "digest", "left_semi"))
    )
    return out, written


def _by_text(rows: DataFrame) -> DataFrame:
    """The same columns for rows whose digest stands for several texts."""
    best = rows.groupBy("body").agg(F.count("*").alias("group_size"), _best().alias("best"))
    return rows.join(best, "body").select(
        "id", F.bitwise_not("best.not_id").alias("keep_id"), "group_size",
        (F.col("row") == F.bitwise_not("best.not_row")).alias("kept"), "digest", "row",
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the equal one that stays, and the digest of its normalised text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return exact_duplicates(spark, docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    The result is written, and everything that led to it is deleted.
    """
    number = free_name(docs, "row")
    numbered = staged(spark, docs.withColumn(number, F.monotonically_increasing_id()), "dedup-rows")
    found, written = _duplicates_and_texts(spark, numbered, "doc_id", "text", number, sha256)
    kept = staged(spark, found.where("kept").select(F.col("row").alias(number)), "dedup-kept")
    discard(spark, written)
    out = staged(spark, numbered_among(numbered, kept, number).select(*docs.columns), "dedup-distinct")
    discard(spark, numbered, kept)
    return out

"""Read the project's Parquet tables from a data folder.

Each reader selects its declared columns by name, so a scan only reads what the
caller needs (Catalyst prunes further) and a reordered file still binds right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import FACT_COLUMNS, FEED_RAW

FEED_FILES_COLUMNS = ["batch_id", "business_date", "source_uri", "source_kind", "arrived_at", "size_bytes"]
TASK_ATTEMPT_COLUMNS = [
    "attempt_id",
    "run_id",
    "batch_id",
    "entry_point",
    "task_name",
    "attempt",
    "status",
    "started_at",
    "finished_at",
    "error_message",
    "records_out",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed, read under its declared schema; fields bind by name."""
    return spark.read.schema(FEED_RAW).parquet(table_path(data_dir, "order_feed"))


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_fact").select(FACT_COLUMNS)


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files").select(FEED_FILES_COLUMNS)


def read_task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_attempts").select(TASK_ATTEMPT_COLUMNS)

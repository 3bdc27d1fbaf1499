"""Tables written between the steps of a job, and names that clash with no column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folder of each table that ``staged`` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile free their shuffle files when they end, not at a later collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    What follows starts from the written files, so a lost executor costs a reread,
    and values that depend on task order (row numbers) are the same for every reader.
    """
    path = new_run_dir(spark, label)
    with shuffles_freed(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def folder_of(table: DataFrame) -> str:
    """Where the files of a table lie that ``staged`` returned."""
    return _folders[table]


def discard(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete the files of tables that ``staged`` returned, once nothing reads them any more."""
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def numbered_among(table: DataFrame, numbers: DataFrame, number: str) -> DataFrame:
    """The rows of ``table`` whose ``number`` (a long from 0 on) is in the column of that name in ``numbers``.

    Every task gets the numbers as bits, 4 KB for 32,768 row numbers, so the rows themselves are not shuffled.
    """
    block, bits = free_name(table, "block"), free_name(table, "bits")
    blocks = numbers.groupBy(F.bitmap_bucket_number(number).alias(block)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias(bits)
    )
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substr(bits, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = table.join(F.broadcast(blocks), F.bitmap_bucket_number(table[number]) == F.col(block))
    return found.where(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1).select(*table.columns)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base

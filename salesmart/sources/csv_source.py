"""Source files: CSV extracts read from any Hadoop-compatible location.

A file is read with its header, every field as text, and the order columns are
then selected by header name, so a file with reordered columns binds right.
No schema inference pass is made; typing happens in one projection afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import ORDER_COLUMNS

from salesmart.csv_kinds import SUPPORTED_KINDS
_SCHEMES = {"bucket": ("gs://", "s3a://", "s3://", "abfss://", "hdfs://"), "local": ("file://", "/")}


class UnsupportedSource(ValueError):
    """Raised for a source kind or location the loader does not read."""


def resolve_source(uri: str, kind: str | None) -> str:
    """Check that a manifest entry names a readable location and return it."""
    if kind not in SUPPORTED_KINDS:
        raise UnsupportedSource(f"unsupported source kind {kind!r} for {uri}")
    if not uri or not uri.startswith(_SCHEMES[kind]):
        raise UnsupportedSource(f"location {uri!r} does not match source kind {kind!r}")
    return uri


def read_order_csv(
    spark: SparkSession,
    uri: str,
    infer_types: bool = False,
    null_value: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Read extracts (a file, folder or glob) into the ten order columns as text.

    A missing location raises Spark's AnalysisException. With ``infer_types`` the
    reader samples the files for types first (slower: an extra pass). By default
    an empty field reads as null; with ``null_value`` only that marker does, and
    a quoted empty field stays a blank string. ``keep`` names extra columns to
    carry through as text (for example a line number written by the extractor).
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", infer_types)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    df = reader.csv(uri)
    missing = [c for c in list(ORDER_COLUMNS) + list(keep) if c not in df.columns]
    if missing:
        raise UnsupportedSource(f"{uri} lacks columns {missing}")
    return df.select(
        [F.col("order_id").try_cast("bigint").alias("order_id")]
        + [F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS[1:]]
        + [F.col(c).cast("string").alias(c) for c in keep]
    )

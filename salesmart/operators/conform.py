"""Hold rows to a declared table schema before they are written.

Parquet tables accept NOT NULL in their DDL and store nulls anyway, so the rule
is enforced here: ``conform`` casts by name and makes any null in a required
column fail the write job itself (a failed job commits no files), and
``conformance_by_batch`` reports, per batch, how many lines would break it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import FACT_COLUMNS


class SchemaViolation(ValueError):
    """Rows do not fit the declared schema of the table they are written to."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns by name, cast them, and fail on a null in a required one."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaViolation(f"{table}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{table}: null in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def missing_required(columns: list[str] = FACT_COLUMNS):
    """True for a row with a null in any of ``columns`` (blank strings are not null)."""
    flag = F.lit(False)
    for c in columns:
        flag = flag | F.col(c).isNull()
    return flag


def conformance_by_batch(enriched: DataFrame) -> DataFrame:
    """Per batch: lines, lines missing a required fact column, and whether it conforms."""
    return (
        enriched.groupBy("batch_id")
        .agg(
            F.count("*").cast("bigint").alias("row_count"),
            F.count_if(missing_required()).cast("bigint").alias("rows_missing_required"),
        )
        .withColumn("conforms", F.col("rows_missing_required") == 0)
    )

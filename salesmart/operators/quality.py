"""Data-quality rules over typed lines, the one-pass report and the batch gate.

Rules (each counts violations; one line can break several):

* a null in any of the ten order columns (a blank string is not null, a value
  that failed to parse is);
* quantity <= 0; unit_price < 0; discount outside 0..1 inclusive (nulls are
  not counted by these three);
* duplicate orders: lines minus distinct order ids, all null ids together
  counting as one id.

The violations are counted per group, and the distinct ids on their own, first per
(group, order_id) and then per group. So only the ids are shuffled, not the counts
of every line. All phases combine map-side, so a hot batch or a flood of null ids
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import ORDER_COLUMNS

NULL_COUNTS = [f"null_{c}" for c in ORDER_COLUMNS]
RULE_COUNTS = ["invalid_quantity", "invalid_price", "invalid_discount"]
REPORT_COLUMNS = NULL_COUNTS + RULE_COUNTS + ["duplicate_orders", "total_errors", "status"]


def invalid_quantity_flag() -> Column:
    return F.col("quantity") <= 0


def invalid_price_flag() -> Column:
    return F.col("unit_price") < 0


def invalid_discount_flag() -> Column:
    return (F.col("discount") < 0) | (F.col("discount") > 1)


def _violation_counts() -> list[Column]:
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ORDER_COLUMNS]
    rules = [
        F.count_if(invalid_quantity_flag()).alias("invalid_quantity"),
        F.count_if(invalid_price_flag()).alias("invalid_price"),
        F.count_if(invalid_discount_flag()).alias("invalid_discount"),
    ]
    return nulls + rules


def _report(typed: DataFrame, by: list[str]) -> DataFrame:
    counts = NULL_COUNTS + RULE_COUNTS
    violations = typed.groupBy(*by).agg(F.count("*").alias("row_count"), *_violation_counts())
    ids = typed.select(*by, "order_id").distinct().groupBy(*by).agg(F.count("*").alias("_distinct_ids"))
    both = violations.unionByName(ids, allowMissingColumns=True)
    agg = both.groupBy(*by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["row_count", "_distinct_ids", *counts]]
    )
    total = sum((F.col(c) for c in counts), F.lit(0)) + F.col("duplicate_orders")
    return (
        agg.withColumn("duplicate_orders", (F.col("row_count") - F.col("_distinct_ids")).cast("bigint"))
        .withColumn("total_errors", total.cast("bigint"))
        .withColumn("status", F.when(F.col("total_errors") == 0, "PASS").otherwise("FAIL"))
        .drop("_distinct_ids")
    )


def quality_report(typed: DataFrame) -> DataFrame:
    """One row over all lines: ten null counts, three rule counts, duplicates, total, status."""
    return _report(typed, []).select(REPORT_COLUMNS)


def batch_quality_report(typed: DataFrame) -> DataFrame:
    """The report per batch_id, as the gate sees each source file."""
    return _report(typed, ["batch_id"]).select(["batch_id", "row_count"] + REPORT_COLUMNS)


def null_counts(typed: DataFrame) -> DataFrame:
    return typed.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in ORDER_COLUMNS])


def invalid_quantity(typed: DataFrame) -> DataFrame:
    return typed.agg(F.count_if(invalid_quantity_flag()).cast("bigint").alias("invalid_quantity"))


def invalid_price(typed: DataFrame) -> DataFrame:
    return typed.agg(F.count_if(invalid_price_flag()).cast("bigint").alias("invalid_price"))


def invalid_discount(typed: DataFrame) -> DataFrame:
    return typed.agg(F.count_if(invalid_discount_flag()).cast("bigint").alias("invalid_discount"))


def duplicate_orders(typed: DataFrame) -> DataFrame:
    """Lines minus distinct ids; grouping keeps the null id as one group."""
    per_id = typed.groupBy("order_id").agg(F.count("*").alias("_lines"))
    return per_id.agg(
        (F.coalesce(F.sum("_lines"), F.lit(0)) - F.count("*")).cast("bigint").alias("duplicate_orders")
    )


class BatchRejected(Exception):
    """A batch failed the quality report; ``report`` holds its counts."""

    def __init__(self, batch_id, report: dict):
        self.batch_id = batch_id
        self.report = report
        failing = {k: v for k, v in report.items() if isinstance(v, int) and v and k != "row_count"}
        super().__init__(f"batch {batch_id} rejected by the quality gate: {failing}")


def check_gate(batch_id, report: dict) -> None:
    """Raise ``BatchRejected`` unless the batch's report says PASS."""
    if report.get("status") != "PASS":
        raise BatchRejected(batch_id, report)


def rejections(batch_reports: DataFrame) -> list[BatchRejected]:
    """The error of every file that fails, with its report, in order of batch_id; one row per file is read."""
    failing = batch_reports.where("status != 'PASS'").orderBy("batch_id").collect()
    return [BatchRejected(row["batch_id"], row.asDict()) for row in failing]


def admit_passing_batches(enriched: DataFrame, batch_reports: DataFrame) -> DataFrame:
    """Lines of batches whose report is PASS, unchanged; failing batches drop out whole.

    The report side has one row per batch, so adaptive execution turns this
    semi join into a broadcast once it sees the real size.
    """
    passing = batch_reports.where(F.col("status") == "PASS").select("batch_id")
    return enriched.join(passing, "batch_id", "left_semi")

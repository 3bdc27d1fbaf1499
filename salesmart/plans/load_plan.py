"""The sequential, gated, insert-only load of a feed, planned as one set-based job.

The load takes batches in arrival order; a batch that fails the quality report
adds nothing; a passing batch appends every line whose order id is not yet in
the fact table (the original rows plus everything earlier batches appended).

A passing batch has no null and no repeated order ids (either would fail the
report). So an id not in the original fact table is appended exactly by the
first passing batch, in load order, that carries it, and the whole sequence
reduces to: gate all batches in one aggregation, anti join the passing lines
with the fact keys once, and keep per id the line of the earliest batch. That
is a fixed number of shuffles however many batches there are, and it gives the
exact rows, counts and touched dates the batch-by-batch job produces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import enrich as enrich_ops
from salesmart.operators import incremental, marts, normalize, quality
from salesmart.operators.conform import missing_required
from salesmart.schemas import FACT, FACT_COLUMNS, MART_MONEY

BATCH_LOAD_REPORT_COLUMNS = [
    "batch_id",
    "load_order",
    "status",
    "total_errors",
    "source_records",
    "already_loaded",
    "new_records",
    "fact_rows_after",
]


def batch_order(feed: DataFrame) -> DataFrame:
    """Each batch's 1-based load position: earliest ingested_at, then batch_id.

    The window runs over one row per batch (a source file), not over lines.
    """
    firsts = feed.groupBy("batch_id").agg(F.min("ingested_at").alias("first_ingested_at"))
    order = Window.orderBy("first_ingested_at", "batch_id")
    return firsts.withColumn("load_order", F.row_number().over(order).cast("int"))


def as_fact_rows(lines: DataFrame) -> DataFrame:
    """Enriched lines in the fact table's shape: quantity widened to bigint and
    every decimal to decimal(38,9), values unchanged."""
    return lines.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT.fields])


@dataclass
class SequentialLoadPlan:
    """The gated feed and its batch reports, ready to be planned against a fact table."""

    enriched: DataFrame  # enriched lines plus load_order
    reports: DataFrame  # batch_quality_report plus load_order
    kept: tuple[DataFrame, ...] = ()  # what is persisted until ``release``

    @classmethod
    def from_feed(cls, feed: DataFrame, keep_lines: bool = False) -> "SequentialLoadPlan":
        """Plan over a raw feed. With ``keep_lines`` the typed lines and the reports are
        persisted, so everything planned from them shares one pass over the feed and one
        count of its errors (call ``release`` afterwards)."""
        order = batch_order(feed)
        typed = normalize.normalize_types(feed)
        if keep_lines:
            order, typed = order.persist(), typed.persist()
        # One row per file. Without the hint every line would be shuffled to meet its file's row.
        enriched = enrich_ops.enrich(typed).join(F.broadcast(order.select("batch_id", "load_order")), "batch_id")
        reports = quality.batch_quality_report(typed).join(order.select("batch_id", "load_order"), "batch_id")
        if not keep_lines:
            return cls(enriched, reports)
        reports = reports.persist()
        return cls(enriched, reports, (reports, typed, order))

    def release(self) -> None:
        for frame in self.kept:
            frame.unpersist()

    def passing_lines(self) -> DataFrame:
        return quality.admit_passing_batches(self.enriched, self.reports)

    def appended_lines(self, fact: DataFrame) -> DataFrame:
        """The lines the sequential load appends on top of ``fact``, with load_order.

        The anti join and the per-id window share one partitioning on order_id,
        so the window adds no shuffle of its own.
        """
        # Lines of passing files never have a null id (the report counts it as an
        # error), so the plain anti join applies, and its order_id partitioning
        # carries over to the window.
        fresh = self.passing_lines().join(fact.select("order_id"), "order_id", "left_anti")
        first_batch = F.min("load_order").over(Window.partitionBy("order_id"))
        return fresh.withColumn("_first", first_batch).where(F.col("load_order") == F.col("_first")).drop("_first")

    def fact_after(self, fact: DataFrame) -> DataFrame:
        """The fact table after the load: the original rows plus the appended ones."""
        return fact.select(FACT_COLUMNS).unionByName(as_fact_rows(self.appended_lines(fact)))

    def batch_load_report(self, fact: DataFrame, fact_rows: int) -> DataFrame:
        """Per batch: verdict, errors, lines already loaded, lines appended, fact size after.

        ``fact_rows`` is the row count of ``fact``; the running total is a window
        over one row per batch.
        """
        appended = self.appended_lines(fact).groupBy("batch_id").agg(F.count("*").alias("_appended"))
        passed = F.col("status") == "PASS"
        new_records = F.when(passed, F.coalesce(F.col("_appended"), F.lit(0))).cast("bigint")
        running = F.sum(F.coalesce(F.col("new_records"), F.lit(0))).over(
            Window.orderBy("load_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            self.reports.join(appended, "batch_id", "left")
            .withColumn("source_records", F.col("row_count").cast("bigint"))
            .withColumn("new_records", new_records)
            .withColumn("already_loaded", F.when(passed, F.col("source_records") - F.col("new_records")).cast("bigint"))
            .withColumn("fact_rows_after", (F.lit(fact_rows) + running).cast("bigint"))
            .select(BATCH_LOAD_REPORT_COLUMNS)
            .orderBy("load_order")
        )

    def touched_dates(self, fact: DataFrame) -> DataFrame:
        """Per accepted batch, the order dates it appended to, with rows and net sales added."""
        return self.appended_lines(fact).groupBy("batch_id", "order_date").agg(
            F.count("*").cast("bigint").alias("new_rows"),
            F.sum("net_sales").cast(MART_MONEY).alias("net_sales_added"),
        )

    def refreshed_daily_rows(self, fact: DataFrame) -> DataFrame:
        """The daily mart rows of every date the load touched, over old and new rows.

        The date list is tiny next to the fact table; on a date-partitioned fact
        table the semi join lets Spark prune the scan to those partitions.
        """
        appended = as_fact_rows(self.appended_lines(fact))
        dates = appended.select("order_date").distinct()
        touched_old = fact.select(FACT_COLUMNS).join(dates, "order_date", "left_semi")
        return marts.daily_sales(touched_old.unionByName(appended))

    def ungated_outcome(self, fact: DataFrame, lines: DataFrame | None = None) -> tuple[DataFrame, set]:
        """The ungated load (no quality gate) planned set-based.

        Without the gate a file may carry null or repeated ids; its new lines are
        those whose id is null or neither in ``fact`` nor appended by an earlier
        file that succeeded, and the file fails (appends nothing) when one of its
        new lines misses a required fact column. Success therefore depends on
        earlier files. It is resolved by iteration: assume every file succeeds,
        compute which would fail, and repeat with that outcome until it no
        longer changes. After round k the first k files are settled, and a
        stable outcome is the one the file-by-file load reaches; in practice two
        or three rounds suffice. Each round is one distributed pass; only one
        row per file is collected.

        Returns every file's new lines (with load_order and ``_broken``, true for a
        line missing a required column) and the set of failing batch ids; the
        failing files' lines are the ones that are not appended. ``lines`` are the
        feed's lines with ``_broken``, if the caller has them.
        """
        if lines is None:
            lines = self.enriched.withColumn("_broken", missing_required())
        spark = lines.sparkSession
        tagged = incremental.tag_known(lines, fact).persist()
        batches = {r["batch_id"] for r in tagged.select("batch_id").distinct().collect()}
        failing: set = set()
        try:
            while True:
                new = self._ungated_new_lines(spark, tagged, batches - failing)
                computed = {
                    r["batch_id"]
                    for r in new.groupBy("batch_id").agg(F.max("_broken").alias("b")).where("b").collect()
                }
                if computed == failing:
                    break
                failing = computed
            return new.drop("known", "_m"), failing
        finally:
            tagged.unpersist(blocking=False)

    @staticmethod
    def _ungated_new_lines(spark, tagged: DataFrame, succeeding: set) -> DataFrame:
        """Lines that are new given which files succeed: null ids always, other ids
        unless in the fact table or in an earlier succeeding file."""
        ok = spark.createDataFrame([(b,) for b in sorted(succeeding)], "batch_id bigint")
        unseen = tagged.where(F.col("order_id").isNotNull() & ~F.col("known"))
        first_success = unseen.join(ok, "batch_id", "left_semi").groupBy("order_id").agg(
            F.min("load_order").alias("_m")
        )
        keyed = unseen.join(first_success, "order_id", "left").where(
            F.col("_m").isNull() | (F.col("_m") >= F.col("load_order"))
        )
        unkeyed = tagged.where(F.col("order_id").isNull()).withColumn("_m", F.lit(None).cast("int"))
        return keyed.unionByName(unkeyed)

    def ungated_report(self, fact: DataFrame, fact_rows: int) -> DataFrame:
        """Per file, what the ungated load would do, without writing: its lines,
        new lines, new lines missing a required column, the outcome (APPEND or
        FAIL) and the fact table's size after it."""
        # The outcome needs no other columns, and typing the feed takes a shuffle of whole lines.
        lines = self.enriched.select("batch_id", "load_order", "order_id", missing_required().alias("_broken")).persist()
        try:
            new, failing = self.ungated_outcome(fact, lines)
            per_file = new.groupBy("batch_id").agg(
                F.count("*").cast("bigint").alias("new_records"),
                F.count_if("_broken").cast("bigint").alias("rows_missing_required"),
            )
            sources = lines.groupBy("batch_id", "load_order").agg(F.count("*").cast("bigint").alias("source_records"))
            # One row per file.
            files = sources.join(per_file, "batch_id", "left").checkpoint()
        finally:
            lines.unpersist()
        failed = F.col("batch_id").isin(list(failing)) if failing else F.lit(False)
        appended = F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("new_records"), F.lit(0)))
        running = F.sum(appended).over(
            Window.orderBy("load_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return files.select(
            "batch_id",
            "load_order",
            "source_records",
            F.coalesce("new_records", F.lit(0)).cast("bigint").alias("new_records"),
            F.coalesce("rows_missing_required", F.lit(0)).cast("bigint").alias("rows_missing_required"),
            F.when(failed, "FAIL").otherwise("APPEND").alias("outcome"),
            (F.lit(fact_rows) + running).cast("bigint").alias("fact_rows_after"),
        ).orderBy("load_order")

    def source_mart_rows(self) -> DataFrame:
        """The four summaries straight from the gated batches, before any load."""
        return marts.mart_rows(self.passing_lines())


def replace_dates(daily_mart: DataFrame, refreshed: DataFrame) -> DataFrame:
    """A daily mart with the refreshed dates replaced and every other date kept."""
    kept = daily_mart.join(refreshed.select("order_date"), "order_date", "left_anti")
    return kept.unionByName(refreshed.select(daily_mart.columns)).orderBy("order_date")

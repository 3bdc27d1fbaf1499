"""Named jobs over a data folder holding the project's tables.

Each function takes a session and the folder holding ``order_feed``,
``order_fact``, ``feed_files`` and ``task_attempts`` (Parquet), runs one job over
the whole tables, and returns its result as a DataFrame. Jobs that write do so
in a warehouse under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import conform as conform_ops
from salesmart.operators import enrich as enrich_ops
from salesmart.operators import customers, incremental, marts, normalize, products, quality, reports, runlog
from salesmart.plans.load_plan import SequentialLoadPlan
from salesmart.plans.warehouse import FACT_TABLE, RUNS_TABLE, Warehouse
from salesmart.schemas import MARTS
from salesmart.sources import tables

log = logging.getLogger("salesmart")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_types(tables.read_feed(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ops.enrich(_typed(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_fact(spark, data_dir)


# typing, enrichment, quality ---------------------------------------------------


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, data_dir)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ops.sales_preview(_enriched(spark, data_dir))


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(_typed(spark, data_dir))


def dq_invalid_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_quantity(_typed(spark, data_dir))


def dq_invalid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_price(_typed(spark, data_dir))


def dq_invalid_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_discount(_typed(spark, data_dir))


def dq_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_orders(_typed(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_typed(spark, data_dir))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_quality_report(_typed(spark, data_dir))


def dq_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Lines of the files that pass.

    Each rejected file has an error with its report. They are logged, or with ``strict``
    raised together.
    """
    typed = _typed(spark, data_dir)
    reports_by_file = quality.batch_quality_report(typed)
    errors = quality.rejections(reports_by_file)
    if strict and errors:
        raise ExceptionGroup("files rejected by the quality gate", errors)
    for error in errors:
        log.warning("%s", error)
    return quality.admit_passing_batches(enrich_ops.enrich(typed), reports_by_file)


def conform_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_ops.conformance_by_batch(_enriched(spark, data_dir))


# incremental load ------------------------------------------------------------------


def existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.existing_keys(_fact(spark, data_dir))


def new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _enriched(spark, data_dir)
    return incremental.new_lines(lines, _fact(spark, data_dir)).select(lines.columns)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.load_reconciliation(_typed(spark, data_dir), _fact(spark, data_dir))


def changed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.changed_resends(_typed(spark, data_dir), _fact(spark, data_dir))


def _plan(spark: SparkSession, data_dir: str) -> SequentialLoadPlan:
    return SequentialLoadPlan.from_feed(tables.read_feed(spark, data_dir))


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return _plan(spark, data_dir).batch_load_report(fact, fact.count())


def warehouse_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the ungated loader: per file, new lines, broken lines, outcome."""
    fact = _fact(spark, data_dir)
    return _plan(spark, data_dir).ungated_report(fact, fact.count())


def load_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).touched_dates(_fact(spark, data_dir))


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily mart only for the dates the load appended to.

    The daily mart of order_fact is stored first; then only the touched dates'
    rows are replaced in it. Returns the refreshed rows.
    """
    fact = _fact(spark, data_dir)
    refreshed = _plan(spark, data_dir).refreshed_daily_rows(fact).checkpoint(eager=True)
    wh = Warehouse.for_label(spark, f"{data_dir}/daily-refresh/{uuid.uuid4().hex}")
    wh.write_mart("daily", marts.daily_sales(fact))
    wh.replace_daily_dates(refreshed)
    return refreshed


def source_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).source_mart_rows()


# feed files ------------------------------------------------------------------------


def product_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose category or price contradicts what their product was sold as so far."""
    return products.contradicting_lines(_typed(spark, data_dir), products.sales_history(_fact(spark, data_dir)))


# fact table reports ------------------------------------------------------------------


def _replaced_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    """Compute one mart from the fact table, replace its table, and return that, sorted by key.

    An empty result leaves the table's old contents.
    """
    table, key, _schema = MARTS[mart]
    wh = Warehouse.for_label(spark, f"{data_dir}/marts")
    wh.create_marts()
    wh.write_mart(mart, marts.MART_BUILDERS[mart](_fact(spark, data_dir)))
    return wh.table(table).orderBy(key)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced_mart(spark, data_dir, "daily")


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced_mart(spark, data_dir, "category")


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced_mart(spark, data_dir, "store")


def payment_method_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced_mart(spark, data_dir, "payment")


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_daily_sales(_fact(spark, data_dir))


def store_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_category_sales(_fact(spark, data_dir))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_summary(_fact(spark, data_dir))


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_analysis(_fact(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(marts.category_sales(_fact(spark, data_dir)))


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_orders(_fact(spark, data_dir))


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_performance(marts.daily_sales(_fact(spark, data_dir)))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(marts.category_sales(_fact(spark, data_dir)))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_performance(marts.store_sales(_fact(spark, data_dir)))


def payment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_performance(marts.payment_method_sales(_fact(spark, data_dir)))


def daily_net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_totals(marts.daily_sales(_fact(spark, data_dir)), "order_date", by_value=False)


def category_net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_totals(marts.category_sales(_fact(spark, data_dir)), "category", by_value=True)


def store_net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_totals(marts.store_sales(_fact(spark, data_dir)), "store_id", by_value=True)


def payment_net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_totals(marts.payment_method_sales(_fact(spark, data_dir)), "payment_method", by_value=True)


def table_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_verification(_fact(spark, data_dir))


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_unique_orders(_fact(spark, data_dir))


def mart_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mart_consistency_check(_fact(spark, data_dir))


def fact_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_duplicate_keys(_fact(spark, data_dir))


# run log ---------------------------------------------------------------------------


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_task_attempts(spark, data_dir)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per load run and add those that the run audit table lacks."""
    records = runlog.run_audit(_attempts(spark, data_dir))
    wh = Warehouse.for_label(spark, f"{data_dir}/run-audit")
    wh.append_runs(records)
    return wh.table(RUNS_TABLE)


def task_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.task_failure_summary(_attempts(spark, data_dir))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.failed_runs(_attempts(spark, data_dir))


def stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.stopped_runs(_attempts(spark, data_dir))


def entry_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.entry_point_summary(runlog.run_audit(_attempts(spark, data_dir)))


# jobs that write -------------------------------------------------------------------


def fact_partition_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy order_fact into a daily-partitioned, clustered table (left alone if present)."""
    wh = Warehouse.for_label(spark, f"{data_dir}/migration")
    wh.migrate_flat_fact(_fact(spark, data_dir), FACT_TABLE)
    return wh.table(FACT_TABLE)


def fact_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.for_label(spark, f"{data_dir}/migration")
    wh.migrate_flat_fact(_fact(spark, data_dir), FACT_TABLE)
    per_day, _total = wh.layout_audit(FACT_TABLE)
    return per_day


def partition_filter(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 12, 24)) -> DataFrame:
    wh = Warehouse.for_label(spark, f"{data_dir}/migration")
    wh.migrate_flat_fact(_fact(spark, data_dir), FACT_TABLE)
    return reports.partition_filter(wh.table(FACT_TABLE), day)


def cluster_filter_sum(spark: SparkSession, data_dir: str, category: str = "Electronics") -> DataFrame:
    wh = Warehouse.for_label(spark, f"{data_dir}/migration")
    wh.migrate_flat_fact(_fact(spark, data_dir), FACT_TABLE)
    return reports.cluster_filter_sum(wh.table(FACT_TABLE), category)


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and replace the four marts with one scan of order_fact; returns them in one table."""
    wh = Warehouse.for_label(spark, f"{data_dir}/marts")
    wh.create_marts()
    state = marts.mart_state(_fact(spark, data_dir)).checkpoint()
    wh.replace_marts_from_state(state, state.count())
    return marts.rows_of_tables({mart: wh.table(table) for mart, (table, _key, _schema) in MARTS.items()})


def rolling_active_customers(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Different customers of every trailing ``days`` days, from summaries stored per day."""
    wh = Warehouse.for_label(spark, f"{data_dir}/customers/{uuid.uuid4().hex}")
    wh.append(customers.SUMMARY_TABLE, customers.day_summaries(_fact(spark, data_dir)))
    return customers.rolling_active_customers(wh.table(customers.SUMMARY_TABLE), days)

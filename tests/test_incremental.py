import datetime as dt
from decimal import Decimal

from fixtures import CLEAN, feed_df, feed_rows, fact_df, fact_row

from salesmart.operators import enrich, incremental, normalize
from salesmart.plans.load_plan import SequentialLoadPlan


def lines(spark, rows):
    return enrich.enrich(normalize.normalize_types(feed_df(spark, rows)))


def test_new_lines_overlap_and_repeats(spark):
    fact = fact_df(spark, [fact_row(1, "2025-03-01"), fact_row(2, "2025-03-01")])
    batch = feed_rows(CLEAN[:3] + [CLEAN[2]], 1)
    batch.append((None, "2025-03-02", "C9", "P9", "Toys", "1", "1", "0", "S1", "Card", 1, 99, dt.datetime(2025, 3, 5)))
    new = incremental.new_lines(lines(spark, batch), fact).collect()
    assert sorted((r["order_id"] or 0) for r in new) == [0, 3, 3]


def test_empty_target_keeps_everything(spark):
    new = incremental.new_lines(lines(spark, feed_rows(CLEAN, 1)), fact_df(spark)).count()
    assert new == len(CLEAN)


def test_reconciliation_counts(spark):
    fact = fact_df(spark, [fact_row(1, "2025-03-01"), fact_row(1, "2025-03-01"), fact_row(2, "2025-03-01")])
    typed = normalize.normalize_types(feed_df(spark, feed_rows(CLEAN, 1)))
    r = incremental.load_reconciliation(typed, fact).first()
    assert (r["source_records"], r["already_loaded"], r["new_records"]) == (6, 2, 4)


def test_anti_join_in_plan(spark):
    plan = incremental.new_lines(lines(spark, feed_rows(CLEAN, 1)), fact_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan


def test_changed_resends_lists_columns_in_order(spark):
    fact = fact_df(spark, [fact_row(1, "2025-03-01", quantity=3, price="20.00", discount="0.10", store="S1"),
                           fact_row(3, "2025-03-02", category="Toys", quantity=2, price="50.00")])
    typed = normalize.normalize_types(feed_df(spark, feed_rows(CLEAN, 1)))
    out = {r["order_id"]: r["changed_columns"] for r in incremental.changed_resends(typed, fact).collect()}
    assert out == {3: ["product_id"]}


def test_sequential_plan_first_passing_batch_wins(spark):
    fact = fact_df(spark, [fact_row(1, "2025-03-01")])
    t1 = dt.datetime(2025, 3, 5)
    feed = feed_df(spark, feed_rows(CLEAN[:4], 10, t1) + feed_rows(CLEAN[2:], 11, t1 + dt.timedelta(days=1))
                   + feed_rows(CLEAN[2:], 12, t1 + dt.timedelta(days=2)))
    plan = SequentialLoadPlan.from_feed(feed)
    report = {r["batch_id"]: r for r in plan.batch_load_report(fact, 1).collect()}
    assert [report[b]["new_records"] for b in (10, 11, 12)] == [3, 2, 0]
    assert [report[b]["fact_rows_after"] for b in (10, 11, 12)] == [4, 6, 6]
    assert plan.fact_after(fact).count() == 6
    touched = {(r["batch_id"], r["order_date"]): r["new_rows"] for r in plan.touched_dates(fact).collect()}
    assert touched[(10, dt.date(2025, 3, 1))] == 1 and touched[(11, dt.date(2025, 3, 3))] == 2
    daily = {r["order_date"]: r["net_sales"] for r in plan.refreshed_daily_rows(fact).collect()}
    assert daily[dt.date(2025, 3, 2)] == Decimal("100.00")


def test_a_kept_plan_counts_the_errors_of_its_files_once(spark):
    plan = SequentialLoadPlan.from_feed(feed_df(spark, feed_rows(CLEAN, 1)), keep_lines=True)
    assert plan.reports.count() == 1 and plan.reports.is_cached
    plan.release()
    assert not plan.reports.is_cached

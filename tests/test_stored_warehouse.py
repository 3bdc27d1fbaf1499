"""Tables that outlive a refresh and the application that wrote them."""

import datetime as dt
import os
import subprocess
import sys
import uuid

import pytest

from fixtures import CLEAN, fact_df, fact_row, feed_df, feed_rows

from salesmart import __main__ as command
from salesmart import queries
from salesmart.operators import marts
from salesmart.plans.warehouse import FACT_TABLE, LISTING_TASKS, Warehouse
from salesmart.session import new_run_dir

DAY = dt.date(2025, 1, 2)


@pytest.fixture
def wh(spark):
    name = f"stored_{uuid.uuid4().hex[:8]}"
    warehouse = Warehouse(spark, name, new_run_dir(spark, name))
    rows = [fact_row(100 + i, f"2025-01-0{1 + i % 3}") for i in range(9)]
    warehouse.migrate_flat_fact(fact_df(spark, rows))
    warehouse.replace_marts()
    return warehouse


def reopened(wh):
    """The same folder under another database name, as a new application would find it."""
    return Warehouse(wh.spark, f"{wh.database}_{uuid.uuid4().hex[:6]}", wh.root)


def ids(wh):
    return sorted(r.order_id for r in wh.table(FACT_TABLE).collect())


def test_a_mart_can_be_read_after_it_was_replaced(spark, small_dir, wh):
    earlier = wh.table("daily_sales")
    expected = sorted(earlier.collect())
    wh.append_fact(fact_df(spark, [fact_row(50, "2025-01-01")]))
    wh.replace_marts()
    assert sorted(earlier.collect()) == expected != sorted(wh.table("daily_sales").collect())
    first, second = (queries.store_sales(spark, small_dir) for _ in range(2))
    assert first.collect() == second.collect()


def test_replaced_days_survive_appends_and_reopening(spark, wh):
    keep = wh.table(FACT_TABLE).where("order_id = 104")
    wh.replace_days(keep, [DAY, dt.date(2025, 1, 3)])
    assert ids(wh) == [100, 103, 104, 106]
    wh.append_fact(fact_df(spark, [fact_row(60, "2025-01-02"), fact_row(61, "2025-01-03"), fact_row(62, "2025-02-01")]))
    assert ids(wh) == ids(reopened(wh)) == [60, 61, 62, 100, 103, 104, 106]
    assert reopened(wh).check_layout() == wh.check_layout()
    with pytest.raises(ValueError):
        wh.replace_days(fact_df(spark, [fact_row(9, "2025-03-01")]), [DAY])
    assert ids(wh) == ids(reopened(wh)) == [60, 61, 62, 100, 103, 104, 106]


def test_a_rewrite_that_stops_midway_changes_nothing(spark, wh, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    before = ids(wh)
    monkeypatch.setattr(wh, "_record", stop)
    with pytest.raises(RuntimeError):
        wh.replace_days(wh.table(FACT_TABLE).where("order_id = 101"), [DAY])
    with pytest.raises(RuntimeError):
        wh.replace_marts()
    assert ids(wh) == ids(reopened(wh)) == before
    assert sorted(reopened(wh).table("daily_sales").collect()) == sorted(marts.daily_sales(wh.table(FACT_TABLE)).collect())


def test_run_records_are_kept_and_not_repeated(spark, small_dir):
    first = queries.run_audit(spark, small_dir)
    n = first.count()
    assert queries.run_audit(spark, small_dir).count() == first.count() == n


SECOND_APPLICATION = """
import sys
sys.path[:0] = sys.argv[3:]
from fixtures import CLEAN, feed_df, feed_rows
from salesmart.plans import jobs
from salesmart.plans.warehouse import Warehouse
from salesmart.session import build_session
spark = build_session("second", "local[2]", 2, {"spark.checkpoint.dir": sys.argv[1] + "/_work"})
jobs.LoadJob(Warehouse(spark, sys.argv[2], sys.argv[1])).run(feed_df(spark, feed_rows(CLEAN, 11)))
"""


def test_appending_arranged_rows_needs_no_shuffle(wh):
    rows = wh._clustered(wh.table(FACT_TABLE), arranged=True)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_daily_folders_are_listed_by_few_tasks(spark):
    spark.conf.unset(LISTING_TASKS)
    root = new_run_dir(spark, "listing")
    Warehouse(spark, f"listing_{root[-12:]}", root)
    assert int(spark.conf.get(LISTING_TASKS)) <= 32


def test_the_command_sets_how_many_parts_a_shuffle_has(monkeypatch):
    asked = {}

    def session(name, master=None, shuffle_partitions=None, extra=None):
        asked.update(master=master, parts=shuffle_partitions)
        raise InterruptedError

    monkeypatch.setattr(command, "build_session", session)
    monkeypatch.setattr(sys, "argv", ["salesmart", "--data", "d", "--warehouse", "w", "--master", "local[2]", "--shuffle-partitions", "7"])
    with pytest.raises(InterruptedError):
        command.main()
    assert asked == {"master": "local[2]", "parts": 7}


def test_missing_marts_are_created_with_one_write_of_the_log(spark):
    name = f"stored_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, name, new_run_dir(spark, name))
    assert len(wh.create_marts()) == 4 and wh.create_marts() == []
    assert len(wh.log().inputFiles()) == 1
    assert all(reopened(wh).exists(line.table) for line in wh.log().collect())

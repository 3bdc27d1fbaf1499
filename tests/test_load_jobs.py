import datetime as dt
import uuid

import pytest

from fixtures import CLEAN, DIRTY, fact_df, fact_row, feed_df, feed_rows

from salesmart import queries
from salesmart.plans.warehouse import FACT_TABLE, LayoutError, Warehouse
from salesmart.session import new_run_dir
from salesmart.sources import tables


def mart_snapshot(wh):
    return {t: sorted(wh.table(t).collect()) for t in ("daily_sales", "category_sales", "store_sales", "payment_method_sales")}


@pytest.fixture(scope="module")
def sequence_feed(spark):
    t1 = dt.datetime(2025, 3, 5)
    rows = (
        feed_rows(CLEAN[:4], 10, t1)
        + feed_rows(DIRTY, 11, t1 + dt.timedelta(hours=1))
        + feed_rows(CLEAN[2:], 12, t1 + dt.timedelta(days=1))
        + feed_rows(CLEAN[2:], 13, t1 + dt.timedelta(days=2))
    )
    return feed_df(spark, rows)


def test_layout_check_rejects_wrong_tables(spark):
    wh = Warehouse.for_label(spark, f"tests/layout/{uuid.uuid4().hex}")
    with pytest.raises(LayoutError):
        wh.check_layout(FACT_TABLE)
    fact_df(spark, [fact_row(1, "2025-01-01")]).write.format("parquet").saveAsTable(wh.name(FACT_TABLE))
    with pytest.raises(LayoutError):
        wh.check_layout(FACT_TABLE)


def test_a_failed_migration_can_be_repeated(spark, small_dir, monkeypatch):
    wh = Warehouse(spark, "repeatable_migration", new_run_dir(spark, "repeatable"))
    fact = tables.read_fact(spark, small_dir).limit(20)

    def fail(*_):
        raise RuntimeError("lost the store")

    with monkeypatch.context() as broken:
        broken.setattr(wh, "_write_fact", fail)
        with pytest.raises(RuntimeError):
            wh.migrate_flat_fact(fact)
    assert wh.migrate_flat_fact(fact)["rows_copied"] == 20


def test_the_dry_run_has_read_the_feed_when_it_returns(spark, small_dir):
    report = queries.warehouse_refresh_plan(spark, small_dir)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "InMemoryTableScan" not in plan

import os

import duckdb
import pytest

from salesmart import queries
from salesmart.operators import customers, quality
from salesmart.sources import tables

EXACT = """
SELECT d.order_date, count(DISTINCT f.customer_id), count(*)
FROM (SELECT DISTINCT order_date FROM '{0}') d JOIN '{0}' f ON f.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY ALL
"""


def close(found, data_dir):
    exact = {day: rest for day, *rest in duckdb.sql(EXACT.format(os.path.join(data_dir, "order_fact.parquet"))).fetchall()}
    assert len(found) == len(exact)
    for r in found:
        active, orders = exact[r.order_date]
        assert r.order_count == orders and abs(r.active_customers - active) <= 0.02 * active


def test_trailing_customers_are_close_to_the_exact_count(spark, data_root):
    close(queries.rolling_active_customers(spark, f"{data_root}/sf0.01").collect(), f"{data_root}/sf0.01")


def test_summaries_of_two_loads_merge(spark, small_dir):
    fact = tables.read_fact(spark, small_dir)
    parts = [customers.day_summaries(fact.where(f"order_id % 2 = {k}")) for k in (0, 1)]
    close(customers.rolling_active_customers(parts[0].unionByName(parts[1]), 30).collect(), small_dir)


def test_rejected_files_come_with_their_reports(spark, small_dir):
    with pytest.raises(ExceptionGroup) as raised:
        queries.dq_gate(spark, small_dir, strict=True)
    reports = queries.batch_quality_report(spark, small_dir).where("status = 'FAIL'").collect()
    errors = raised.value.exceptions
    assert all(isinstance(e, quality.BatchRejected) for e in errors)
    assert {e.batch_id: e.report["total_errors"] for e in errors} == {r.batch_id: r.total_errors for r in reports} != {}

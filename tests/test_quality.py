import pytest

from fixtures import CLEAN, DIRTY, feed_df, feed_rows

from salesmart.operators import enrich, normalize, quality


def test_dirty_batch_report(spark):
    typed = normalize.normalize_types(feed_df(spark, feed_rows(DIRTY, 1)))
    r = quality.quality_report(typed).first().asDict()
    assert r["null_order_id"] == 2 and r["null_order_date"] == 1
    assert r["null_customer_id"] == 1 and r["null_category"] == 1 and r["null_quantity"] == 1
    assert (r["invalid_quantity"], r["invalid_price"], r["invalid_discount"]) == (2, 1, 2)
    assert r["duplicate_orders"] == 2
    assert r["total_errors"] == 13 and r["status"] == "FAIL"


def test_clean_batch_passes_with_bounds(spark):
    typed = normalize.normalize_types(feed_df(spark, feed_rows(CLEAN, 1)))
    r = quality.quality_report(typed).first()
    assert r["total_errors"] == 0 and r["status"] == "PASS"


def test_empty_input_passes(spark):
    typed = normalize.normalize_types(feed_df(spark, []))
    r = quality.quality_report(typed).first()
    assert r["total_errors"] == 0 and r["status"] == "PASS"


def test_single_rule_counts_match_report(spark):
    typed = normalize.normalize_types(feed_df(spark, feed_rows(DIRTY, 1)))
    assert quality.invalid_quantity(typed).first()[0] == 2
    assert quality.invalid_price(typed).first()[0] == 1
    assert quality.invalid_discount(typed).first()[0] == 2
    assert quality.duplicate_orders(typed).first()[0] == 2
    nulls = quality.null_counts(typed).first().asDict()
    assert sum(nulls.values()) == 6


def test_gate_admits_only_passing_batches(spark):
    feed = feed_df(spark, feed_rows(CLEAN, 1) + feed_rows(DIRTY, 2))
    typed = normalize.normalize_types(feed)
    reports = quality.batch_quality_report(typed)
    admitted = quality.admit_passing_batches(enrich.enrich(typed), reports)
    assert {r["batch_id"] for r in admitted.collect()} == {1}
    assert admitted.count() == len(CLEAN)
    bad = {r["batch_id"]: r.asDict() for r in reports.collect()}[2]
    with pytest.raises(quality.BatchRejected) as err:
        quality.check_gate(2, bad)
    assert err.value.report["total_errors"] == 13

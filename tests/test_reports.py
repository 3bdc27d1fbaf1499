from decimal import Decimal

import pytest

from fixtures import CLEAN, feed_df, feed_rows

from salesmart.operators import enrich, marts, normalize, reports
from salesmart.plans.load_plan import as_fact_rows


@pytest.fixture(scope="module")
def clean_fact(spark):
    lines = enrich.enrich(normalize.normalize_types(feed_df(spark, feed_rows(CLEAN, 1))))
    return as_fact_rows(lines).persist()


def by(rows, key):
    return {r[key]: r for r in rows}


def test_overall_summary(clean_fact):
    r = reports.overall_summary(clean_fact).first()
    assert r["total_orders"] == 6 and r["total_quantity"] == 16
    assert (r["gross_sales"], r["total_discount"], r["net_sales"]) == (Decimal("365.10"), Decimal("111.03"), Decimal("254.08"))


def test_four_marts(clean_fact):
    daily = [r["net_sales"] for r in marts.daily_sales(clean_fact).collect()]
    assert daily == [Decimal("54.08"), Decimal("100.00"), Decimal("100.00")]
    cat = by(marts.category_sales(clean_fact).collect(), "category")
    assert {k: v["net_sales"] for k, v in cat.items()} == {"Books": Decimal("154.00"), "Samples": Decimal("0.00"), "Toys": Decimal("100.08")}
    store = by(marts.store_sales(clean_fact).collect(), "store_id")
    assert {k: v["net_sales"] for k, v in store.items()} == {"S1": Decimal("154.00"), "S2": Decimal("100.08")}
    pay = by(marts.payment_method_sales(clean_fact).collect(), "payment_method")
    assert {k: v["net_sales"] for k, v in pay.items()} == {"Card": Decimal("254.00"), "Cash": Decimal("0.08")}


def test_percentages_and_zero_denominators(clean_fact):
    disc = by(reports.discount_analysis(clean_fact).collect(), "category")
    assert disc["Books"]["discount_percentage"] == Decimal("41.89")
    assert disc["Toys"]["discount_percentage"] == Decimal("0.03")
    assert disc["Samples"]["discount_percentage"] is None
    share = by(reports.category_share(marts.category_sales(clean_fact)).collect(), "category")
    assert {k: v["sales_percentage"] for k, v in share.items()} == {
        "Books": Decimal("60.61"), "Toys": Decimal("39.39"), "Samples": Decimal("0.00")
    }


def test_top_orders_break_ties_by_key(clean_fact):
    rows = reports.top_orders(clean_fact).collect()
    assert [r["order_id"] for r in rows] == [3, 6, 1, 2, 4]
    assert [r["order_rank"] for r in rows] == [1, 2, 3, 4, 5]


def test_mart_rows_match_single_marts_and_totals(clean_fact):
    rows = marts.mart_rows(clean_fact).collect()
    assert len(rows) == 3 + 3 + 2 + 2
    for mart in ("daily", "category", "store", "payment"):
        assert sum(r["net_sales"] for r in rows if r["mart"] == mart) == Decimal("254.08")
    pay = [r for r in rows if r["mart"] == "payment"]
    assert all(r["total_quantity"] is None and r["gross_sales"] is None for r in pay)
    check = reports.mart_consistency_check(clean_fact).collect()
    assert len(check) == 4 and all(r["consistent"] for r in check)


def test_merged_mart_states_equal_direct_marts(clean_fact):
    half = clean_fact.where("order_id <= 3")
    rest = clean_fact.where("order_id > 3")
    state = marts.merge_mart_states(marts.mart_state(half), marts.mart_state(rest))
    for mart, build in marts.MART_BUILDERS.items():
        assert sorted(marts.mart_from_state(state, mart).collect()) == sorted(build(clean_fact).collect())


def test_fact_duplicate_keys_and_verification(spark, clean_fact):
    changed = clean_fact.where("order_id = 1").withColumn("net_sales", clean_fact["net_sales"] + 1)
    doubled = clean_fact.unionByName(clean_fact.where("order_id = 2")).unionByName(changed)
    dups = by(reports.fact_duplicate_keys(doubled).collect(), "order_id")
    assert dups[2]["row_count"] == 2 and dups[2]["identical"] is True
    assert dups[1]["identical"] is False and set(dups) == {1, 2}
    v = reports.table_verification(doubled).first()
    assert (v["total_rows"], v["unique_orders"], v["duplicate_orders"]) == (8, 6, 2)


def test_top_orders_is_a_top_k_plan(clean_fact):
    plan = reports.top_orders(clean_fact)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan

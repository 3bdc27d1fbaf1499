from decimal import Decimal

import datetime as dt

from fixtures import CLEAN, DIRTY, feed_df, feed_rows

from salesmart.operators import enrich, normalize


def typed_rows(spark, lines):
    return {r["order_id"] if r["order_id"] is not None else ("null", r["line_no"]): r for r in normalize.normalize_types(feed_df(spark, feed_rows(lines, 1))).collect()}


def test_measures_round_each_on_its_own(spark):
    rows = {r["order_id"]: r for r in enrich.enrich(normalize.normalize_types(feed_df(spark, feed_rows(CLEAN, 1)))).collect()}
    two = rows[2]
    assert (two["gross_sales"], two["discount_amount"], two["net_sales"]) == (Decimal("0.10"), Decimal("0.03"), Decimal("0.08"))
    one = rows[1]
    assert (one["gross_sales"], one["discount_amount"], one["net_sales"]) == (Decimal("60.00"), Decimal("6.00"), Decimal("54.00"))


def test_reference_example_measures(spark):
    line = [(1, "2025-01-01", "C", "P", "Electronics", "2", "25000", "0.05", "S", "UPI")]
    r = enrich.enrich(normalize.normalize_types(feed_df(spark, feed_rows(line, 1)))).first()
    assert (r["gross_sales"], r["discount_amount"], r["net_sales"]) == (Decimal("50000.00"), Decimal("2500.00"), Decimal("47500.00"))


def test_malformed_values_become_null_and_text_passes_through(spark):
    lines = [
        (1, " 2025-03-01 ", " C1 ", "P1", " Books ", " 3 ", "1,299.00", "15%", "S1", "Card"),
        (2, "03/14/2025", "", "P1", "", "NaN", "NaN", "", "S1", "Card"),
        (3, "2025-02-30", "C1", "P1", "Books", "2.9", "12", "0.1234565", "S1", "Card"),
        (4, "2025-1-5", "C1", "P1", "Books", "-2.5", "+3.14159", "1.5", "S1", "Card"),
        (5, "2024-02-29", "C1", "P1", "Books", "x", "-5.00005", "-0.01", "S1", "Card"),
    ]
    rows = typed_rows(spark, lines)
    assert rows[1]["order_date"] == dt.date(2025, 3, 1)
    assert rows[1]["customer_id"] == " C1 " and rows[1]["category"] == " Books "
    assert rows[1]["quantity"] == 3 and rows[1]["unit_price"] is None and rows[1]["discount"] is None
    assert rows[2]["order_date"] is None and rows[2]["customer_id"] == "" and rows[2]["quantity"] is None
    assert rows[3]["order_date"] is None and rows[3]["quantity"] == 2
    assert rows[3]["unit_price"] == Decimal("12.0000") and rows[3]["discount"] == Decimal("0.123457")
    assert rows[4]["order_date"] is None and rows[4]["quantity"] == -2
    assert rows[4]["unit_price"] == Decimal("3.1416") and rows[4]["discount"] == Decimal("1.500000")
    assert rows[5]["order_date"] == dt.date(2024, 2, 29) and rows[5]["quantity"] is None
    assert rows[5]["unit_price"] == Decimal("-5.0001")


def test_copies_of_a_line_count_once(spark):
    rows = feed_rows(CLEAN[:2], 7)
    feed = feed_df(spark, rows + rows[:1])
    assert normalize.normalize_types(feed).count() == 2


def test_no_python_udf_in_the_typing_plan(spark):
    plan = enrich.enrich(normalize.normalize_types(feed_df(spark, feed_rows(DIRTY, 1))))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_number_or_date_before_a_line_feed_is_malformed(spark):
    from salesmart.functions.parsing import parse_iso_date, parse_whole_quantity

    rows = spark.createDataFrame([("5\n", "2025-01-02\n"), ("5", "2025-01-02")], "quantity string, day string")
    typed = rows.select(parse_whole_quantity("quantity").alias("q"), parse_iso_date("day").cast("string").alias("d"))
    assert [tuple(r) for r in typed.collect()] == [(None, None), (5, "2025-01-02")]

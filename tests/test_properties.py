"""Property tests of the set-based load plan against a line-by-line simulation.

Feeds are generated: a few files (batches) of order lines drawn from a small
id range so that re-sends, overlaps with the fact table and repeats inside a
file happen often, with some malformed values so that some files fail the gate.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import fact_df, fact_row, feed_df

from salesmart.operators import marts, normalize, quality, reports
from salesmart.plans.load_plan import SequentialLoadPlan

T0 = dt.datetime(2025, 3, 5)

line = st.tuples(
    st.integers(min_value=1, max_value=12),
    st.sampled_from(["2025-03-01", "2025-03-02", "2025-13-01"]),
    st.sampled_from(["Books", "Toys", " Toys"]),
    st.sampled_from(["1", "2", "0", "x"]),
    st.sampled_from(["10.00", "0.10", "-1"]),
    st.sampled_from(["0", "0.25", "1.5"]),
)
batch = st.lists(line, min_size=1, max_size=5)
feed_strategy = st.lists(batch, min_size=1, max_size=4)
fact_ids = st.lists(st.integers(min_value=1, max_value=12), max_size=4)


def build_feed(spark, batches):
    rows = []
    for b, lines in enumerate(batches):
        for i, (oid, day, cat, q, p, d) in enumerate(lines):
            rows.append((oid, day, "C1", "P1", cat, q, p, d, "S1", "Card", 100 + b, i + 1, T0 + dt.timedelta(days=b, seconds=i)))
    return feed_df(spark, rows)


def simulate(spark, feed, fact_ids_list):
    """The load done line by line in Python over the typed lines and reports."""
    typed = normalize.normalize_types(feed)
    status = {r["batch_id"]: r["status"] for r in quality.batch_quality_report(typed).collect()}
    lines = sorted(typed.collect(), key=lambda r: (r["batch_id"], r["line_no"]))
    known = set(fact_ids_list)
    appended = []
    for b in sorted(status):
        if status[b] != "PASS":
            continue
        batch_lines = [r for r in lines if r["batch_id"] == b]
        new = [r for r in batch_lines if r["order_id"] is None or r["order_id"] not in known]
        appended += [(r["batch_id"], r["line_no"]) for r in new]
        known |= {r["order_id"] for r in new}
    return Counter(appended)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=feed_strategy, ids=fact_ids)
def test_plan_equals_line_by_line_load(spark, batches, ids):
    feed = build_feed(spark, batches)
    fact = fact_df(spark, [fact_row(i, "2025-02-01") for i in ids])
    plan = SequentialLoadPlan.from_feed(feed)
    got = Counter((r["batch_id"], r["line_no"]) for r in plan.appended_lines(fact).collect())
    assert got == simulate(spark, feed, ids)

    after = plan.fact_after(fact)
    assert after.count() == len(ids) + sum(got.values())
    twice = SequentialLoadPlan.from_feed(feed).fact_after(after)
    assert sorted(twice.collect()) == sorted(after.collect())

    report = plan.batch_load_report(fact, len(ids)).collect()
    for r in report:
        if r["status"] == "PASS":
            assert r["new_records"] + r["already_loaded"] == r["source_records"]
        else:
            assert r["new_records"] is None and r["already_loaded"] is None
    total = reports.overall_summary(after).first()["net_sales"]
    for mart, build in marts.MART_BUILDERS.items():
        assert sum((x["net_sales"] for x in build(after).collect()), start=0) == (total or 0)


ungated_line = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=8)),
    st.sampled_from(["2025-03-01", "2025-03-02", "bad-date"]),
    st.sampled_from(["Books", None]),
    st.sampled_from(["1", "2", "-1"]),
    st.sampled_from(["10.00", "0.10"]),
    st.sampled_from(["0", "0.25", "1.5"]),
)
ungated_feed = st.lists(st.lists(ungated_line, min_size=1, max_size=5), min_size=1, max_size=5)


def build_ungated_feed(spark, batches):
    rows = []
    for b, lines in enumerate(batches):
        for i, (oid, day, cat, q, p, d) in enumerate(lines):
            rows.append((oid, day, "C1", "P1", cat, q, p, d, "S1", "Card", 200 + b, i + 1, T0 + dt.timedelta(days=b, seconds=i)))
    return feed_df(spark, rows)


def simulate_ungated(spark, feed, fact_ids_list):
    """The ungated load replayed line by line: per file, new lines are null ids or
    ids not yet known; the file appends them all unless one misses a column."""
    from salesmart.operators import enrich
    from salesmart.schemas import FACT_COLUMNS

    lines = sorted(enrich.enrich(normalize.normalize_types(feed)).collect(), key=lambda r: (r["batch_id"], r["line_no"]))
    known = set(fact_ids_list)
    appended, failing = Counter(), set()
    for b in sorted({r["batch_id"] for r in lines}):
        new = [r for r in lines if r["batch_id"] == b and (r["order_id"] is None or r["order_id"] not in known)]
        if any(r[c] is None for r in new for c in FACT_COLUMNS):
            failing.add(b)
            continue
        appended.update((r["batch_id"], r["line_no"]) for r in new)
        known |= {r["order_id"] for r in new if r["order_id"] is not None}
    return appended, failing


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=ungated_feed, ids=st.lists(st.integers(min_value=1, max_value=8), max_size=3))
def test_ungated_plan_equals_line_by_line_load(spark, batches, ids):
    feed = build_ungated_feed(spark, batches)
    fact = fact_df(spark, [fact_row(i, "2025-02-01") for i in ids])
    new, failing = SequentialLoadPlan.from_feed(feed).ungated_outcome(fact)
    got = Counter((r["batch_id"], r["line_no"]) for r in new.collect() if r["batch_id"] not in failing)
    expected, expected_failing = simulate_ungated(spark, feed, ids)
    assert failing == expected_failing
    assert got == expected

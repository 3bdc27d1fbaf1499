"""The four summary marts (day, category, store, payment method) and their splits.

Order counts count rows (not distinct orders), sums add the stored cent values
and are rounded half up to cents. Keys group exactly as stored. Every mart is a
hash aggregate with a map-side partial phase, so a hot key (the flagship store,
one busy day) shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import MART_MONEY, MARTS


def money_sum(c: str) -> Column:
    return F.round(F.sum(c), 2).cast(MART_MONEY)


def _count() -> Column:
    return F.count("*").cast("bigint").alias("order_count")


def _quantity() -> Column:
    return F.sum("quantity").cast("bigint").alias("total_quantity")


def daily_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("order_date")
        .agg(
            _count(),
            _quantity(),
            money_sum("gross_sales").alias("gross_sales"),
            money_sum("discount_amount").alias("total_discount"),
            money_sum("net_sales").alias("net_sales"),
        )
        .orderBy("order_date")
    )


def _keyed_sales(fact: DataFrame, key: str) -> DataFrame:
    return (
        fact.groupBy(key)
        .agg(_count(), _quantity(), money_sum("net_sales").alias("net_sales"))
        .orderBy(key)
    )


def category_sales(fact: DataFrame) -> DataFrame:
    return _keyed_sales(fact, "category")


def store_sales(fact: DataFrame) -> DataFrame:
    return _keyed_sales(fact, "store_id")


def payment_method_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("payment_method")
        .agg(_count(), money_sum("net_sales").alias("net_sales"))
        .orderBy("payment_method")
    )


MART_BUILDERS = {
    "daily": daily_sales,
    "category": category_sales,
    "store": store_sales,
    "payment": payment_method_sales,
}


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """The store mart split by order date."""
    return fact.groupBy("store_id", "order_date").agg(
        _count(), _quantity(), money_sum("net_sales").alias("net_sales")
    )


def store_category_sales(fact: DataFrame) -> DataFrame:
    """Net sales per store and category, the fact table's two cluster columns."""
    return fact.groupBy("store_id", "category").agg(
        _count(), _quantity(), money_sum("net_sales").alias("net_sales")
    )


MART_ROW_COLUMNS = [
    "mart",
    "key_value",
    "order_count",
    "total_quantity",
    "gross_sales",
    "total_discount",
    "net_sales",
]


def mart_rows(rows: DataFrame, with_overall: bool = False) -> DataFrame:
    """All four marts in one long table (mart, key_value, measures) from ONE scan.

    A single GROUPING SETS aggregate replaces four separate scans; the partial
    aggregate after the expand keeps the shuffle to one row per key and task.
    With ``with_overall`` an extra row (mart 'overall') carries the grand total.
    Measures a mart does not have are null: payment has no quantity, gross or
    discount; category and store have no gross or discount.
    """
    keys = ["order_date", "category", "store_id", "payment_method"]
    sets = [[k] for k in keys] + ([[]] if with_overall else [])
    agg = rows.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").cast("bigint").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount_amount").alias("total_discount"),
        money_sum("net_sales").alias("net_sales"),
    )
    # grouping_id bit i (from the left, of 4) is 1 when key i is aggregated away.
    mart = (
        F.when(F.col("_gid") == 0b0111, "daily")
        .when(F.col("_gid") == 0b1011, "category")
        .when(F.col("_gid") == 0b1101, "store")
        .when(F.col("_gid") == 0b1110, "payment")
        .otherwise("overall")
    )
    key_value = (
        F.when(F.col("_gid") == 0b0111, F.date_format("order_date", "yyyy-MM-dd"))
        .when(F.col("_gid") == 0b1011, F.col("category"))
        .when(F.col("_gid") == 0b1101, F.col("store_id"))
        .when(F.col("_gid") == 0b1110, F.col("payment_method"))
    )
    has_quantity = F.col("mart") != "payment"
    has_gross = F.col("mart").isin("daily", "overall")
    return agg.select(
        mart.alias("mart"),
        key_value.alias("key_value"),
        "order_count",
        F.when(has_quantity, F.col("total_quantity")).alias("total_quantity"),
        F.when(has_gross, F.col("gross_sales")).alias("gross_sales"),
        F.when(has_gross, F.col("total_discount")).alias("total_discount"),
        "net_sales",
    )


def mart_table(rows: DataFrame, mart: str) -> DataFrame:
    """One mart, in its own table shape, cut from ``mart_rows`` output."""
    table, key, schema = MARTS[mart]
    picked = rows.where(F.col("mart") == mart)
    key_col = F.to_date("key_value") if key == "order_date" else F.col("key_value")
    return picked.select(
        [key_col.alias(key)] + [F.col(f.name).cast(f.dataType) for f in schema.fields[1:]]
    )


STATE_COLUMNS = ["mart", "key_value", "order_count", "total_quantity", "gross_sales", "total_discount", "net_sales"]


def mart_state(rows: DataFrame, *by: str) -> DataFrame:
    """The four marts' exact, unrounded sums in one long table (one grouping-sets scan).

    Its size is the number of days plus categories, stores and payment methods,
    independent of the number of orders, so a load can advance it by what it
    appends instead of rescanning the fact table. With ``by`` there is one state
    for every value of these columns.
    """
    keys = ["order_date", "category", "store_id", "payment_method"]
    agg = rows.groupingSets([[*by, k] for k in keys], *by, *keys).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").cast("bigint").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("gross_sales").cast("decimal(38,9)").alias("gross_sales"),
        F.sum("discount_amount").cast("decimal(38,9)").alias("total_discount"),
        F.sum("net_sales").cast("decimal(38,9)").alias("net_sales"),
    )
    mart = (
        F.when(F.col("_gid") == 0b0111, "daily")
        .when(F.col("_gid") == 0b1011, "category")
        .when(F.col("_gid") == 0b1101, "store")
        .otherwise("payment")
    )
    key_value = (
        F.when(F.col("_gid") == 0b0111, F.date_format("order_date", "yyyy-MM-dd"))
        .when(F.col("_gid") == 0b1011, F.col("category"))
        .when(F.col("_gid") == 0b1101, F.col("store_id"))
        .otherwise(F.col("payment_method"))
    )
    return agg.select(*by, mart.alias("mart"), key_value.alias("key_value"), *STATE_COLUMNS[2:])


def merge_mart_states(left: DataFrame, right: DataFrame) -> DataFrame:
    """The mart state of the union of two row sets, from their two states."""
    return (
        left.unionByName(right)
        .groupBy("mart", "key_value")
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("total_quantity").cast("bigint").alias("total_quantity"),
            *[F.sum(c).cast("decimal(38,9)").alias(c) for c in ("gross_sales", "total_discount", "net_sales")],
        )
    )


def mart_history(before: DataFrame, changes: DataFrame | None, steps: DataFrame) -> DataFrame:
    """The mart state after each of several steps, with the step's ``load_order``.

    ``before`` is the state before them, ``changes`` the state of the rows that each
    ``load_order`` adds, if any does, and ``steps`` has every ``load_order`` once.
    """
    start = before.withColumn("load_order", F.lit(0))
    known = start if changes is None else start.unionByName(changes)
    sums = STATE_COLUMNS[2:]
    # A key is in every state from its first rows on, also after steps that add nothing to it.
    since = known.groupBy("mart", "key_value").agg(F.min("load_order").alias("_since"))
    later = since.join(F.broadcast(steps.select("load_order")), F.col("load_order") > F.col("_since")).drop("_since")
    per_step = (
        known.unionByName(later, allowMissingColumns=True)
        .groupBy("mart", "key_value", "load_order")
        .agg(*[F.sum(c).cast(known.schema[c].dataType).alias(c) for c in sums])
    )
    so_far = Window.partitionBy("mart", "key_value").orderBy("load_order")
    running = [F.sum(c).over(so_far).cast(known.schema[c].dataType).alias(c) for c in sums]
    return per_step.select("load_order", "mart", "key_value", *running).where("load_order > 0")


def mart_from_state(state: DataFrame, mart: str, *by: str) -> DataFrame:
    """One mart, in its table shape, from a mart state (sums rounded half up to cents).

    The columns ``by`` of the state come first."""
    _table, key, schema = MARTS[mart]
    picked = state.where(F.col("mart") == mart)
    key_col = F.to_date("key_value") if key == "order_date" else F.col("key_value")
    cols = {
        "order_count": F.col("order_count"),
        "total_quantity": F.col("total_quantity"),
        "gross_sales": F.round("gross_sales", 2),
        "total_discount": F.round("total_discount", 2),
        "net_sales": F.round("net_sales", 2),
    }
    return picked.select(
        [*by, key_col.cast(schema.fields[0].dataType).alias(key)]
        + [cols[f.name].cast(f.dataType).alias(f.name) for f in schema.fields[1:]]
    )


def rows_of_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored mart tables in the long shape of ``mart_rows``; measures that a mart lacks are null."""
    types = {"total_quantity": "bigint", "gross_sales": MART_MONEY, "total_discount": MART_MONEY}
    rows = None
    for mart, table in tables.items():
        lacking = {c: F.lit(None).cast(t) for c, t in types.items() if c not in table.columns}
        key = F.col(MARTS[mart][1]).cast("string")
        one = table.withColumns({**lacking, "mart": F.lit(mart), "key_value": key}).select(MART_ROW_COLUMNS)
        rows = one if rows is None else rows.unionByName(one)
    return rows

"""Declared schemas of the feed, the fact table, the marts and the run audit.

Money is exact decimal throughout. Typed feed values use the narrow widths
(price 16,4 / discount 9,6 / measures 28,2) so that
``quantity * unit_price * (1 - discount)`` stays exact at decimal(38,10); the
stored tables use decimal(38,9) for every money column.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(16, 4)
DISCOUNT = T.DecimalType(9, 6)
MEASURE = T.DecimalType(28, 2)
STORED_MONEY = T.DecimalType(38, 9)
MART_MONEY = T.DecimalType(38, 2)

# The ten order columns of a source line, in file order.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "store_id",
    "payment_method",
]
TEXT_COLUMNS = ["customer_id", "product_id", "category", "store_id", "payment_method"]
MEASURE_COLUMNS = ["gross_sales", "discount_amount", "net_sales"]
LINE_KEY = ["batch_id", "line_no"]

# Raw feed lines as landed: the order fields are the CSV text, untyped.
FEED_RAW = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("discount", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# A source CSV file: every field is text, bound by header name.
CSV_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])

TYPED_LINE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("discount", DISCOUNT),
        T.StructField("store_id", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

ENRICHED_LINE = T.StructType(
    TYPED_LINE.fields + [T.StructField(c, MEASURE) for c in MEASURE_COLUMNS]
)

# The fact table: every column required.
FACT = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("order_date", T.DateType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("quantity", T.LongType(), False),
        T.StructField("unit_price", STORED_MONEY, False),
        T.StructField("discount", STORED_MONEY, False),
        T.StructField("store_id", T.StringType(), False),
        T.StructField("payment_method", T.StringType(), False),
        T.StructField("gross_sales", STORED_MONEY, False),
        T.StructField("discount_amount", STORED_MONEY, False),
        T.StructField("net_sales", STORED_MONEY, False),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]
PARTITION_COLUMN = "order_date"
CLUSTER_COLUMNS = ["category", "store_id"]

DAILY_SALES = T.StructType(
    [
        T.StructField("order_date", T.DateType(), False),
        T.StructField("order_count", T.LongType(), False),
        T.StructField("total_quantity", T.LongType(), False),
        T.StructField("gross_sales", MART_MONEY, False),
        T.StructField("total_discount", MART_MONEY, False),
        T.StructField("net_sales", MART_MONEY, False),
    ]
)
CATEGORY_SALES = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("order_count", T.LongType(), False),
        T.StructField("total_quantity", T.LongType(), False),
        T.StructField("net_sales", MART_MONEY, False),
    ]
)
STORE_SALES = T.StructType(
    [
        T.StructField("store_id", T.StringType(), False),
        T.StructField("order_count", T.LongType(), False),
        T.StructField("total_quantity", T.LongType(), False),
        T.StructField("net_sales", MART_MONEY, False),
    ]
)
PAYMENT_METHOD_SALES = T.StructType(
    [
        T.StructField("payment_method", T.StringType(), False),
        T.StructField("order_count", T.LongType(), False),
        T.StructField("net_sales", MART_MONEY, False),
    ]
)

# Mart name -> (table name, key column, schema).
MARTS = {
    "daily": ("daily_sales", "order_date", DAILY_SALES),
    "category": ("category_sales", "category", CATEGORY_SALES),
    "store": ("store_sales", "store_id", STORE_SALES),
    "payment": ("payment_method_sales", "payment_method", PAYMENT_METHOD_SALES),
}

# The five table schemas a write can be held to.
TABLE_SCHEMAS = {
    "fact": FACT,
    "daily_sales": DAILY_SALES,
    "category_sales": CATEGORY_SALES,
    "store_sales": STORE_SALES,
    "payment_method_sales": PAYMENT_METHOD_SALES,
}

# One row per batch run of a load job.
LOAD_AUDIT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("load_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("quality_status", T.StringType()),
        T.StructField("load_status", T.StringType()),
        T.StructField("total_errors", T.LongType()),
        T.StructField("source_records", T.LongType()),
        T.StructField("already_loaded", T.LongType()),
        T.StructField("new_records", T.LongType()),
        T.StructField("fact_rows_after", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("duration_seconds", T.DecimalType(20, 2)),
        T.StructField("error_message", T.StringType()),
    ]
)

"""What a product was sold as so far, and feed lines that contradict it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sales_history(fact: DataFrame) -> DataFrame:
    """product_id, usual_category and usual_price of every product in ``fact``.

    The category is that of most rows, the first in code point order if several are. The price
    is the median, the lower of two middle ones. Rows are counted by price and category first, so a
    product with very many sales is no larger than its different prices.
    """
    counted = fact.groupBy("product_id", "category", "unit_price").agg(F.count("*").alias("n"))
    categories = counted.groupBy("product_id", "category").agg(F.sum("n").alias("n"))
    usual = categories.groupBy("product_id").agg(F.min(F.struct(-F.col("n"), "category")).getField("category").alias("usual_category"))
    prices = counted.groupBy("product_id", "unit_price").agg(F.sum("n").alias("n"))
    product = Window.partitionBy("product_id")
    up_to = F.sum("n").over(product.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = prices.withColumn("up_to", up_to).withColumn("all", F.sum("n").over(product)).where("2 * up_to >= all")
    return usual.join(middle.groupBy("product_id").agg(F.min("unit_price").alias("usual_price")), "product_id")


def contradicting_lines(typed: DataFrame, history: DataFrame) -> DataFrame:
    """Lines with another category than usual, or less than half or more than twice the usual price.

    ``findings`` names what differs. A missing value contradicts nothing, and neither does
    a product that was never sold.
    """
    # Half of the line's price keeps its decimals; twice the usual price could lose some.
    far_off = (F.col("unit_price") * 2 < F.col("usual_price")) | (F.col("unit_price") * F.lit(Decimal("0.5")) > F.col("usual_price"))
    findings = F.array_compact(
        F.array(F.when(F.col("category") != F.col("usual_category"), "category"), F.when(far_off, "price"))
    )
    return (
        typed.where("product_id is not null").join(history, "product_id")
        .withColumn("findings", findings)
        .where(F.size("findings") > 0)
        .select("batch_id", "line_no", "product_id", "category", "usual_category", "unit_price", "usual_price", "findings")
    )

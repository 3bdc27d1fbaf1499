"""Load a data folder's order feed into a warehouse at a location, from the command line.

    python -m salesmart --data /data/retail --warehouse s3a://bucket/warehouse --database retail

The first run creates the warehouse from the folder's ``order_fact``. Later runs find the
stored tables at the location, add what is new and keep all history.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.plans.load_plan import batch_order
from salesmart.plans.warehouse import FACT_TABLE, Warehouse
from salesmart.session import build_session
from salesmart.sources import tables


def main() -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with order_feed and order_fact")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse, shared by all executors")
    parser.add_argument("--database", default="retail", help="catalog database for the tables")
    parser.add_argument("--files", type=int, help="load only the first so many source files")
    parser.add_argument("--master", help="Spark master; spark-submit's by default")
    parser.add_argument("--shuffle-partitions", type=int, help="how many parts a shuffle has; Spark's default if not given")
    args = parser.parse_args()

    spark = build_session("salesmart-load", args.master, args.shuffle_partitions, extra={"spark.checkpoint.dir": f"{args.warehouse}/_work"})
    warehouse = Warehouse(spark, args.database, args.warehouse)
    if not warehouse.exists(FACT_TABLE):
        warehouse.migrate_flat_fact(tables.read_fact(spark, args.data))
        warehouse.replace_marts()
    feed = tables.read_feed(spark, args.data)
    if args.files is not None:
        first = batch_order(feed).where(F.col("load_order") <= args.files)
        feed = feed.join(first.select("batch_id"), "batch_id", "left_semi").select(feed.columns)
    jobs.LoadJob(warehouse).run(feed)
    spark.stop()


if __name__ == "__main__":
    main()

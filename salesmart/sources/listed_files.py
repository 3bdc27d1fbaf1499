"""CSV order files read from a list of locations, each bound by its own header.

The files are read as lines, so a large one is split over many tasks. What the tasks need
to know about a file, its header and how many lines come before each split, is one row
per split. Fields are then cut by Spark's own CSV parser and picked by their place in
the header: column order, extra columns and lacking ones may differ from file to file.
"""

from __future__ import annotations

import csv
import logging
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import FEED_RAW, ORDER_COLUMNS
from salesmart.session import new_run_dir

log = logging.getLogger("salesmart")

PLACES = "file_id long, delivered_at timestamp, start long, first long, before long, places array<int>"


@dataclass
class ListedFiles:
    """The lines of all files that are there, in the shape of the order feed, and what was found."""

    lines: DataFrame
    row_counts: dict[int, int]
    absent: dict[int, str]
    delivered_at: dict


def _relative(path: Column, landing: str) -> Column:
    """A file's path below the landing folder; Spark gives it as an encoded URI."""
    folder = urlparse(landing).path.rstrip("/")
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.locate(f"{folder}/", plain) + len(folder) + 1)


def read_listed_files(spark: SparkSession, files: DataFrame, landing: str) -> ListedFiles:
    """Read the files of a manifest (file_id, location, delivered_at) below ``landing``.

    Files that are not there are reported by location and stop nothing. A line's number
    counts from 1 behind the header. Empty fields, and fields missing at the end of a
    line, are null; all other text stays as it is.
    """
    listed = {r.location: r for r in files.select("file_id", "location", "delivered_at").collect()}
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    there = [r for r in stored.select("path", _relative(F.col("path"), landing).alias("at")).collect() if r["at"] in listed]
    present = {r["at"] for r in there}
    absent = {r.file_id: r.location for r in listed.values() if r.location not in present}
    for location in absent.values():
        log.warning("listed file %s is not there", location)
    delivered_at = {r.file_id: r.delivered_at for r in listed.values()}
    if not there:
        return ListedFiles(spark.createDataFrame([], FEED_RAW), {}, absent, delivered_at)

    ids = spark.createDataFrame([(r.location, r.file_id) for r in listed.values()], "location string, file_id long")
    path = f"{new_run_dir(spark, 'csv-lines')}/lines"
    (
        spark.read.text([r["path"] for r in there])
        .select(
            _relative(F.col("_metadata.file_path"), landing).alias("location"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),
            "value",
        )
        .join(ids, "location")
        .select("file_id", "start", "at", "value")
        .write.parquet(path)
    )
    lines = spark.read.schema("file_id long, start long, at long, value string").parquet(path)

    splits = lines.groupBy("file_id", "start").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.min_by("value", "at").alias("header")
    )
    row_counts = {r.file_id: 0 for r in listed.values() if r.location in present}
    headers, places = {}, []
    for s in sorted(splits.collect(), key=lambda s: (s.file_id, s.start)):
        if s.file_id not in headers:
            headers[s.file_id] = next(csv.reader([s.header]))
            row_counts[s.file_id] = -1
        names = headers[s.file_id]
        wanted = [names.index(c) if c in names else None for c in ORDER_COLUMNS]
        places.append((s.file_id, delivered_at[s.file_id], s.start, s.first, row_counts[s.file_id] + 1, wanted))
        row_counts[s.file_id] += s.n
    for file_id, n in row_counts.items():
        log.info("file %s holds %d lines", file_id, n)

    width = max((len(h) for h in headers.values()), default=1)
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    cut = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)), options)
    fields = F.array(*[F.col(f"cut.c{i}") for i in range(width)])
    texts = {c: F.get("fields", F.get("places", F.lit(i))) for i, c in enumerate(ORDER_COLUMNS)}
    texts["order_id"] = F.when(texts["order_id"].rlike(r"^\s*[+-]?[0-9]+\s*$"), texts["order_id"].try_cast("bigint"))
    feed = (
        lines.join(spark.createDataFrame(places, PLACES), ["file_id", "start"])
        .withColumn("line_no", (F.col("at") - F.col("first") + F.col("before")).cast("int"))
        .where("line_no > 0")
        .withColumn("cut", cut)
        .withColumn("fields", fields)
        .select(
            *[text.alias(c) for c, text in texts.items()],
            F.col("file_id").alias("batch_id"), "line_no", F.col("delivered_at").alias("ingested_at"),
        )
    )
    return ListedFiles(feed.select(FEED_RAW.names), row_counts, absent, delivered_at)

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import DIRTY

from salesmart.operators import normalize
from salesmart.schemas import ORDER_COLUMNS
from salesmart.sources import csv_source


def write_csv(folder, header, rows):
    path = os.path.join(folder, "extract.csv")
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else f'"{v}"' if "," in str(v) else str(v) for v in r) + "\n")
    return path


def test_csv_binds_by_header_and_keeps_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-source-")
    header = list(reversed(ORDER_COLUMNS))
    rows = [tuple(reversed(line)) for line in DIRTY] + [tuple(reversed((16, "2025-03-04", "C1", "P1", "Books", "1", "1,299.00", "15%", "S1", "Card")))]
    path = write_csv(folder, header, rows)
    text = csv_source.read_order_csv(spark, path)
    assert text.columns == ORDER_COLUMNS
    lines = text.withColumn("batch_id", F.lit(1).cast("bigint")).withColumn(
        "line_no", F.monotonically_increasing_id().cast("int")
    )
    typed = {r["order_id"]: r for r in normalize.type_lines(lines).collect() if r["order_id"] is not None}
    assert typed[14]["order_date"] is None and typed[14]["quantity"] is None
    assert typed[16]["unit_price"] is None and typed[16]["discount"] is None
    assert typed[12]["discount"] is not None and float(typed[12]["discount"]) == 1.5
    assert text.count() == len(rows)


def test_source_kinds(spark):
    assert csv_source.resolve_source("gs://bucket/a.csv", "bucket") == "gs://bucket/a.csv"
    assert csv_source.resolve_source("file:///srv/a.csv", "local") == "file:///srv/a.csv"
    with pytest.raises(csv_source.UnsupportedSource):
        csv_source.resolve_source("ftp://host/a.csv", "ftp")
    with pytest.raises(csv_source.UnsupportedSource):
        csv_source.resolve_source("gs://bucket/a.csv", None)


def test_missing_file_is_an_error(spark):
    with pytest.raises(Exception):
        csv_source.read_order_csv(spark, "/nonexistent/folder/extract.csv").count()

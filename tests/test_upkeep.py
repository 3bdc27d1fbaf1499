"""Corrections, file merging, dead letters and listed CSV files, on order lines made up for the tests."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from fixtures import CLEAN, fact_df

from salesmart.operators import normalize
from salesmart.plans.warehouse import FACT_TABLE, Warehouse
from salesmart.schemas import ORDER_COLUMNS
from salesmart.session import new_run_dir
from salesmart.sources.listed_files import read_listed_files

START = dt.datetime(2025, 3, 5)


def fresh(spark, fact_rows=()):
    name = f"upkeep_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, name, new_run_dir(spark, name))
    wh.migrate_flat_fact(fact_df(spark, fact_rows))
    return wh


def rows(wh):
    return Counter(tuple(r) for r in wh.table(FACT_TABLE).collect())


def csv_files(folder):
    """Files with two column orders, an extra column, a lacking one, a short last line, and no lines."""
    usual, back = ORDER_COLUMNS, ORDER_COLUMNS[::-1]

    def line(order, names):
        values = dict(zip(ORDER_COLUMNS, map(str, order))) | {"note": '"a ""note"", with comma"'}
        return ",".join(values[c] for c in names)

    texts = {
        1: "\n".join([",".join(usual), *[line(r, usual) for r in CLEAN[:2]]]),
        2: "\r\n".join([",".join(["note", *back]), *[line(r, ["note", *back]) for r in CLEAN[1:4]], ""]),
        3: ",".join(usual) + "\n",
        5: "\n".join([",".join(usual[:9]), line(CLEAN[4], usual[:9]), "6,2025-03-03, C3 ,P6"]),
    }
    for i, text in texts.items():
        os.makedirs(f"{folder}/partners/d{i % 2}", exist_ok=True)
        with open(f"{folder}/partners/d{i % 2}/orders_{i}.csv", "w", newline="") as f:
            f.write(text)
    return [(i, f"partners/d{i % 2}/orders_{i}.csv", START + dt.timedelta(hours=i)) for i in (1, 2, 3, 4, 5)]


@pytest.fixture(params=["134217728", "64"])
def split_size(spark, request):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_listed_files_bind_by_their_own_headers(spark, tmp_path, split_size):
    files = spark.createDataFrame(csv_files(tmp_path), "file_id long, location string, delivered_at timestamp")
    found = read_listed_files(spark, files, str(tmp_path))
    assert found.absent == {4: "partners/d0/orders_4.csv"} and found.row_counts == {1: 2, 2: 3, 3: 0, 5: 2}
    lines = {(r.batch_id, r.line_no): tuple(r)[:10] for r in found.lines.collect()}
    expected = {(1, 1): CLEAN[0], (1, 2): CLEAN[1], (2, 1): CLEAN[1], (2, 2): CLEAN[2], (2, 3): CLEAN[3]}
    expected |= {(5, 1): (*CLEAN[4][:9], None), (5, 2): (6, "2025-03-03", " C3 ", "P6", *[None] * 6)}
    assert lines == expected

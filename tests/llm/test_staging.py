"""Staged tables: read back as written, deleted only on request and only if made here."""

import os

import pyarrow.parquet as pq
import pytest

from salesmart.llm import exact_dedup, mixture, ngram_join, repeated_passages
from salesmart.llm.staging import SHUFFLE_CLEANUP, discard, numbered_among, staged
from salesmart.session import work_dir


def test_discarded_tables_leave_no_files(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    table, kept = (staged(spark, spark.range(10).repartition(3), "staging-test") for _ in range(2))
    folder, other = (os.path.dirname(t.inputFiles()[0]).removeprefix("file://") for t in (table, kept))
    assert table.count() == 10 and os.path.isdir(folder)
    discard(spark, table)
    assert not os.path.exists(folder) and os.path.isdir(other) and kept.count() == 10
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
    with pytest.raises(KeyError):
        discard(spark, spark.read.parquet(other))
    assert os.path.isdir(other)


@pytest.mark.parametrize("stage", [exact_dedup.drop_exact_duplicates, ngram_join.drop_near_duplicates])
def test_dropping_duplicates_leaves_no_other_copy_of_the_texts(spark, stage):
    def copies():
        found = (os.path.join(folder, f) for folder, _, files in os.walk(work_dir(spark).removeprefix("file:")) for f in files)
        return {f for f in found if f.endswith(".parquet") and {"text", "body"} & set(pq.read_schema(f).names)}

    before = copies()
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "others")], "doc_id long, text string")
    kept = stage(spark, docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert {os.path.basename(f) for f in copies() - before} == {os.path.basename(f) for f in kept.inputFiles()}


def test_rows_are_picked_by_number_without_a_shuffle_of_their_texts(spark):
    numbers = [0, 1, 7, 8, 32_767, 32_768, 32_769, 2**33, 2**33 + 32_768, 5 * 2**33 + 9]
    rows = spark.createDataFrame([(n, f"text {n}", None) for n in numbers], "row long, bits string, block int")
    table, picked = staged(spark, rows.repartition(3), "staging-test"), numbers[1::2]
    found = numbered_among(table, spark.createDataFrame([(n,) for n in picked], "row long"), "row")
    assert found.columns == rows.columns and sorted(r.row for r in found.collect()) == picked
    assert numbered_among(table, table.where("row < 0"), "row").count() == 0


def test_documents_are_mixed_without_a_shuffle_of_their_texts(spark):
    docs = spark.createDataFrame([(i, f"one two {i}", "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to be broadcast
    try:
        mixed = mixture.mixed_documents(spark, docs)
        assert mixed.count() == 30
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_filter_of_anchors_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for d in manager.localDirs() for _, _, files in os.walk(d.getPath()) for f in files if f.startswith("shuffle_") and f.endswith(".data")}

    docs = spark.createDataFrame([(i, "the same passage in all of these documents " * 3) for i in range(9)], "id long, text string")
    docs, before = docs.select("id", docs.text.cast("binary").alias("text")), shuffled()
    assert repeated_passages.shared_anchor_filter(docs, 50).any()
    assert shuffled() <= before


def test_texts_without_words_stay_out_of_the_mixed_documents(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, "", "a"), (3, None, "b"), (4, " ", None)], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixture.mixed_documents(spark, docs).collect()} == {1}

"""Near duplicates: an exact Jaccard join of shingle sets, filtered under several token orders.

If two sets are similar enough, then under any order of all tokens their first few tokens
(a share of each set that the threshold fixes) have one in common. A first order, in which the commonest
tokens stand last, leaves the documents that share enough such tokens with others. Only their whole
sets are kept. The tokens of these are counted again, for three sharper, otherwise unrelated orders:
the first gives candidate pairs, whose first tokens must meet under the other two as well before two sets
are compared in full.

Documents with the same set are one class. In the group of documents behind a token, all are first
compared with one of them, another one for each token; what that links needs no further
comparison, and only documents that are still in different components are then paired. So a large
group of near copies costs a few comparisons for each copy, and no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.shingles import BASE, mix, shingle_sets
from salesmart.llm.staging import discard, free_name, numbered_among, staged

# Documents are counted for tokens in this share of the hash range; the others stand behind them.
COUNTED = 0.3
FREQUENT, MOST_FREQUENT = 16, 250_000
STAR_ROUNDS = 2


def fingerprint(tokens: np.ndarray) -> tuple[int, int]:
    """Two sums over a set, equal for equal sets."""
    return tuple(int(np.add.reduce(mix(tokens ^ np.uint64(k))).astype(np.int64)) for k in (BASE, 77))


def prefix_size(n: int, percent: int, common: int = 1) -> int:
    """How many first tokens hold ``common`` shared ones of any two sets that are similar enough."""
    return n - math.ceil(n * percent / 100) + common if n else 0


def least_common(n: int) -> int:
    """How many shared first tokens the first order asks for. It must not fall as sets grow."""
    return max(1, n // 20)


def prefixes(tokens: np.ndarray, frequent: np.ndarray, percent: int, counted: float = 1.0, orders: int = 3, common: int = 1) -> list[np.ndarray]:
    """The first tokens of a set under each of up to three orders, as 32-bit numbers.

    ``counted`` is the share of the hash range whose tokens were counted for ``frequent``.
    """
    short = tokens.astype(np.uint32).view(np.int32)
    size = prefix_size(len(tokens), percent, common)
    at = np.minimum(np.searchsorted(frequent, short), max(0, len(frequent) - 1))
    last = frequent[at] == short if len(frequent) else np.zeros(len(short), dtype=bool)
    rank = 2 * last + ((tokens > np.uint64(min(counted * 2**64, 2**64 - 2049))) & ~last)
    places = [tokens, *(mix(tokens ^ np.uint64(k)) for k in range(1, orders))]
    return [short[np.lexsort((place, rank))[:size]] for place in places]


def most_frequent(counted: DataFrame) -> np.ndarray:
    """The tokens of ``counted`` (token, n) that ``FREQUENT`` or more documents hold, at most ``MOST_FREQUENT``.

    They only set the orders. Any order gives the same links, so the list may be bounded.
    """
    top = counted.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    return np.sort(top.orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").toPandas()["token"].to_numpy(dtype=np.int32))


def token_counts(docs: DataFrame, text_col: str, width: int) -> DataFrame:
    """token, n: in how many documents of a batch each counted token is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [s[s < np.uint64(COUNTED * 2**64)] for s in shingle_sets(batch.column(0).to_pylist(), width)]
            token, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]).astype(np.uint32).view(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(n.astype(np.int32))], names=["token", "n"])

    return docs.select(text_col).mapInArrow(count, "token int, n int")


def token_sets(docs: DataFrame, text_col: str, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``docs`` without its text: size n, fingerprint s1, s2, and its first tokens."""
    rest = [c for c in docs.columns if c != text_col]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(len(rest)).to_pylist(), width))
            marks = [fingerprint(s) for s in sets]
            first = [prefixes(s, frequent, percent, COUNTED, 1, least_common(len(s)))[0] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1], pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array([m[k] for m in marks], pa.int64()) for k in (0, 1)),
                    pa.array(first, pa.list_(pa.int32())),
                ],
                names=[*rest, "n", "s1", "s2", "first"],
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return docs.select(*rest, text_col).mapInArrow(
        describe, f"{kinds}, n long, s1 long, s2 long, first array<int>"
    )


def possible(percent: int) -> Column:
    """Whether two sets of sizes na and nb can be similar enough if the first token that they
    share comes after ia and ib others."""
    return (100 + percent) * F.least(F.col("na") - F.col("ia"), F.col("nb") - F.col("ib")) >= percent * (F.col("na") + F.col("nb"))


def wanted_texts(rows: DataFrame, texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """row, s1, s2, text: the text of each of ``rows`` (row, id, mark, s1, s2), once.

    A text is found by its id and its ``mark``. Only ids in ``repeated`` (of) can have the same text
    twice, so only their texts are shuffled to leave out copies.
    """
    same = F.col("id").eqNullSafe(F.col("of"))
    once = texts.join(repeated, same, "left_anti")
    often = texts.join(repeated, same, "left_semi").dropDuplicates(["id", "mark"])
    rows = rows.select("row", F.col("id").alias("of"), F.col("mark").alias("at"), "s1", "s2")
    found = [part.join(rows, same & (F.col("mark") == F.col("at"))).select("row", "s1", "s2", "text") for part in (once, often)]
    return found[0].unionByName(found[1])


def whole_sets(texts: DataFrame, width: int) -> DataFrame:
    """row, tokens: the whole sets of ``texts`` (row, s1, s2, text), without those that s1 and s2 contradict."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, s1, s2, text = (c.to_pylist() for c in batch.columns)
            found = [(r, s) for r, x, y, s in zip(rows, s1, s2, shingle_sets(text, width)) if x is None or fingerprint(s) == (x, y)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in found], pa.int64()), pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64()))],
                names=["row", "tokens"],
            )

    return texts.mapInArrow(whole, "row long, tokens array<long>")


def first_tokens(sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """row, n, and the first tokens p1, p2, p3 under three orders."""
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.array(t, dtype=np.int64).view(np.uint64) for t in batch.column(1).to_pylist()]
            first = [prefixes(t, frequent, percent) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in tokens], pa.int64()),
                 *(pa.array([f[k] for f in first], pa.list_(pa.int32())) for k in range(3))],
                names=["row", "n", "p1", "p2", "p3"],
            )

    return sets.select("row", "tokens").mapInArrow(order, "row long, n long, p1 array<int>, p2 array<int>, p3 array<int>")


def verified(spark: SparkSession, pairs: DataFrame, first: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b: rows) that pass the other two orders and whose whole sets are similar enough."""
    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("row").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    pairs = staged(
        spark,
        pairs.join(side(first, "a", "p2", "p3"), "a").join(side(first, "b", "p2", "p3"), "b")
        .where(F.arrays_overlap("p2_a", "p2_b") & F.arrays_overlap("p3_a", "p3_b")).select("a", "b"),
        "near-candidates",
    )
    both = pairs.join(side(sets, "a", "tokens"), "a").join(side(sets, "b", "tokens"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = 100 * common >= percent * (F.size("tokens_a") + F.size("tokens_b") - common)
    links = staged(spark, both.where(similar).select("a", "b"), "near-links")
    discard(spark, pairs)
    return links


def shared_tokens(rows: DataFrame, first: str) -> DataFrame:
    """row, n, i, token for every first token that another row has among its own."""
    posted = rows.select("row", "n", F.posexplode(first).alias("i", "token")).repartition("token")
    return posted.join(posted.groupBy("token").agg(F.count("*").alias("rows")).where("rows > 1").select("token"), "token")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    row_col: str | None = None,
) -> DataFrame:
    """id, n_shingles, component_id, component and row for every row of ``docs``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths. ``component_id`` is the smallest id reachable by links. An empty
    or null text links with nothing. Rows that repeat an id are compared like any others. ``row`` is
    ``row_col``, a unique number in ``docs``, or one given here; ``component`` is the smallest of a group.
    """
    named = docs.select(F.col(id_col).alias("id"), (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"), F.col(text_col).alias("text"))
    named = named.withColumn("mark", F.xxhash64("text"))
    frequent = most_frequent(token_counts(docs, text_col, width))
    marks = staged(spark, token_sets(named, "text", width, percent, frequent), "near-marks")
    classes = staged(spark, marks.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("row").alias("first_row")), "near-classes")
    own = marks.join(classes.select(F.col("first_row").alias("row")), "row", "left_semi")
    # A partner has at least this share of a set's size, and so asks for at least this many shared tokens.
    asked = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 20))
    shared = shared_tokens(own, "first").groupBy("row", "n").agg(F.count("*").alias("common"))
    open_rows = staged(spark, shared.where(F.col("common") >= asked).select("row"), "near-open")
    if row_col:
        unmarked = [F.lit(None).cast("long").alias(s) for s in ("s1", "s2")]
        texts = numbered_among(named.select("row", "text"), open_rows, "row").select("row", *unmarked, "text")
        sets = staged(spark, whole_sets(texts, width), "near-sets")
    else:
        # Numbers given here may differ when the documents are read again.
        repeated = staged(spark, marks.groupBy(F.col("id").alias("of")).count().where("count > 1").select("of"), "near-repeated-ids")
        wanted = marks.join(open_rows, "row", "left_semi").select("row", "id", "mark", "s1", "s2")
        sets = staged(spark, whole_sets(wanted_texts(wanted, named.select("id", "mark", "text"), repeated), width), "near-sets")
        discard(spark, repeated)
    discard(spark, open_rows)
    short = F.shiftright(F.shiftleft("token", 32), 32).cast("int")  # the low 32 bits, as in first_tokens
    frequent = most_frequent(sets.select(F.explode("tokens").alias("token")).select(short.alias("token"), F.lit(1).alias("n")))
    first = staged(spark, first_tokens(sets, frequent, percent), "near-first")
    posted = staged(spark, shared_tokens(first, "p1"), "near-postings")

    links = None
    state = posted.select("row").distinct().withColumn("component", F.col("row"))
    for step in range(STAR_ROUNDS + 1):
        open_rows = posted.join(state, "row")
        groups = open_rows.groupBy("token").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("row", "n", "i", "component"), F.xxhash64("row", "token", F.lit(step))).alias("lead"),
        ).where("low < high")
        if step < STAR_ROUNDS:
            pairs = open_rows.join(groups, "token").where("component != lead.component").select(
                F.col("lead.row").alias("a"), F.col("lead.n").alias("na"), F.col("lead.i").alias("ia"),
                F.col("row").alias("b"), F.col("n").alias("nb"), F.col("i").alias("ib"),
            ).where(possible(percent))
        else:
            left = open_rows.join(groups.select("token"), "token")
            a, b = (
                left.select(F.col("token").alias(f"t{s}"), F.col("row").alias(s), F.col("component").alias(f"c{s}"), F.col("n").alias(f"n{s}"), F.col("i").alias(f"i{s}"))
                for s in "ab"
            )
            pairs = a.join(b, (F.col("ta") == F.col("tb")) & (F.col("ca") < F.col("cb")) & possible(percent))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = verified(spark, pairs, first, sets, percent)
        links = found if links is None else links.unionByName(found)
        merged = components(spark, links)
        before, state = state, staged(
            spark, posted.select("row").distinct().join(merged.withColumnRenamed("node", "row"), "row", "left")
            .select("row", F.coalesce("component", "row").alias("component")), "near-state",
        )
        if step:
            discard(spark, before)
    discard(spark, sets, first, posted)
    of_class = classes.join(state.withColumnRenamed("row", "first_row"), "first_row", "left").select(
        "n", "s1", "s2", F.coalesce("component", "first_row").alias("component")
    )
    rows = staged(spark, marks.select("id", "row", "n", "s1", "s2").join(of_class, ["n", "s1", "s2"], "left")
                  .select("id", "row", "n", F.coalesce("component", "row").alias("component")), "near-rows")
    discard(spark, marks, classes, state)
    least = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component").select("id", F.col("n").alias("n_shingles"), "component_id", "component", "row")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to: four-word shingles, 85 %."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(spark, docs, width=4, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns as they were.

    The row with the smallest id stays, of several with that id one. Texts without words have
    no near copies and stay. The result is written, and everything that led to it is deleted.
    """
    number = free_name(docs, "row")
    numbered = staged(spark, docs.withColumn(number, F.monotonically_increasing_id()), "near-docs")
    groups = near_duplicates(spark, numbered, row_col=number)
    kept = groups.groupBy("component").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias(number))
    kept = staged(spark, kept.select(number), "near-kept")
    out = staged(spark, numbered_among(numbered, kept, number).select(*docs.columns), "near-distinct")
    discard(spark, numbered, kept)
    return out

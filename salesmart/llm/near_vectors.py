"""Near-duplicate vectors by NN-descent.

A neighbour graph starts from vectors that fall on the same side of random planes and is refined: the
neighbours of a vector are compared with each other. Each vector keeps only its closest neighbours, which
in a tight group are all from that group; so whatever is compared is also tied together where it links, and
the ties, not the lists, make the connected components. Each component is then compared block by block,
and its links are counted, not listed.

Planes are drawn until every vector would have met a partner at the threshold with a chance of at least
``1 - LEAST_MISSED``, by calculation, so rare pairs count as much as large groups. Recall is then audited against
a full comparison for a fixed number of vectors, each counting alike; while it is too low, more planes are drawn.

Equal vectors are one vector with a weight. Null and zero vectors, vectors with null or non-finite
components and vectors of another length than most link with nothing. Cosines are in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.staging import staged

THRESHOLD = 0.95
NEIGHBOURS = 10
LEAF, CROWDED, BLOCK = 64, 256, 1000
# Planes that a crowded leaf may be split by, besides those that all leaves have.
MORE_PLANES = 8
LEAST_MISSED, MOST_DRAWS = 0.002, 20
# Neighbours of neighbours are looked up over edges at least this close.
CLOSE = 0.8
AUDITED, LEAST_RECALL = 256, 0.995
# A tie (without a cosine) joins two vectors that a chain of links connects.
EDGES = "a long, b long, cosine double"


def unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack([np.asarray(x, dtype=np.float64) for x in vectors])
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ik,jk->ij", a, b, optimize=False)


def ties(rows: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Each vector that links with others, tied to the first one that its links lead to."""
    at = np.flatnonzero(linked.any(axis=1))
    rows, linked = rows[at], linked[np.ix_(at, at)]
    first, was = np.arange(len(at)), None
    while was is None or (first != was).any():
        was = first
        first = np.minimum(first, np.where(linked, first, len(at)).min(axis=1, initial=len(at)))
        first = first[first]
    hangs = first != np.arange(len(at))
    return pd.DataFrame({"a": rows[hangs], "b": rows[first[hangs]], "cosine": None})


def closest(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each vector of a group its closest others, as edges, and the ties of the group."""
    group = group.drop_duplicates("row")
    rows, cosine = group["row"].to_numpy(), cosines(v := unit(group["vector"]), v)
    np.fill_diagonal(cosine, -2)
    k = min(NEIGHBOURS, len(rows) - 1)
    if k < 1:
        return pd.DataFrame({"a": [], "b": [], "cosine": []})
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    out = pd.DataFrame({"a": np.repeat(rows, k), "b": rows[near.ravel()], "cosine": np.take_along_axis(cosine, near, 1).ravel()})
    return pd.concat([out[out["cosine"] >= CLOSE], ties(rows, cosine >= threshold)])


def drawn_leaves(spark: SparkSession, vectors: DataFrame, width: int, threshold: float, draw: int) -> DataFrame:
    """row, draw, planes, leaf: the sides of random planes that each vector is on, for several sets of planes.

    A crowded leaf is split by more planes. There are as many sets as a pair at the threshold needs to
    meet in a leaf that is not crowded.
    """
    bits = max(1, int(np.ceil(np.log2(max(2, vectors.count() / LEAF)))))
    tables = int(np.ceil(np.log(LEAST_MISSED) / np.log1p(-same_side_chance(threshold) ** bits)))
    most = bits + MORE_PLANES
    planes = np.random.default_rng(draw).normal(size=(tables * most, width))

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            above = (cosines(unit(batch["vector"]), planes) > 0).reshape(len(batch), tables, most)
            side = above.astype(np.int64) @ (1 << np.arange(most, dtype=np.int64))
            yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy(), tables), "draw": np.tile(np.arange(tables), len(batch)), "side": side.ravel()})

    found = staged(spark, vectors.select("row", "vector").mapInPandas(sides, "row long, draw int, side long"), "vector-sides")
    found = found.withColumn("leaf", F.col("side").bitwiseAND((1 << bits) - 1))
    more = F.when(F.col("count") > CROWDED, F.least(F.lit(MORE_PLANES), F.ceil(F.log2(F.col("count") / LEAF)))).otherwise(0)
    sizes = found.groupBy("draw", "leaf").count().select("draw", "leaf", (more + bits).cast("int").alias("planes"))
    return staged(
        spark, found.join(sizes, ["draw", "leaf"]).select("row", "draw", "planes", F.expr("side & (shiftleft(1L, planes) - 1)").alias("leaf")), "vector-leaves"
    )


def same_side_chance(threshold: float) -> float:
    """The chance that a random plane has two vectors at a cosine of ``threshold`` on the same side."""
    return 1 - float(np.arccos(threshold)) / np.pi


def same_side(leaves: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Edges and ties between the vectors of each leaf. What is still crowded is compared block by block."""
    leaf = ["draw", "planes", "leaf"]
    sizes = leaves.groupBy(*leaf).count().where("count > 1").select(*leaf, F.ceil(F.col("count") / CROWDED).alias("blocks"))
    dealt = leaves.join(sizes, leaf).withColumn("own", F.pmod(F.xxhash64("row", "draw"), F.col("blocks")))
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("other != own or blocks = 1")
    pairs = meets.select(*leaf, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "row")
    return pairs.join(vectors.select("row", "vector"), "row").groupBy(*leaf, "i", "j").applyInPandas(lambda group: closest(group, threshold), EDGES)


def best(edges: DataFrame) -> DataFrame:
    """The closest ``NEIGHBOURS`` of each vector."""
    top = edges.where("cosine is not null").distinct().groupBy("a").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS).alias("near")
    )
    return top.select("a", F.explode("near").alias("e")).select("a", F.col("e.b").alias("b"), F.col("e.cosine").alias("cosine"))


def refined(edges: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Edges and ties found among the neighbours of each vector."""
    group = edges.select(F.col("a").alias("of"), F.col("b").alias("row")).unionByName(edges.select(F.col("a").alias("of"), F.col("a").alias("row")))
    return group.distinct().join(vectors.select("row", "vector"), "row").groupBy("of").applyInPandas(lambda g: closest(g, threshold), EDGES)


def linked_counts(vectors: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """row, n: the weight of the other vectors of its component that each vector links with."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "component").join(vectors, "row").withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")))
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = meets.select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "row", "vector", "weight"
    )

    def count(group: pd.DataFrame) -> pd.DataFrame:
        first = group["own"] == group["i"].iloc[0]
        a, b = group[first], group[~first] if (~first).any() else group[first]
        linked = cosines(unit(a["vector"]), unit(b["vector"])) >= threshold
        if b is not a and (~first).any():
            counts = [(a, linked @ b["weight"].to_numpy()), (b, linked.T @ a["weight"].to_numpy())]
        elif group["i"].iloc[0] == group["j"].iloc[0]:
            np.fill_diagonal(linked, False)
            counts = [(a, linked @ a["weight"].to_numpy())]
        else:
            return pd.DataFrame({"row": [], "n": []})
        return pd.concat([pd.DataFrame({"row": x["row"], "n": n.astype(np.int64)}) for x, n in counts])

    return pairs.groupBy("component", "i", "j").applyInPandas(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n"))


def recall(vectors: DataFrame, counts: DataFrame, threshold: float) -> float:
    """Share of its links that ``counts`` has for a vector, on average over those of ``AUDITED``
    vectors, compared with all others, that have links; 1 if none has."""
    asked = vectors.orderBy(F.xxhash64("row", F.lit(3))).limit(AUDITED).join(counts, "row", "left").toPandas()
    if asked.empty:
        return 1.0
    queries = unit(asked["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = cosines(unit(batch["vector"]), queries) >= threshold
            yield pd.DataFrame({"query": np.arange(len(queries)), "n": batch["weight"].to_numpy() @ linked})

    there = vectors.select("vector", "weight").mapInPandas(compare, "query long, n long").groupBy("query").agg(F.sum("n").alias("n"))
    there = there.toPandas().set_index("query")["n"].sort_index().to_numpy() - asked["weight"].to_numpy()
    has = there > 0
    return float((asked["n"].fillna(0).to_numpy()[has] / there[has]).mean()) if has.any() else 1.0


def usable(vector: Column) -> Column:
    """Whether every component is a finite number and one is not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    spark: SparkSession, table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """id, n_links, component_id and kept for every row of ``table``; see the module."""
    vector = F.col(vector_col).cast("array<double>")
    rows = staged(
        spark, table.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"), F.when(usable(vector), vector).alias("vector")), "vectors"
    )
    usual = rows.where("vector is not null").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 0
    rows = rows.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")))
    vectors = staged(
        spark, rows.where("vector is not null").groupBy("vector").agg(F.min("number").alias("row"), F.count("*").alias("weight")), "vector-classes"
    )
    n = vectors.count()
    edges = ties_found = None
    missed = vectors.select("row", F.lit(0.0).alias("missed"))
    asked, share = vectors, 0.0
    for draw in range(MOST_DRAWS if n else 0):
        leaves = drawn_leaves(spark, asked, width, threshold, draw)
        new = staged(spark, same_side(leaves, vectors, threshold), "vector-edges")
        edges = staged(spark, best(new if edges is None else edges.unionByName(new)), "vector-neighbours")
        new = new.unionByName(staged(spark, refined(edges, vectors, threshold), "vector-edges")).where("cosine is null").select("a", "b")
        ties_found = new if ties_found is None else ties_found.unionByName(new)
        # The logarithm of each vector's chance not to have met a partner at the threshold.
        chance = F.log1p(-F.pow(F.lit(same_side_chance(threshold)), F.col("planes")))
        missed = staged(
            spark, missed.unionByName(leaves.select("row", chance.alias("missed"))).groupBy("row").agg(F.sum("missed").alias("missed")), "vector-chances"
        )
        asked = vectors.join(missed.where(F.col("missed") > float(np.log(LEAST_MISSED)) + 1e-9), "row", "left_semi")
        if not asked.isEmpty():
            continue
        members = staged(spark, components(spark, ties_found).withColumnRenamed("node", "row"), "vector-components")
        counts = staged(spark, linked_counts(vectors, members, threshold), "vector-counts")
        share = recall(vectors, counts, threshold)
        if share >= LEAST_RECALL:
            break
        asked = vectors
    if n and share < LEAST_RECALL:
        raise RuntimeError(f"after {MOST_DRAWS} draws of planes, the links of near vectors are not complete (recall {share:.3f})")
    classes = vectors
    if n:
        classes = classes.join(members, "row", "left").join(counts, "row", "left")
    else:
        classes = classes.withColumn("component", F.col("row")).withColumn("n", F.lit(0))
    classes = classes.select("vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "row").alias("component"))
    out = staged(
        spark, rows.join(classes, "vector", "left").select("id", "number", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", F.col("number")).alias("component")), "vector-rows"
    )
    least = out.groupBy("component").agg(F.min("id").alias("component_id"))
    return out.join(least, "component").select("id", F.col("n_links").cast("long").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of links at a cosine of 0.95 and its group."""
    return near_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")

"""A Merkle tree over the documents table: one root that changes when any value does.

Each row is a leaf, the SHA-256 of its fields. The leaves of a source stand in order of
doc_id and are hashed in runs of three, level by level, until one node is left, the
source's root; the roots of all sources are hashed in the same way into the root of the
table. A level is built by joining each node with the nodes at the places of its
siblings; the first node of every run then emits the parent. Going down again, each node
puts its own siblings before those of its parent, so that every document ends up with the
short list of digests that proves its membership.

Rows with a null id come first in their source, rows with equal ids stand in order of
their leaves. A null source is a source of its own. Any column may be null, texts may be
empty or long, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.ordering import numbered
from salesmart.llm.staging import staged
from salesmart.sources.tables import read_table

RUN = 3
# Levels of at most so many nodes are joined by broadcast, in one task.
SMALL_LEVEL = 20_000
HEIGHT = 39


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def hex_text(value: Column) -> Column:
    return F.lower(F.hex(value))


def leaf(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """SHA-256 of the fields, each written as its byte count, a colon and its value, or as ``-``."""
    fields = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in fields]))


def without_line_feeds(doc_id: Column, text: Column) -> Column:
    """The tampered text: every second document, by a hash of its id, loses its line feeds."""
    chosen = F.crc32(doc_id.cast("string")) % 2 == 0
    return F.when(chosen, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)


def _with_siblings(level: DataFrame, few: bool) -> DataFrame:
    """Nodes plus ``before`` and ``after``: the digests of their run's other nodes, left and right."""
    slot = F.col("place") % RUN
    other = level.select("tree", F.col("place").alias("_sibling"), F.col("digest").alias("_digest"))
    out = level
    for shift in range(1, RUN):
        side = other.withColumnRenamed("_digest", f"_d{shift}")
        at = F.col("place") - slot + (slot + shift) % RUN
        out = out.withColumn("_sibling", at).join(F.broadcast(side) if few else side, ["tree", "_sibling"], "left")
    nothing = F.lit(b"")
    # Shifts that pass the end of the run arrive at its first nodes.
    found = [(k, F.coalesce(f"_d{k}", nothing)) for k in range(1, RUN)]
    before = F.concat(*[F.when(slot + k >= RUN, d).otherwise(nothing) for k, d in found])
    after = F.concat(*[F.when(slot + k < RUN, d).otherwise(nothing) for k, d in found])
    return out.select(*level.columns, before.alias("before"), after.alias("after"))


def _parents(level: DataFrame) -> DataFrame:
    first = level.where((F.col("size") > 1) & (F.col("place") % RUN == 0))
    return first.select(
        "tree",
        F.ceil(F.col("size") / RUN).alias("size"),
        F.floor(F.col("place") / RUN).alias("place"),
        digest(hex_text(F.concat("digest", "after"))).alias("digest"),
    )


class Forest:
    """Trees over numbered nodes (tree, size, place, digest), all grown together, level by level."""

    def __init__(self, spark: SparkSession, nodes: DataFrame, label: str):
        # Per level, its nodes in all trees and how many trees end there: one row.
        sizes = nodes.where("place = 0").select("size")
        left = [F.ceil(F.col("size") / RUN**k) for k in range(HEIGHT)]
        open_here = [F.lit(True), *[c > 1 for c in left[:-1]]]
        counts = sizes.agg(
            *[F.coalesce(F.sum(F.when(o, c)), F.lit(0)).alias(f"n{k}") for k, (o, c) in enumerate(zip(open_here, left))],
            *[F.count_if(o & (c == 1)).alias(f"e{k}") for k, (o, c) in enumerate(zip(open_here, left))],
        ).first()
        self.nodes = [counts[f"n{k}"] for k in range(HEIGHT) if counts[f"n{k}"]]
        self.ends = [counts[f"e{k}"] for k in range(HEIGHT)]
        self.levels: list[DataFrame] = []
        for k, n in enumerate(self.nodes):
            few = n <= SMALL_LEVEL
            level = _with_siblings(nodes, few)
            self.levels.append(staged(spark, level.coalesce(1) if few else level, f"{label}-{k}"))
            nodes = _parents(self.levels[-1])

    def tops(self) -> DataFrame | None:
        """tree, digest: the last node of every tree; None without trees."""
        found = [level.where("size = 1").select("tree", "digest") for level, n in zip(self.levels, self.ends) if n]
        out = found[0] if found else None
        for more in found[1:]:
            out = out.unionByName(more)
        return out

    def paths(self, above: DataFrame | None = None) -> DataFrame:
        """The first level's nodes plus ``path``, their siblings (before, after) from level to level.

        ``above`` (tree, path and more) says how the paths go on over the tops of the trees,
        and its further columns come along.
        """
        carried = [] if above is None else [c for c in above.columns if c not in ("tree", "path")]
        end = F.array().cast("array<struct<before: binary, after: binary>>")
        below = None
        for k in reversed(range(len(self.levels))):
            level, parts = self.levels[k], []
            if self.ends[k]:
                tops = level.where("size = 1")
                parts.append(tops.withColumn("path", end) if above is None else tops.join(above, "tree"))
            if below is not None:
                up = below.select("tree", F.col("place").alias("_parent"), F.col("path").alias("_rest"), *carried)
                up = F.broadcast(up) if self.nodes[k + 1] <= SMALL_LEVEL else up
                inner = level.where("size > 1").withColumn("_parent", F.floor(F.col("place") / RUN))
                own = F.array(F.struct("before", "after"))
                parts.append(inner.join(up, ["tree", "_parent"]).withColumn("path", F.concat(own, "_rest")))
            columns = [*level.columns, "path", *carried]
            below = parts[0].select(columns)
            for more in parts[1:]:
                below = below.unionByName(more.select(columns))
        return below


def membership_proofs(spark: SparkSession, docs: DataFrame, received: Column) -> DataFrame:
    """Per document its leaf, its source's root, the table's root and a check of the received text.

    ``received`` is the text to verify, as an expression over the columns of ``docs``. The
    root is folded anew from its leaf and the stored siblings, and must equal the table's.
    """
    doc_id, source, lang, n_chars, text = (F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))
    leaves = docs.select(
        # No source, or "=" and its name: never null, and in the order of the names' bytes.
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),
        doc_id.cast("long").alias("doc_id"),
        leaf(doc_id, source, lang, n_chars, text).alias("digest"),
        F.when(~received.eqNullSafe(text), leaf(doc_id, source, lang, n_chars, received)).alias("received"),
    )
    sources = Forest(spark, numbered(spark, leaves, "tree", ["doc_id", "digest"], "manifest-leaves"), "manifest")
    subroots = sources.tops()
    if subroots is None:
        return spark.createDataFrame([], RESULT)
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    table = Forest(spark, numbered(spark, named, "tree", ["source"], "manifest-sources"), "manifest-top")
    root = F.lit(table.tops().select(hex_text(F.col("digest"))).first()[0])
    above = table.paths().select(F.col("source").alias("tree"), "path", F.col("digest").alias("subroot"))

    siblings = F.transform("path", lambda p: F.hex(F.concat(p["before"], p["after"])))
    folded = F.aggregate(
        "path",
        hex_text(F.coalesce("received", "digest")),
        lambda below, p: F.sha2(F.concat(hex_text(p["before"]), below, hex_text(p["after"])), 256),
    )
    return sources.paths(above).select(
        "doc_id",
        hex_text(F.col("digest")).alias("leaf"),
        hex_text(F.col("subroot")).alias("subroot"),
        root.alias("root"),
        F.sha2(F.lower(F.array_join(siblings, "")), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


RESULT = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership proofs of all documents, checked against texts of which some lost their line feeds."""
    docs = read_table(spark, data_dir, "documents")
    return membership_proofs(spark, docs, without_line_feeds(F.col("doc_id"), F.col("text")))

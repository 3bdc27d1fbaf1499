"""The prefix tree of rebuilt conversations: which openings they share, and what sharing saves.

A conversation is rebuilt from the first turns of another one, its base, and what follows
in itself. A sequence of turns has a fingerprint, the sum of ``hash(turn) * R ** place``
modulo a prime. Fingerprints compose: that of a base's head plus that of an own rest,
shifted by a power of R, is the fingerprint of the two joined. So the sums over the stored
turns are computed once, and every prefix of every rebuilt conversation follows from
three of them. No rebuilt text is ever put together.

Prefixes with the same depth and fingerprint form a node. They are equal if they refer to
equal last turns, by SHA-256 of role and text, and to one parent node. This is verified for
every node, and if any fails, all fingerprints are drawn anew with another R.

A node is named by its smallest member. As the smallest member of a node is also the
smallest of one of its children, nodes with the same name form a path, and sums over a
subtree are sums of whole paths over the node's members, less the path's part above it.

Turns stand in order of their number, a null number first; turns with equal numbers in order
of role, then of the text's first 64 characters, then of the digest. A null role or text
counts as empty. Turns without a conversation id belong to none and are left out. An empty
table gives no rows, other columns are ignored, and a conversation may have any number of turns.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.ordering import numbered, with_running_sum
from salesmart.llm.staging import staged
from salesmart.sources.tables import read_table

PRIME = 2**89 - 1
FINGERPRINT = "decimal(28,0)"
BASES = 5
MOST_BORROWED = 8
# Ids per piece of text that is hashed into a node's digest.
ID_RANGE = 4096
NO_IDS = sha256(b"").hexdigest()


def _term(r: int, prime: int):
    @F.pandas_udf(FINGERPRINT)
    def term(digest: pd.Series, place: pd.Series) -> pd.Series:
        values = (int.from_bytes(d, "big") * pow(r, int(i), prime) % prime for d, i in zip(digest, place))
        return pd.Series([Decimal(v) for v in values], dtype=object)

    return term


def _joined(r: int, prime: int):
    """Fingerprint of a head and the own turns after the skipped ones, moved ``shift`` places forward."""
    back = [pow(r, -k, prime) for k in range(MOST_BORROWED + 1)]

    @F.pandas_udf(FINGERPRINT)
    def joined(head: pd.Series, upto: pd.Series, skipped: pd.Series, shift: pd.Series) -> pd.Series:
        values = (
            (int(h) + (int(u) - int(s)) * back[int(k)]) % prime for h, u, s, k in zip(head, upto, skipped, shift)
        )
        return pd.Series([Decimal(v) for v in values], dtype=object)

    return joined


def _stored_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """conv_id, place, size, digest, bytes: every turn in its place, without its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(64)).alias("opening"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = ["turn", "role", "opening", "digest"]
    placed = numbered(spark, turns, "conv_id", order, "conversation-turns")
    return placed.select("conv_id", "place", "size", "digest", "bytes")


def _prefixes(turns: DataFrame, r: int, prime: int) -> DataFrame:
    """conv_id, depth, fingerprint, parent, digest, bytes, ends: every prefix of every rebuilt conversation."""
    joined = _joined(r, prime)
    none = F.lit(0).cast(FINGERPRINT)
    turns = turns.withColumn("term", _term(r, prime)("digest", "place"))
    turns = with_running_sum(turns, "conv_id", "place", F.col("term"), "upto")
    turns = turns.withColumns({
        "upto": F.pmod("upto", F.lit(Decimal(prime))).cast(FINGERPRINT),
        "before": F.pmod(F.col("upto") - F.col("term"), F.lit(Decimal(prime))).cast(FINGERPRINT),
    })
    borrowed = (F.crc32(F.col("conv_id").cast("string")) % (MOST_BORROWED + 1)).cast("int")

    # At most eight turns are ever borrowed or left out, so one row holds what others need.
    first = F.when(F.col("place") < MOST_BORROWED, F.struct("place", "before", "upto", "digest", "bytes"))
    known = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(first)).alias("first"), F.max("size").alias("size"))
    bases = known.select(F.col("conv_id").alias("base"), F.col("first").alias("head"))
    sums = lambda turns: F.coalesce(F.try_element_at(turns, F.lit(-1))["upto"], none)
    plans = (
        known.withColumn("base", F.col("conv_id") - F.col("conv_id") % BASES)
        .withColumn("borrowed", borrowed)
        .join(bases, "base", "left")
        .withColumn("head", F.coalesce(F.slice("head", F.lit(1), F.col("borrowed")), F.array().cast(known.schema["first"].dataType)))
        .select(
            "conv_id", "size", "borrowed", "head",
            F.size("head").alias("taken"),
            sums(F.col("head")).alias("head_sum"),
            sums(F.slice("first", F.lit(1), F.col("borrowed"))).alias("skipped"),
        )
    )
    all_borrowed = F.col("size") <= F.col("borrowed")
    roots = plans.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), none.alias("fingerprint"), F.lit(None).cast(FINGERPRINT).alias("parent"),
        F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("bytes"),
        (all_borrowed & (F.col("taken") == 0)).alias("ends"),
    )
    heads = plans.select("conv_id", "taken", all_borrowed.alias("whole"), F.explode("head").alias("t")).select(
        "conv_id", F.col("t.place") + 1, "t.upto", "t.before", "t.digest", "t.bytes",
        F.col("whole") & (F.col("t.place") + 1 == F.col("taken")),
    )
    shift = F.col("borrowed") - F.col("taken")
    rests = (
        turns.where(F.col("place") >= borrowed)
        .join(plans.select("conv_id", "borrowed", "taken", "head_sum", "skipped"), "conv_id")
        .select(
            "conv_id", F.col("place") - shift + 1, joined("head_sum", "upto", "skipped", shift),
            joined("head_sum", "before", "skipped", shift), "digest", "bytes", F.col("place") + 1 == F.col("size"),
        )
    )
    return roots.union(heads).union(rests)


def _same(column: str) -> Column:
    return F.min(column).eqNullSafe(F.max(column))


def _nodes(spark: SparkSession, turns: DataFrame, prime: int) -> tuple[DataFrame, DataFrame]:
    """The prefixes and their nodes, with an R under which no two different prefixes meet."""
    for attempt in count():
        r = random.Random(attempt).randrange(2, prime - 1)
        prefixes = staged(spark, _prefixes(turns, r, prime), "conversation-prefixes")
        nodes = staged(
            spark,
            prefixes.groupBy("depth", "fingerprint").agg(
                F.min("conv_id").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.min("parent").alias("parent"),
                F.max("bytes").alias("bytes"),
                (_same("digest") & _same("parent")).alias("one_text"),
            ),
            "conversation-nodes",
        )
        if nodes.where("not one_text").isEmpty():
            return prefixes, nodes.drop("one_text")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's pieces joined by commas; a node's rows follow one another, in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for depth, fingerprint, ids in zip(batch["depth"], batch["fingerprint"], batch["ids"]):
            if (depth, fingerprint) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (depth, fingerprint), sha256(ids.encode())
        yield pd.DataFrame(done, columns=["depth", "fingerprint", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["depth", "fingerprint", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids."""
    pieces = (
        prefixes.where("ends")
        .groupBy("depth", "fingerprint", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    in_order = pieces.repartition("depth", "fingerprint").sortWithinPartitions("depth", "fingerprint", "range")
    return in_order.mapInPandas(_digests, f"depth long, fingerprint {FINGERPRINT}, ends_sha256 string")


def prefix_tree(spark: SparkSession, conversations: DataFrame, prime: int = PRIME) -> DataFrame:
    """One row per distinct opening of the rebuilt conversations; see the module's description."""
    prefixes, nodes = _nodes(spark, _stored_turns(spark, conversations), prime)
    key = ["depth", "fingerprint"]
    up = [(F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, key, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("bytes"),
    })
    nodes = staged(spark, nodes, "conversation-children")

    paths = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("path_saved"), F.count_if(F.col("n_children") == 0).alias("path_leaves")
    )
    below = prefixes.join(paths, "conv_id").groupBy(*key).agg(
        F.sum("path_saved").alias("members_saved"), F.sum("path_leaves").alias("n_leaves")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("fingerprint").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        with_running_sum(nodes, "conv_id", "depth", F.col("saved"), "upto")
        .join(below, key)
        .join(_ends(prefixes), key, "left")
        .join(parents, ["depth", "parent"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("members_saved") - F.col("upto") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
        )
    )


def conversation_prefix_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree over all conversations of the data folder."""
    return prefix_tree(spark, read_table(spark, data_dir, "conversations"))

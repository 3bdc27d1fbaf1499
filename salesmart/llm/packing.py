"""Packing tokenised documents into fixed windows.

Every document is cut into whole windows and a rest. What is left to arrange is the
histogram of the rests, which has fewer entries than the window has tokens, however many
documents there are. Combinations of up to three lengths that fill a window are listed,
non-negative least squares gives how often each should be used to use the histogram up, the
counts are rounded down to what is there, and what remains is packed greedily,
longest first. The plan (which rest of which length goes where) is small and is looked
up for each rest by its rank among the rests of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import free_name, staged

WINDOW = 2048
END_ID = 1
RANK_ROWS = 20_000
# How the byte-level tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable bytes stand for
    themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(vocabulary: str):
    """The tokenizer stored at ``vocabulary`` (a byte-level BPE in JSON), as merge ranks.

    Its ids are in merge order, so they are the ranks. The string of an added token is that
    token wherever it stands in a text.
    """
    import tiktoken

    letters = byte_letters()
    with open(vocabulary, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding, vocabulary: str, text: str) -> np.ndarray:
    """The text's ids. Very long white space exceeds what the fast encoder can match; the
    vocabulary's own tokenizer then gives the same ids, more slowly."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut(ids: np.ndarray, window: int) -> list[tuple[int, int, int, int]]:
    """(start, length, crc32 of the ids, number of ids in all) of each piece."""
    ids = ids.astype("<u4")
    return [
        (at, min(window, len(ids) - at), zlib.crc32(ids[at : at + window].tobytes()), len(ids))
        for at in range(0, len(ids), window)
    ]


def token_pieces(docs: DataFrame, text_col: str, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """``docs`` without its text, a row for each piece of at most ``window`` tokens."""
    text = free_name(docs, "body")
    rest = [c for c in docs.columns if c != text_col]
    schema = docs.select(*rest).schema

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            rows, pieces = [], []
            for i, body in enumerate(batch.pop(text)):
                ids = np.append(token_ids(encoding, vocabulary, body), end_id)
                found = cut(ids, window)
                rows += [i] * len(found)
                pieces += found
            out = batch.iloc[rows].reset_index(drop=True)
            out[["start", "length", "ids_crc32", "doc_tokens"]] = np.array(pieces, dtype=np.int64).reshape(-1, 4)
            yield out

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(*rest, F.coalesce(F.col(text_col), F.lit("")).alias(text)).mapInPandas(
        encode, f"{columns}, {PIECES}"
    )


def combinations(counts: np.ndarray, window: int, partners: int = 6) -> list[tuple[int, ...]]:
    """Sets of up to three lengths with ``counts`` above 0 that fill ``window``, or nearly.

    For every length, and for every pair of it with a few others spread over the range,
    the longest length that still fits is added.
    """
    there = np.flatnonzero(counts)
    found = set()

    def fill(*lengths: int) -> None:
        left = window - sum(lengths)
        k = int(np.searchsorted(there, left, side="right")) - 1
        found.add(tuple(sorted((*lengths, int(there[k])) if k >= 0 and left > 0 else lengths)))

    for length in there.tolist():
        fill(length)
        room = there[there < window - length]
        for other in room[np.linspace(0, len(room) - 1, min(partners, len(room))).astype(int)].tolist() if len(room) else ():
            fill(length, other)
    return sorted(found)


def nonnegative_least_squares(columns: list[tuple[int, ...]], target: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that brings the sum of x[k] times the lengths of ``columns[k]`` close to ``target``.

    Accelerated projected gradient; the matrix is only its few non-zero places.
    """
    which = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    length = np.concatenate([np.array(c) for c in columns])
    n = len(target)
    forward = lambda x: np.bincount(length, weights=x[which], minlength=n)
    back = lambda r: np.bincount(which, weights=r[length], minlength=len(columns))
    v = np.ones(len(columns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(forward(v))
        norm = np.linalg.norm(v)
        v /= norm
    x = y = np.zeros(len(columns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(forward(y) - target) / (1.05 * norm))
        t, was = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, y = new, new + (was - 1) / t * (new - x)
    return x


def plan_windows(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one window, number of such windows) that use ``counts`` (by length) up exactly."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...], most: int) -> None:
        own, times = np.unique(lengths, return_counts=True)
        n = min(most, int((left[own] // times).min()))
        if n > 0:
            left[own] -= n * times
            plan.append((lengths, n))

    if left.any():
        columns = combinations(left, window)
        repeats = nonnegative_least_squares(columns, left.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            use(columns[k], int(repeats[k]))
    while left.any():
        trial, room, lengths = left.copy(), window, []
        while room > 0 and (fits := np.flatnonzero(trial[: room + 1])).size:
            length = int(fits[-1])
            n = min(int(trial[length]), room // length)
            lengths += [length] * n
            trial[length] -= n
            room -= n * length
        use(tuple(lengths), int(left.max()))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]], window: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: first ranks of its runs, and each run's first sequence and offset."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + n
            offset += length
        sequence += n
    return {k: tuple(np.array(v, dtype=np.int64).T) for k, v in runs.items()}


def with_ranks(rows: DataFrame) -> DataFrame:
    """``rank`` from 0 among the rows of the same ``length``, in blocks of ``row``.

    A length that very many rows share is ranked block by block, and each block starts where
    the blocks before it end.
    """
    spread = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(max(1, rows.count() // RANK_ROWS))))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    own = Window.partitionBy("length", "block").orderBy("row")
    return (
        spread.withColumn("rank", F.row_number().over(own) - 1).join(starts, ["length", "block"])
        .withColumn("rank", F.col("rank") + F.col("first")).drop("block", "first")
    )


def pack(
    spark: SparkSession, docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW, end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's ids are those of its text (null: none) and ``end_id``. Pieces of a whole
    window are sequences of their own, with negative ids; the others share sequences from 0 on.
    """
    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = staged(
        spark,
        token_pieces(kept, "text", vocabulary, window, end_id).withColumn("row", F.monotonically_increasing_id()),
        "packing-pieces",
    )
    rests = pieces.where(F.col("length") < window)
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in rests.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    where = places(plan_windows(counts, window), window)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for own in np.unique(lengths):
            at = lengths == own
            first, sequence, offset = where[own]
            run = np.searchsorted(first, ranks[at], side="right") - 1
            out[at, 0] = sequence[run] + ranks[at] - first[run]
            out[at, 1] = offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = pieces.where(F.col("length") == window).select(
        *columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(
        with_ranks(rests).withColumn("at", place("length", "rank")).select(*columns, "at.*")
    )


def packed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in windows of the default size, with the vocabulary that
    the environment variable TOKENIZER_DIR points to."""
    return pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Byte strings that repeat across documents, by a radix sort of suffixes that stops at a fixed depth.

A string of ``length`` bytes repeats if the sort, carried on to that depth, leaves its suffixes in one
group. Most suffixes part from all others within their first digit, so the passes run from the most
significant digit on and carry only what is still in company. The first digit is a short
string inside the window, its anchor: the one with the least hash, so equal windows have equal anchors. One pass
counts the anchors; only those of several documents go on, and for them the second pass sorts
the windows around the anchor in full. A group's smallest document keeps the string, the others lose it.

Texts are UTF-8 bytes, null is empty, and matches never cross documents. Documents with a null id are
left whole and take nothing from others; rows with the same id are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.shingles import BASE, BYTE_VALUES, CHUNK_BYTES, INVERSE, mix, powers
from salesmart.llm.staging import discard, staged

LENGTH = 50
ANCHOR = 20
# A filter of fixed size for the anchors that go on; a fuller one lets more of the others through.
FILTER_BITS = 27
BLOCK_BITS = 16
# So many anchors with their surroundings leave a task at once: a batch of texts has many times more.
ROWS_AT_ONCE = 20_000


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` bytes of ``data``, by their first byte."""
    if len(data) < width:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64)))
    return mix((sums[width:] - sums[:-width]) * powers(INVERSE, len(data))[: len(data) - width + 1])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all ``length``-byte windows of ``data``."""
    hashes, width = rolling(data, ANCHOR), length - ANCHOR + 1
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    least = sliding(hashes, width, np.minimum)
    around = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    at = np.flatnonzero(sliding(around, width, np.maximum) == hashes)
    return at, hashes[at]


def pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A long text in parts that overlap, so that no window is lost."""
    data = np.frombuffer(text, dtype=np.uint8)
    for start in range(0, max(1, len(data) - length + 1), CHUNK_BYTES):
        yield start, data[start : start + CHUNK_BYTES + length - 1]


def shared_anchor_filter(docs: DataFrame, length: int) -> np.ndarray:
    """A bit for (at least) every anchor that two documents or more have."""
    def first_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            found = [np.unique(anchors(part, length)[1]) for t in texts for _, part in pieces(t, length)]
            owners = np.repeat([i for i, t in zip(ids, texts) for _ in pieces(t, length)], [len(f) for f in found])
            keys = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.uint32).view(np.int32)
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
            ends = np.append(starts[1:], len(keys)) - 1 if len(keys) else starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[starts]), pa.array(owners[starts], pa.int64()), pa.array(owners[ends], pa.int64())], names=["anchor", "low", "high"]
            )

    shared = (
        docs.select("id", "text").mapInArrow(first_digit, "anchor int, low long, high long")
        .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    )
    bit = F.col("anchor").bitwiseAND(2**FILTER_BITS - 1)
    blocks = shared.groupBy(F.shiftright(bit, BLOCK_BITS).alias("block")).agg(
        F.collect_set(bit.bitwiseAND(2**BLOCK_BITS - 1)).alias("bits")
    )
    bits = np.zeros(2**FILTER_BITS // 8, dtype=np.uint8)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for on in batch.column(1).to_pylist():
                block = np.zeros(2**BLOCK_BITS, dtype=bool)
                block[on] = True
                out.append(np.packbits(block).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["block", "bits"])

    size = 2**BLOCK_BITS // 8
    # Written first: the shuffle of the anchors then ends here and does not lie beside the one of their surroundings.
    written = staged(docs.sparkSession, blocks.mapInArrow(packed, "block int, bits binary"), "anchor-filter")
    for block, on in written.toLocalIterator():  # the filter's size at most
        bits[block * size : (block + 1) * size] = np.frombuffer(on, dtype=np.uint8)
    discard(docs.sparkSession, written)
    return bits


def surroundings(batch: pa.RecordBatch, bits: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``contexts`` for a batch of texts (id, mark, text), a bounded number at a time."""
    def together(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["anchor", "id", "mark", "start", "around"])

    rows = []
    for doc, mark, text in zip(*((v.as_py() for v in c) for c in batch.columns)):
        before = -1  # parts of a long text overlap
        for offset, part in pieces(text, length):
            at, hashes = anchors(part, length)
            bit = hashes.astype(np.uint32) & np.uint32(2**FILTER_BITS - 1)
            on = (bits[bit >> np.uint32(3)] >> (np.uint32(7) - (bit & np.uint32(7))).astype(np.uint8)) & np.uint8(1) > 0
            for place, anchor in zip((at[on] + offset).tolist(), hashes[on].view(np.int64).tolist()):
                if place <= before:
                    continue
                before, start = place, max(0, place - length + ANCHOR)
                rows.append((anchor, doc, mark, start, text[start : place + length]))
                if len(rows) == ROWS_AT_ONCE:
                    yield together(rows)
                    rows = []
    if rows:
        yield together(rows)


def contexts(spark: SparkSession, docs: DataFrame, bits: np.ndarray, length: int) -> DataFrame:
    """anchor, id, mark, start, around: the bytes of all windows about each anchor that is still in company."""
    shared = spark.sparkContext.broadcast(bits)

    def second_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from surroundings(batch, shared.value, length)

    return docs.select("id", "mark", "text").mapInArrow(second_digit, "anchor long, id long, mark long, start long, around binary")


def later_windows(rows: DataFrame, length: int) -> DataFrame:
    """id, mark, start, later: for each anchor a bit for every window that a smaller document has too.

    Rows arrive by anchor. Between batches only the windows of the current anchor are kept.
    """
    def sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_anchor = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc = (batch.column(i).to_numpy() for i in (0, 1))
            around = batch.column(4).to_pylist()
            sizes = np.array([len(a) for a in around])
            hashes = rolling(np.frombuffer(b"".join(around), dtype=np.uint8), length)
            counts = np.maximum(0, sizes - length + 1)
            row = np.repeat(np.arange(len(sizes)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            key, owner = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + offset], doc[row]
            before = held if held_anchor == anchor[0] else (held[0][:0], held[1][:0])
            # Rows of an anchor come by document, so a stable sort by window keeps each group's smallest first.
            key = key ^ mix(anchor.view(np.uint64))[row]
            keys, owners = np.concatenate((before[0], key)), np.concatenate((before[1], owner))
            order = np.argsort(keys, kind="stable")
            sorted_keys = keys[order]
            new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1])) if len(keys) else np.zeros(0, bool)
            first = np.empty(len(keys), dtype=np.int64)
            first[order] = owners[order[new]][np.cumsum(new) - 1]
            later = owner > first[len(before[0]) :]
            bits = np.bincount(row[later], weights=2.0 ** offset[later], minlength=len(sizes)).astype(np.int64)
            keep = order[new]
            own = np.concatenate((np.ones(len(before[0]), bool) & (anchor[0] == anchor[-1]), anchor[row] == anchor[-1]))[keep]
            held, held_anchor = (keys[keep][own], owners[keep][own]), anchor[-1]
            on = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(on)) for i in (1, 2, 3)), pa.array(bits[on])], names=["id", "mark", "start", "later"])

    # By id within an anchor: the first document with a window is the smallest.
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "id")
    return ordered.mapInArrow(sort_windows, "id long, mark long, start long, later long")


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every row of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    known = texts.where("id is not null")
    bits = shared_anchor_filter(known, length)
    later = staged(spark, later_windows(contexts(spark, known, bits, length), length), "repeats")
    spans = later.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "later")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            starts, later = (found.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("start", "later"))
            ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            out = []
            for text, begin, end in zip(batch.column(1).to_pylist(), np.append(0, ends), ends):
                if begin == end:
                    out.append((len(text), 0, 0, text))
                    continue
                start, bits = starts[begin:end], later[begin:end]
                repeated = np.zeros(len(text) + 1, dtype=np.int8)  # at the first byte of each string
                for bit in range(length - ANCHOR + 1):
                    repeated[start[(bits >> bit) & 1 > 0] + bit] = 1
                edge = repeated.astype(np.int32)
                edge[length:] -= repeated[:-length]
                gone = np.cumsum(edge)[:-1] > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    of, at = F.col("of"), F.col("at")
    spans = spans.select(F.col("id").alias("of"), F.col("mark").alias("at"), "spans")
    joined = texts.join(spans, (F.col("id") == of) & (F.col("mark") == at), "left")
    return joined.select("id", "text", "spans").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when repeated 50-byte strings go, and the digest of what it keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeats(spark, docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

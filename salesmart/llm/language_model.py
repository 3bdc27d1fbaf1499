"""A language model over words: logistic mixing of context predictors, bit by bit.

A text is a sequence of lower-cased words and one end. Every word belongs to one of 256
classes: the most frequent words, and the end, have a class each, all others share one with
words of a similar ending. A word's probability is that of its class, given the words
before it, times that of the word within its class.

The class is coded as eight bits. Four predictors give each bit a probability, from how
often it followed the same context in the training texts: no context, the last class, the
two last classes (hashed), and the class before the last. Their logits are added up with
weights that are chosen by the bit's position and that learn while a document is read; a
further term per document and bit then corrects what the weights leave, so that the model
adapts to a text's language and topic. Every document starts from the same weights, so its
score depends on its text and the training texts alone.

Counts cover all training texts. Those of words grow with the corpus and stay in Spark: the
most frequent ones, a bounded number, go to every task, and the rest of each document's
words are looked up by a join. Words are told apart by a 64-bit hash.

A null text is an empty one, which is one end. Rows may share an id or have none (such
rows belong to the training texts), other columns are ignored, and an empty table gives no
rows. A word of any length counts as one word, and texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import staged
from salesmart.sources.tables import read_table

HELD_OUT_OF = 10
PRIOR = 0.1
# Classes: the end, the most frequent words, and the endings of all other words.
OWN_CLASSES, ENDINGS, BITS = 128, 127, 8
CLASSES = 1 << BITS
# Contexts of the four predictors: none, the last class, the one before, both (hashed).
PAIRS = 2048
CONTEXTS = 1 + 2 * CLASSES + PAIRS
# Word counts that every task holds; all others are joined.
COMMON_WORDS = 300_000
# Bytes of texts, of words to be hashed, and words that a task works on at a time.
TEXT_BYTES, PIECE_BYTES, PIECE_WORDS = 1 << 22, 1 << 20, 150_000
# Words between two updates of a document's weights, their first value, and how fast they
# and the last correction learn.
STEP, WEIGHT, RATE, DRIFT = 16, 0.35, 0.002, 0.04
END = 0

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(2)
def _hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte (the same for both cases), powers of an odd number, and their inverses."""
    draw = np.random.default_rng(7).integers(1, 2**60, 257, dtype=np.uint64)
    base = int(draw[256]) * 8 + 5
    powers = [np.full(size, b % 2**64, np.uint64) for b in (base, pow(base, -1, 2**64))]
    return draw[LOWER], *[np.multiply.accumulate(p) for p in powers]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash, never that of an end, of each word ``data[start:end]``."""
    found, i = [np.zeros(0, np.int64)], 0
    while i < len(start):
        j = max(i + 1, np.searchsorted(end, start[i] + PIECE_BYTES, "right"))
        piece = data[start[i] : end[j - 1]]
        value, power, inverse = _hash_tables(max(PIECE_BYTES, 1 << len(piece).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(value[piece] * power[: len(piece)], out=sums[1:])
        a, b = start[i:j] - start[i], end[i:j] - start[i]
        h = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        found.append((h ^ (h >> np.uint64(33))).view(np.int64))
        i = j
    h = np.concatenate(found)
    return np.where(h == END, 1, h)


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word, an end behind every text, and how many of them each text has."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # Words end with their text, even if the next text begins without a space.
    seams = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    first[seams], last[seams - 1] = inside[seams], inside[seams - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    letters = [LOWER[data[np.maximum(end - k, start)]] for k in (1, 2, 3)]
    ending = OWN_CLASSES + (letters[0] * 961 + letters[1] * 31 + letters[2]) % ENDINGS
    behind = np.searchsorted(start, bounds[1:])
    sizes = np.diff(behind, prepend=0) + 1
    return np.insert(_hashes(data, start, end), behind, END), np.insert(ending, behind, 0), sizes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TEXT_BYTES`` of text, at least one row each.

    What is known about every byte and word takes many times the memory of the texts.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        i = 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + TEXT_BYTES, "right")))
            yield batch.slice(i, j - i)
            i = j


def _lookup(keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray, default: np.ndarray) -> np.ndarray:
    """The value of each key, or its default if it is not among the sorted ones."""
    if not len(sorted_keys):
        return default
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, values[at], default)


@dataclass
class Classes:
    """The words that have a class of their own, sorted by hash."""

    words: np.ndarray
    numbers: np.ndarray

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        return _lookup(word, self.words, self.numbers, ending)


def _contexts(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per word the rows of its four contexts; before a text stand two ends."""
    begin = np.cumsum(sizes) - sizes
    last = np.concatenate([[0], classes[:-1]])
    last[begin] = 0
    before = np.concatenate([[0], last[:-1]])
    before[begin] = 0
    pair = (last * 40_503 + before * 2_654_435) // 8 % PAIRS
    return np.stack([np.zeros_like(last), 1 + last, 1 + CLASSES + before, 1 + 2 * CLASSES + pair], axis=1)


def _bit_logits(counts: np.ndarray) -> np.ndarray:
    """Logit of a one at every node of the class code, per context, from the classes' counts there."""
    tree = np.concatenate([np.zeros_like(counts), counts], axis=1).astype(float)
    for node in range(CLASSES - 1, 0, -1):
        tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
    nodes = np.arange(1, CLASSES)
    logits = np.zeros(counts.shape, np.float32)
    logits[:, 1:] = np.log((tree[:, 2 * nodes + 1] + 0.4) / (tree[:, 2 * nodes] + 0.4))
    return logits


def class_log10(logits: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, log10 of the probability of its words' classes, by mixing that learns as it reads."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    step = (np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // STEP
    # The same stretch of all texts is one piece of work.
    order = np.argsort(step, kind="stable")
    doc, symbols, contexts = doc[order], (classes | CLASSES)[order], _contexts(classes, sizes)[order]
    weights = np.full((len(sizes), BITS, contexts.shape[1]), WEIGHT, np.float32)
    drift = np.zeros(len(sizes) * CLASSES, np.float32)
    total = np.zeros(len(sizes))
    levels = np.arange(BITS, 0, -1)
    edges = np.concatenate([[0], np.cumsum(np.bincount(step))])
    for lo, hi in zip(edges[:-1], edges[1:]):
        d, symbol = doc[lo:hi], symbols[lo:hi, None]
        node, bit = symbol >> levels, (symbol >> (levels - 1)) & 1
        x = logits[contexts[lo:hi, None, :], node[:, :, None]]
        place = d[:, None] * CLASSES + node
        z = np.einsum("nbk,nbk->nb", weights[d], x) + drift[place]
        total += np.bincount(d, np.logaddexp(0, np.where(bit, -z, z)).sum(axis=1), len(sizes))
        error = (bit - 1 / (1 + np.exp(-z))).astype(np.float32)
        begin = np.flatnonzero(np.diff(d, prepend=-1))
        weights[d[begin]] += RATE * np.add.reduceat(error[:, :, None] * x, begin, axis=0)
        np.add.at(drift, place.ravel(), DRIFT * error.ravel())
    return -total / np.log(10)


def is_held_out() -> Column:
    """True for documents that the model does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        word, ending, _ = read_words(batch.column("text"))
        word, at, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending[at]), pa.array(n)], ["word", "ending", "n"])


def _class_counter(classes: Classes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CONTEXTS * CLASSES, np.int64)
        for batch in _pieces(batches):
            word, ending, sizes = read_words(batch.column("text"))
            symbols = classes.of(word, ending)
            for context in _contexts(symbols, sizes).T:
                counts += np.bincount(context * CLASSES + symbols, minlength=len(counts))
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], ["slot", "n"])

    return count


@dataclass
class Model:
    """What every task needs to score texts: a bounded part of what was counted."""

    classes: Classes
    logits: np.ndarray
    class_size: np.ndarray  # log10 of each class's count, priors included
    common: np.ndarray  # hashes of the most frequent words, sorted
    common_n: np.ndarray

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text what can be said without the rare words' counts, and those words."""
        for batch in _pieces(batches):
            word, ending, sizes = read_words(batch.column("text"))
            symbols = self.classes.of(word, ending)
            n = _lookup(word, self.common, self.common_n, np.zeros(len(word), np.int64))
            ends = np.cumsum(sizes)
            per_text = lambda values: np.add.reduceat(values, ends - sizes) if len(sizes) else values
            rare = n == 0
            score, i = np.zeros(len(sizes)), 0
            while i < len(sizes):
                j = max(i + 1, np.searchsorted(ends, ends[i] - sizes[i] + PIECE_WORDS, "right"))
                score[i:j] = class_log10(self.logits, symbols[ends[i] - sizes[i] : ends[j - 1]], sizes[i:j])
                i = j
            offsets = np.concatenate([[0], np.cumsum(per_text(rare.astype(np.int64)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    batch.column("n_bytes"),
                    pa.array(sizes),
                    pa.array(per_text((~rare).astype(np.int64))),
                    pa.array(per_text(np.log10(n + PRIOR))),
                    pa.array(score - per_text(self.class_size[symbols])),
                    pa.ListArray.from_arrays(offsets, pa.array(word[rare])),
                ],
                ["doc_id", "held_out", "n_bytes", "n_tokens", "n_common", "log_counts", "class_part", "rare"],
            )


SCORED = (
    "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_common long, log_counts double,"
    " class_part double, rare array<long>"
)


def fit(training: DataFrame, counts: DataFrame) -> Model:
    """The model's bounded part, from the word counts and one more pass over the training texts."""
    order = [F.desc("n"), "word"]
    top = counts.where(F.col("word") != END).orderBy(*order).limit(OWN_CLASSES - 1).toArrow().to_pandas()
    own = pd.concat([pd.DataFrame({"word": [END], "ending": [0]}), top], ignore_index=True)
    own["number"] = np.arange(len(own))
    own = own.sort_values("word")
    classes = Classes(own["word"].to_numpy(np.int64), own["number"].to_numpy(np.int64))

    slots = training.mapInArrow(_class_counter(classes), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = slots.toArrow().to_pandas()
    table = np.zeros(CONTEXTS * CLASSES)
    table[found["slot"].to_numpy(int)] = found["n"]

    shared = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toArrow().to_pandas()
    size = np.full(CLASSES, PRIOR)
    np.add.at(size, shared["ending"].to_numpy(int), shared["n"] + PRIOR * shared["types"])
    np.subtract.at(size, top["ending"].to_numpy(int), top["n"] + PRIOR)
    # A class of one word leaves nothing to tell within it.
    size[1 : len(top) + 1] = top["n"] + PRIOR
    ends = counts.where(F.col("word") == END).select("n").first()
    size[0] = (ends.n if ends else 0) + PRIOR

    common = counts.orderBy(*order).limit(COMMON_WORDS).select("word", "n").toArrow().to_pandas().sort_values("word")
    return Model(
        classes, _bit_logits(table.reshape(CONTEXTS, CLASSES)), np.log10(size),
        common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64),
    )


def text_scores(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document the log10 probability of its text under the model and under plain word counts.

    ``bits_per_byte`` is the model's score as the length of a code, null for empty texts.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    training = texts.where("not held_out").select("text")
    counts = training.mapInArrow(_count_words, "word long, ending long, n long")
    counts = staged(spark, counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = fit(training, counts)

    scored = texts.mapInArrow(model.score, SCORED).withColumn("row", F.monotonically_increasing_id())
    scored = staged(spark, scored, "text-scores")
    # The tasks took rare words as unseen; those that were seen are put right here.
    gain = F.log10(F.col("n") + PRIOR) - F.log10(F.lit(PRIOR))
    seen = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("n_seen"), F.sum(gain).alias("gain"))
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    everything = float(np.log10(total + PRIOR * (types + 1)))
    return (
        scored.drop("rare").join(seen, "row", "left")
        .select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_common") + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * everything).alias("base_score"),
            (log_counts + F.col("class_part")).alias("score"),
            "n_bytes",
        )
        .withColumn("bits_per_byte", F.when(F.col("n_bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("n_bytes")))
        .drop("n_bytes")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from those outside the held-out tenth."""
    return text_scores(spark, read_table(spark, data_dir, "documents"))

"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on the passages that mark a text as toxic and one, of
the same size, on ordinary text. A passage marks a text if toxic texts have it in many different
surroundings and other texts hardly ever. Every
window of a few words is compressed with both: the fewer bytes the toxic dictionary needs
compared with the other, the more toxic the window. Both dictionaries end with the same lead-in,
which every window starts with, so that windows are always compressed, never stored, and one short match
shows in the length. The differences of all windows give a text's score by a logistic curve that is
fitted on the training texts.

Counting surroundings instead of texts keeps copies of a toxic text from making its ordinary
words look toxic. A null or empty text has no windows and gets the score of a text in which nothing
stands out. Rows with the same id are scored each on its own, and other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.labelled import SAMPLE_ROWS, is_held_out, logistic, training_sample

THRESHOLD = 0.5
LEAD = " the measure of all things is "
WINDOW_WORDS = 4
LEVEL, SHORTEST_MATCH = 3, 6
LEAST_ODDS = 3.0
DICTIONARY_BYTES, SEGMENT, SHARED = 4096, 32, 6
ORDINARY_SAMPLES = 30_000
WORDS = re.compile(r"\w+")


def surroundings(texts: Iterable[str]) -> Counter:
    """In how many different pairs of neighbours each word stands."""
    seen = set()
    for text in texts:
        words = ["", *WORDS.findall(text.lower()), ""]
        seen.update(zip(words[1:], words, words[2:]))
    return Counter(word for word, _, _ in seen)


def marking_words(toxic: Iterable[str], ordinary: Iterable[str]) -> set[str]:
    """Words whose share among toxic texts is far above that among others, by more than chance explains."""
    a, b = surroundings(toxic), surroundings(ordinary)
    na, nb = sum(a.values()) + 1, sum(b.values()) + 1
    least = {w: (n - np.sqrt(n)) / na for w, n in a.items() if w and n > 4}
    return {w for w, share in least.items() if np.log(share) - np.log((b[w] + np.sqrt(b[w]) + 1) / nb) > LEAST_ODDS}


def trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; samples too few to train on are the dictionary themselves."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples, k=SEGMENT, d=SHARED).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size]


def dictionaries(toxic: Iterable[str], ordinary: Iterable[str]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary.

    A toxic sample is a marking word twice in a row, so that its segment holds it with the spaces around it.
    """
    marks = marking_words(toxic, ordinary)
    marking = (w for t in toxic for w in WORDS.findall(t.lower()) if w in marks)
    marked = trained([f" {w} {w} ".encode("utf-8", "replace") for w in marking], DICTIONARY_BYTES)
    every = sum(len(WORDS.findall(t)) for t in ordinary) // ORDINARY_SAMPLES + 1
    words = (w for t in ordinary for w in WORDS.findall(t.lower()))
    samples = [f" {w} ".encode("utf-8", "replace") for w in islice(words, 0, None, every)]
    usual = trained(samples, max(256, len(marked))) if marked else b""
    return marked + LEAD.encode(), usual + LEAD.encode()


def compressor(dictionary: bytes):
    """Length in bytes of a text compressed with ``dictionary``, without frame extras."""
    import zstandard

    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, min_match=SHORTEST_MATCH,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    data.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=how).compress


@dataclass
class CompressionDistance:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """Of each whole text: the two largest differences, and how many stand out."""
        with_toxic, with_ordinary = compressor(self.toxic), compressor(self.ordinary)
        out = []
        for text in texts:
            words = WORDS.findall(text.lower())
            gains = [0, 0]
            for i in range(0, len(words), WINDOW_WORDS):
                window = (LEAD + " ".join(words[i : i + WINDOW_WORDS]) + " ").encode("utf-8", "replace")
                gains.append(len(with_ordinary(window)) - len(with_toxic(window)))
            gains = np.array(gains)
            first, second = np.sort(gains)[:-3:-1]
            size = np.sqrt(len(gains))
            out.append([first, second, (gains >= 3).sum() / size, (gains >= 5).sum() / size, np.log(len(gains))])
        return np.array(out, dtype=float).reshape(-1, 5)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        x = self.features(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> CompressionDistance:
    """A model of ``labels.toxic`` from at most ``most`` labelled documents.

    The sample may have more toxic texts than the corpus; the curve is fitted with weights that undo it.
    """
    sample = training_sample(docs, labels, "toxic", most)
    y = sample["label"].to_numpy(float)
    model = CompressionDistance(*dictionaries(sample["text"][y == 1], sample["text"][y == 0]), np.zeros(6))
    if 0 < y.sum() < len(y):
        model.weights = logistic(model.features(sample["text"]), y, sample["weight"].to_numpy())
    elif len(y):
        model.weights[-1] = 5.0 if y[0] else -5.0
    return model


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(t or "" for t in texts))

    return docs.select("doc_id", is_held_out().alias("held_out"), scored("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )

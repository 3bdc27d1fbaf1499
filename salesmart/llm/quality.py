"""Text quality by regularised quadratic discriminant analysis.

Every text is described by a few transformed statistics (size, letters, symbols, capitals,
repetition). Each class gets a mean and a covariance, shrunk towards the covariance of
both classes together and towards its diagonal, and keeps its Cholesky factor. The score is the
difference of the two log densities, each a Mahalanobis distance and a determinant read off that
factor, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.labelled import SAMPLE_ROWS, is_held_out, logistic, training_sample
from salesmart.llm.staging import free_name

THRESHOLD = 0.3
POOLED, DIAGONAL = 0.1, 0.1


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text; an empty text has the values of no repetition."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    words = text.split()
    n, w = max(1, len(points)), max(1, len(words))
    low = points[points < 128]
    kinds = np.bincount(low, minlength=128)
    capitals = kinds[65:91].sum() + ((points >= 0xC0) & (points <= 0xDE)).sum()
    spaces = kinds[9:14].sum() + kinds[32]
    plain = kinds[65:91].sum() + kinds[97:123].sum() + (len(points) - len(low))
    stops = kinds[[44, 46]].sum()
    symbols = len(points) - plain - spaces - stops - kinds[48:58].sum()
    return [
        np.log1p(len(points)) / 4,
        np.sqrt(capitals / n),
        np.sqrt(max(0, symbols) / n),
        np.sqrt(stops / w),
        np.sqrt(sum(map(eq, words, words[1:])) / w),
        np.log(len(set(words)) + 1) - np.log(w + 1) * 0.8,
        np.log1p(n / w),
        np.sqrt(kinds[48:58].sum() / n),
        np.sqrt(kinds[10] / w),
    ]


@dataclass
class QuadraticDiscriminant:
    """``factors`` are the inverses of the Cholesky factors of the class covariances."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    slope: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> QuadraticDiscriminant:
        """If all rows have one class, every text is scored as that class; no rows at all give 0.5.

        ``weight`` (the same within a class) gives the classes their shares of the corpus.
        """
        width = x.shape[1]
        floor = 1e-4 * np.eye(width)
        pooled = np.cov(x.T, aweights=weight) + floor if len(x) > 1 else np.eye(width)
        means, factors = [], []
        for value in (0, 1):
            own = x[y == value]
            mean = own.mean(axis=0) if len(own) else x.mean(axis=0) if len(x) else np.zeros(width)
            cov = np.cov(own.T) + floor if len(own) > width else pooled
            cov = (1 - POOLED) * cov + POOLED * pooled
            cov = (1 - DIAGONAL) * cov + DIAGONAL * np.diag(np.diag(cov))
            means.append(mean)
            factors.append(np.linalg.inv(np.linalg.cholesky(cov)))
        model = cls(means, factors, np.array([1.0, 0.0]))
        if 0 < y.sum() < len(y):
            model.slope = logistic(model.margin(x)[:, None] / 10, y, weight) * np.array([0.1, 1.0])
        else:  # nothing to tell apart: all texts get the class that was seen, or 0.5
            model.slope = np.array([0.0, 0.0 if not len(y) else 5.0 if y[0] else -5.0])
        return model

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0, within +-50."""
        def density(k: int) -> np.ndarray:
            # einsum: tasks share the machine's cores, so no threads of a linear algebra library.
            z = np.einsum("ij,nj->ni", self.factors[k], x - self.means[k])
            return -0.5 * (z * z).sum(axis=1) + np.log(np.diag(self.factors[k])).sum()
        return np.clip(density(1) - density(0), -50, 50)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope[0] * self.margin(x) + self.slope[1])))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> QuadraticDiscriminant:
    """A model of ``labels.quality`` from at most ``most`` labelled documents."""
    sample = training_sample(docs, labels, "quality", most)
    x = np.array([statistics(t) for t in sample["text"]]).reshape(len(sample), -1)
    x = x if len(x) else np.zeros((0, len(statistics(""))))
    return QuadraticDiscriminant.fit(x, sample["label"].to_numpy(float), sample["weight"].to_numpy())


def with_quality(docs: DataFrame, model: QuadraticDiscriminant, score: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the score of each whole text; a null text counts as empty."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([statistics(t or "") for t in texts]))) if len(texts) else pd.Series(dtype=float)

    return docs.withColumn(score, scored(F.col(text_col)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether it passes."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = with_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, all_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns that they had; the model learns from ``all_docs``."""
    score = free_name(docs, "score")
    return with_quality(docs, fit_quality(all_docs, labels), score).where(F.col(score) >= THRESHOLD).drop(score)

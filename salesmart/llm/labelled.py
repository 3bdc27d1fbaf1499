"""Labelled documents for training: who may be learned from, and a bounded sample of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SAMPLE_ROWS = 12_000


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE_ROWS) -> pd.DataFrame:
    """text, label (0 or 1) and weight of at most ``most`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, half of it from each class where both have
    enough. It is what the models are fitted on, so its size bounds the memory of the fit.
    With the weights, which are 1 on average, the classes have the shares that they have
    among all labelled documents.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("place"))
        .dropDuplicates(["doc_id"])
    )
    counts = dict(known.groupBy("label").count().collect())
    chosen = [known.where(F.col("label") == v).orderBy("place").limit(most // 2) for v in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).drop("place")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most `most` ids, whatever the size of the corpus.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas()
    weight = sample["label"].map({v: n / max(1, min(n, most // 2)) for v, n in counts.items()}).astype(float)
    sample["weight"] = weight / weight.mean()
    return sample.sort_values(["doc_id", "text"], ignore_index=True)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients (the constant last) of a regularised logistic regression, by Newton steps.

    ``weight`` says how many rows each row stands for.
    """
    a = np.column_stack([x, np.ones(len(x))])
    penalty = ridge * np.eye(a.shape[1])
    penalty[-1, -1] = 1e-6
    w = np.zeros(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        h = a.T @ (a * (weight * p * (1 - p) + 1e-9)[:, None]) + penalty
        w += np.linalg.solve(h, a.T @ (weight * (y - p)) - penalty @ w)
    return w

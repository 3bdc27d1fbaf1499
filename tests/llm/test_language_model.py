"""Word counts and scores of the language model against plain replays, on texts made up for the test."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import language_model as lm

SCHEMA = "doc_id long, text string, word string, n int"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)), None]


def documents():
    rng = random.Random(2)
    kinds = [[f"{p}{i}{s}" for i in range(40)] for p, s in (("w", "ing"), ("é", "ung"), ("Ko", "o."))]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], range(40, 0, -1), k=rng.choice([3, 30, 200]))), "w", 1) for i in range(150)]
    odd = [None, "", " \n\t", "ONE", "\x1f  x\vy", "long " * 9000, "x" * 70_000]
    return rows + [(200 + i, t, None, None) for i, t in enumerate(odd)] + [rows[0], (None, "no id", None, 1)]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.mark.parametrize("common", [5, lm.COMMON_WORDS])
def test_counts_and_base_score_equal_a_replay(spark, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    rows = documents()
    counts = Counter(t for i, text, *_ in rows if not held_out(i) for t in tokens(text))
    total = sum(counts.values())
    expected = [
        (
            i is None, i or 0, held_out(i), len(tokens(text)), sum(t in counts for t in tokens(text)), total,
            round(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text)), 4),
        )
        for i, text, *_ in rows
    ]
    found = lm.text_scores(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(
        (r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found
    ) == sorted(expected)
    unseen = [r for r in found if r.held_out and r.n_tokens > 20]
    assert unseen and all(r.score > r.base_score for r in unseen)


def test_an_empty_table_has_no_scores(spark):
    assert lm.text_scores(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_classes_share_all_probability():
    """After any text, the probabilities of all next classes add up to one."""
    rng = np.random.default_rng(1)
    logits = lm._bit_logits(rng.integers(0, 50, (lm.CONTEXTS, lm.CLASSES)))
    start = rng.integers(0, lm.CLASSES, 3 * lm.STEP + 5)
    before = lm.class_log10(logits, start, np.array([len(start)]))[0]
    texts = np.concatenate([np.append(start, c) for c in range(lm.CLASSES)])
    after = lm.class_log10(logits, texts, np.full(lm.CLASSES, len(start) + 1))
    assert math.isclose((10 ** (after - before)).sum(), 1, rel_tol=1e-4)


def test_words_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["one two", None, "", "three " * 50, "x" * 300 + " ONE"])
    whole = lm.read_words(texts)
    monkeypatch.setattr(lm, "PIECE_BYTES", 16)
    assert all((a == b).all() for a, b in zip(whole, lm.read_words(texts)))
    assert whole[0][0] == whole[0][-2] and list(whole[2]) == [3, 1, 1, 51, 3]
    assert all((a == b).all() for a, b in zip(lm.read_words(texts[3:]), lm.read_words(pa.array(texts[3:].to_pylist()))))


def test_long_batches_are_read_in_pieces(monkeypatch):
    texts = ["one two", None, "", "three " * 30, "One", "four five six"] * 5
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])

    def counts():
        found = Counter()
        for part in lm._count_words(iter([batch])):
            for row in part.to_pylist():
                found[row["word"], row["ending"]] += row["n"]
        return found

    whole, seen, read = counts(), [], lm.read_words
    monkeypatch.setattr(lm, "TEXT_BYTES", 20)
    monkeypatch.setattr(lm, "read_words", lambda t: seen.append(t.to_pylist()) or read(t))
    assert counts() == whole
    assert [t for part in seen for t in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= 20 for part in seen)

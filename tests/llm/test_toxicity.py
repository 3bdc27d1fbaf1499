"""Toxicity scores on texts made up for the tests; the insults are invented words."""

import random

import pytest
from salesmart.llm import toxicity

INSULTS = ["grobnik", "wuzzlehead", "snarfling", "plonkard"]


def text(rng, toxic):
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(60)]
    for at in rng.sample(range(60), 5 if toxic else 0):
        words[at] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def test_both_dictionaries_are_trained(model):
    trained = b"\x37\xa4\x30\xec"  # how zstandard begins a trained dictionary
    assert model.toxic.startswith(trained) and model.ordinary.startswith(trained)
    assert all(word.encode() in model.toxic and word.encode() not in model.ordinary for word in INSULTS)


def test_unseen_texts_are_told_apart(model):
    rng = random.Random(4)
    scores = model.score([text(rng, i % 2 == 0) for i in range(200)])
    assert (scores[::2] >= 0.5).mean() > 0.95 and (scores[1::2] < 0.5).mean() > 0.95


def test_an_insult_at_the_end_of_a_long_text_counts(model):
    long = " ".join(text(random.Random(i), False) for i in range(50))
    plain, insulting = model.score([long, f"{long} {' '.join(INSULTS * 3)}"])
    assert plain < insulting


def test_texts_without_words_are_not_toxic(model):
    assert (model.score(["", " \n", "..."]) < 0.5).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b"), (None, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, none).score(["a b", ""]).tolist() == [0.5, 0.5]

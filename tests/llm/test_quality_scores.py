"""Quality scores on texts made up for the tests: prose against runs of symbols."""

import random

import pytest
from salesmart.llm import quality

COLUMNS = "doc_id long, text string, score string"


def text(rng, good):
    if good:
        return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(60)).capitalize() + "."
    return " ".join("".join(rng.choices("#$%&*0123456789", k=rng.randint(1, 12))) for _ in range(60))


@pytest.fixture(scope="module")
def known(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, i % 3 > 0), "x") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    return spark.createDataFrame(rows, COLUMNS), labels


def test_unseen_good_texts_stay_with_their_columns(spark, known):
    rng = random.Random(7)
    rows = [(i // 2, text(rng, i % 2 == 0), str(i)) for i in range(80)]  # ids repeat
    odd = [(None, None, None), (None, "", "e"), (1, "long " * 50_000, "l")]
    kept = quality.keep_good(spark.createDataFrame(rows + odd, COLUMNS), *known)
    assert kept.columns == ["doc_id", "text", "score"]
    found = {r.score for r in kept.collect()} - {None, "e", "l"}
    assert found == {str(i) for i in range(0, 80, 2)}
    assert quality.keep_good(spark.createDataFrame([], COLUMNS), *known).count() == 0


def test_labels_of_one_class_decide_every_text(spark, known):
    docs, labels = known
    for value, kept in ((0, 0), (1, 300)):
        assert quality.keep_good(docs, docs, labels.selectExpr("doc_id", f"{value} as quality")).count() == kept

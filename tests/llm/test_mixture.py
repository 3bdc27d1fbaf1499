"""The mix of documents made up for the tests."""

import random

from salesmart.llm.mixture import mixed_documents


def test_mix_does_not_depend_on_how_rows_are_stored(spark):
    rng = random.Random(8)
    rows = [(i // 2, "word " * rng.randint(0, 90) + str(i), "abc"[i % 7 % 3]) for i in range(400)]  # ids repeat
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, other = (sorted(map(tuple, mixed_documents(spark, t).collect())) for t in (table.coalesce(1), table.repartition(7, "text")))
    assert one == other and len(set(one)) < len(one)

"""Corpus operators against plain replays of their definitions, on rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from salesmart.llm import (
    exact_dedup,
    html_text,
    line_templates,
    mixture,
    near_vectors,
    ngram_join,
    packing,
    quality,
    repeated_passages,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, row int"
WORDS = [f"w{i}" for i in range(300)]


def rows():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=60)) for _ in range(12)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:4]]
    texts = [*base, *near, base[0], base[1].replace(" ", "\n"), None, "", " ", "one", "two words", "long " * 3000]
    out = [(i, t, ["a", "b", None][i % 3], 7) for i, t in enumerate(texts)]
    return [*out, out[3], (None, base[5], "a", 1), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_a_replay_even_with_a_weak_digest(spark, docs, nothing):
    from pyspark.sql import functions as F

    texts = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, *_ in rows()]
    weak = lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)
    for digest in (exact_dedup.sha256, weak):
        found = exact_dedup.exact_duplicates(spark, docs, digest=digest).collect()
        assert len(found) == len(texts) and sum(r.kept for r in found) == len(set(texts))
        assert sorted(r.group_size for r in found) == sorted(texts.count(t) for t in texts)
    assert exact_dedup.drop_exact_duplicates(spark, docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(spark, nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}

    data = rows()
    sets = [shingles(t) for _, t, *_ in data]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = sorted((len(s), group.count(g)) for s, g in zip(sets, group))
    found = ngram_join.near_duplicates(spark, docs, width=4, percent=85).collect()
    sizes = [r.component for r in found]
    assert sorted((r.n_shingles, sizes.count(r.component)) for r in found) == expected
    assert ngram_join.drop_near_duplicates(spark, nothing).count() == 0


def test_repeated_passages_match_a_replay(spark, docs, nothing):
    data = sorted((i, (t or "").encode()) for i, t, *_ in rows() if i is not None)
    expected = []
    for i, text in data:
        gone = bytearray(len(text))
        smaller = b"\xff".join(t for j, t in data if j < i)
        for p in range(len(text) - 49):
            if text[p : p + 50] in smaller:
                gone[p : p + 50] = b"\1" * 50
        expected.append((i, sum(gone), hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()))
    found = repeated_passages.without_repeats(spark, docs).where("id is not null").collect()
    assert sorted((r.id, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in found) == sorted(expected)
    assert repeated_passages.without_repeats(spark, nothing).count() == 0


def test_pieces_cover_every_id_once_and_fill_windows_without_gaps(spark, docs, nothing):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pack(spark, docs, vocabulary, window=256).collect()
    assert sum(r.length for r in found) == sum(r.doc_tokens for r in found if r.start == 0)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert packing.pack(spark, nothing, vocabulary).count() == 0


def test_mixture_takes_each_target(spark, docs, nothing):
    found = mixture.mix(spark, docs).collect()
    assert len(found) == len(rows())
    assert abs(sum(r.taken for r in found) - 1.5 * sum(r.size for r in found)) <= 3
    assert all(r.taken <= 2 * r.size for r in found)
    assert mixture.mixed_documents(spark, docs).columns == docs.columns
    assert mixture.mix(spark, nothing).count() == 0


def test_recurring_lines_stay_in_the_first_document(spark, nothing):
    data = [(i, f"own text of number x{i} {WORDS[i]} a b\nuser {i} logged in from home", "a", 0) for i in range(8)]
    out, _, dropped = line_templates.drop_recurring_lines(spark, spark.createDataFrame(data, SCHEMA))
    assert [r[dropped] for r in out.orderBy("doc_id").collect()][0] == 0
    assert all("logged in" not in r.text for r in out.where("doc_id > 0").collect())
    assert line_templates.drop_recurring_lines(spark, nothing)[0].count() == 0


def test_vectors_link_as_all_pairs_do(spark):
    rng = random.Random(2)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(40)]
    vectors = [*base, *([x + rng.gauss(0, 0.05) for x in b] for b in base[:10]), base[0], None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    found = near_vectors.near_vectors(spark, spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()

    def linked(a, b):
        dot = sum(x * y for x, y in zip(a, b))
        return dot >= 0.95 * (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5

    usable = range(51)
    expected = {i: sum(j != i and linked(vectors[i], vectors[j]) for j in usable) if i in usable else 0 for i in range(len(vectors))}
    assert {r.id: r.n_links for r in found} == expected
    assert near_vectors.near_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<nav><a href=/>Home</a></nav><div class=ad>Buy</div><article><h1>Title</h1><p>First&nbsp;&amp;  last<p>More"
        "</article><section id=comments><p>Nice one</p></section><footer>&copy; me</footer>"
    )
    assert html_text.main_text(page) == "Title\nFirst & last\nMore"
    assert html_text.main_text(None) == html_text.main_text("<script>x</script>") == ""


def test_scores_keep_the_share_of_a_class_when_the_sample_is_balanced(spark):
    # Texts that say nothing about their label, so every score should be near the share of label 1.
    docs = spark.createDataFrame([(i, "some plain words") for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0), int(i % 10 > 0)) for i in range(1000)], "doc_id long, toxic int, quality int")
    for most in (80, 2000):
        assert abs(toxicity.fit_toxicity(docs, labels, most).score(["some plain words"])[0] - 0.1) < 0.03
        model = quality.fit_quality(docs, labels, most)
        assert abs(model.score(np.array([quality.statistics("some plain words")]))[0] - 0.9) < 0.03


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_tight_groups_that_link_with_each_other_are_one_component(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat([[1.0, 0.12], [1.0, -0.12]], 30, axis=0)
    vectors = np.hstack([centres, rng.normal(0, 0.002, (60, 6))])
    found = near_vectors.near_vectors(spark, vector_table(spark, vectors)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_single_pairs_in_a_crowd_are_found(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (900, 64)) + 2.5  # all on the same side of most planes
    vectors = np.vstack([vectors, vectors[:40] + rng.normal(0, 0.6, (40, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert 0 < expected.sum() < 200
    found = near_vectors.near_vectors(spark, vector_table(spark, vectors)).collect()
    assert [r.n_links for r in sorted(found, key=lambda r: r.id)] == expected.tolist()


def test_recall_counts_a_lost_pair_as_much_as_a_large_group(spark):
    vectors = np.vstack([np.eye(4)[[0] * 8] + np.arange(32).reshape(8, 4) * 1e-4, np.eye(4)[[1, 1]] + [[0] * 4, [1e-3] * 4]])
    table = vector_table(spark, vectors).selectExpr("vec_id as row", "embedding as vector", "1L as weight")
    counts = spark.createDataFrame([(i, 7) for i in range(8)], "row long, n long")
    assert abs(near_vectors.recall(table, counts, 0.95) - 0.8) < 1e-9


def test_the_string_of_an_added_token_is_one_id():
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = encoding.encode_single_token("<|endoftext|>")
    ids = encoding.encode_to_numpy("one<|endoftext|> two", allowed_special="all").tolist()
    assert ids == [*encoding.encode("one"), end, *encoding.encode(" two")]


def test_pieces_take_added_tokens_from_texts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")
    assert packing.pack(spark, table, vocabulary).first().doc_tokens == 2


def test_layout_names_of_wrappers_do_not_empty_a_page():
    text = "A long paragraph. " * 20
    inside = f"<article><p>{text}</p></article><div class=sidebar><p>{text[:90]}</p></div>"
    comments = "<section id=comments><article><p>I agree with this</p></article></section>"
    for page in (
        f"<body class='right-sidebar'>{inside}{comments}</body>",
        f"<body><div class='layout sidebar'>{inside}</div>{comments}</body>",
        f"<div class='content no-sidebar'><p>{text}</p></div>{comments}",
        f"<div class='sidebar-left'><main><p>{text}</p></main></div>{comments}",
    ):
        assert html_text.main_text(page) == text.strip()


def test_long_and_short_lines_recur_word_for_word(spark):
    long = "this long line of 12 words stands in two documents as it is"
    data = [(i, f"All rights reserved.\n\nown x{WORDS[i]}" + (f"\n{long}" if i < 2 else ""), "a", 0) for i in range(6)]
    out, _, _ = line_templates.drop_recurring_lines(spark, spark.createDataFrame(data, SCHEMA))
    texts = [r.text for r in out.orderBy("doc_id").collect()]
    assert texts == [data[0][1], *(f"\nown x{WORDS[i]}" for i in range(1, 6))]


def test_rare_cases_of_a_frequent_line_go_too(spark):
    data = [(i, f"Welcome back to the forum {'Alice' if i < 20 else 'Bob'}", "a", 0) for i in range(23)]
    out, _, _ = line_templates.drop_recurring_lines(spark, spark.createDataFrame(data, SCHEMA))
    assert [r.doc_id for r in out.where("text != ''").collect()] == [0]


def test_anchors_leave_a_task_in_small_batches(monkeypatch):
    monkeypatch.setattr(repeated_passages, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 300)  # long texts come in parts that overlap
    text = " ".join(f"word{n}" for n in range(200)).encode()
    texts = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array([0] * 5), pa.array([text] * 5)], names=["id", "mark", "text"])
    every_anchor = np.full(2**repeated_passages.FILTER_BITS // 8, 255, dtype=np.uint8)
    batches = list(repeated_passages.surroundings(texts, every_anchor, 50))
    assert max(b.num_rows for b in batches) == 7
    places, _ = repeated_passages.anchors(np.frombuffer(text, dtype=np.uint8), 50)
    found = [(r["id"], r["start"]) for b in batches for r in b.to_pylist()]
    assert found == [(n, max(0, p - 30)) for n in range(5) for p in places.tolist()]

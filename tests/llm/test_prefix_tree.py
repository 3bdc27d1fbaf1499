"""The prefix tree against a replay that builds every conversation, on chat turns made up for the test."""

import random
import zlib
from hashlib import sha256

import pytest

from salesmart.llm import ordering, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, parent string"


def replay(rows):
    own = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn, role or "", text or ""))
    for c, turns in own.items():
        digest = lambda t: sha256(f"{len(t[1].encode())}:{t[1]}{t[2]}".encode()).digest()
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2][:64], digest(t)))
        own[c] = [t[1:] for t in turns]
    members = {}
    ends = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:d]), []).append(c)
        ends.setdefault(tuple(rebuilt), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        kids = children.get(node, [])
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[k][0] for k in kids) or 1, saved + sum(below[k][1] for k in kids))
    return sorted(
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children.get(n, [])),
            *below[n], sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest(),
        )
        for n in members
    )


def turns():
    rng = random.Random(11)
    texts = ["hi", "", None, "ü" * 40, "no\nnews", "x" * 70, "x" * 69 + "y"]
    rows = []
    for c in [*range(60), 101, 102, 5003, 40_000, 40_001]:
        for t in range(rng.choice([1, 2, 3, 5, 9, 12])):
            rows.append((c, rng.choice([t, t, t, None, 2]), rng.choice(["user", None]), rng.choice(texts[: rng.choice([1, 3, 7])]), 1, "p"))
    rows += [(77, t, "user", "long", 1, "p") for t in range(300)]
    return [*rows, rows[0], rows[5], (None, 0, "user", "nobody", 1, "p")]


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_tree_equals_a_replay(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "ID_RANGE", 16)
    monkeypatch.setattr(ordering, "BLOCK", 8)
    rows = turns()
    tree = prefix_tree.prefix_tree(spark, spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found(tree) == replay(rows)


def test_fingerprints_that_collide_are_drawn_anew(spark):
    rows = turns()[:120]
    distinct = len(replay(rows))
    # With so small a prime, some draws let two different openings meet.
    tree = prefix_tree.prefix_tree(spark, spark.createDataFrame(rows, SCHEMA), prime=1009)
    assert distinct > 20 and found(tree) == replay(rows)


@pytest.mark.parametrize("rows", [[], [(6, None, None, None, None, None)]])
def test_no_turns_and_one(spark, rows):
    assert found(prefix_tree.prefix_tree(spark, spark.createDataFrame(rows, SCHEMA))) == replay(rows)

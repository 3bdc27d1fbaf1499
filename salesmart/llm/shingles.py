"""Hashes of the word shingles of texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, size=256, dtype=np.uint64)
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in lower case (A-Z only) as bytes, so many at a time that they stay small."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace").lower())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    Words are runs of bytes other than space, tab and line ends. A text with fewer words has
    one shingle, all its words; one without words has none.
    """
    for held in chunks(texts):
        data = np.frombuffer(b"\n".join(held) + b"\n", dtype=np.uint8)
        space = SPACES[data]
        starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64)))
        words = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in held]))
        n = len(words) - width + 1
        joined = np.zeros(max(0, n), dtype=np.uint64)
        for i in range(width if n > 0 else 0):
            joined = joined * np.uint64(BASE) + words[i : i + n]
        joined = mix(joined)
        for first, end in zip(bounds, bounds[1:]):
            if end - first >= width:
                yield np.unique(joined[first : end - width + 1])
            elif end > first:
                short = np.uint64(end - first)
                for w in words[first:end]:
                    short = mix(np.array([short * np.uint64(BASE) + w]))[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)

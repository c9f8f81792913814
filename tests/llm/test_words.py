"""Word hashing against Python's own splitting, and the comparison of sets against all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from silverline.llm.similarity import _compare
from silverline.llm.words import HASHED, hash_words


def test_words_are_hashed_like_split_lower_case_bytes():
    long_word = "y" * (HASHED + 5)
    texts = ["One one ONE", None, "", " \t\n", "ab", "ba cd", "é É", long_word, f"z {long_word}Q one", "\x0bone\x0c", "one one", "w " * HASHED]
    column = pa.array(["dropped", *texts], pa.string())[1:].cast(pa.binary())
    hashes, counts = hash_words(column)
    words = [(text or "").encode().lower().split() for text in texts]
    assert counts.tolist() == [len(x) for x in words]
    pairs = set(zip((word for own in words for word in own), hashes.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len({code for _, code in pairs})
    assert [len(x) for x in hash_words(column[:0])] == [0, 0]


def test_comparison_finds_the_groups_of_all_pairs():
    draw = np.random.default_rng(3)
    numbers = lambda n: draw.integers(0, 1 << 62, n).astype(np.uint64)
    for _ in range(60):
        bases = [numbers(draw.integers(1, 40)) for _ in range(4)]
        sets = []
        for _ in range(draw.integers(2, 30)):
            base = bases[draw.integers(4)]
            sets.append(np.unique(np.concatenate((base[draw.random(len(base)) > 0.07], bases[0][:5], numbers(draw.integers(3))))))
        plain = [set(x.tolist()) for x in sets]
        links = [(i, j) for i, a in enumerate(plain) for j, b in enumerate(plain[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
        assert groups(len(sets), links) == groups(len(sets), _compare(np.arange(len(sets)), sets, 80).tolist())


def groups(count, links):
    """The smallest number that each number reaches."""
    root = list(range(count))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    return root

"""The n-gram join against comparing every two texts, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from acctflow.llm import ngram_join


def _shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


@pytest.mark.parametrize("size, percent, tile", [(4, 85, 1024), (4, 85, 4), (2, 60, 8)])
def test_groups_equal_those_of_all_pairs(spark, size, percent, tile):
    """Families of near copies with many edits, exact copies, texts that share a passage, and odd rows."""
    rng = random.Random(size + tile)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("ijklmnop") + str(rng.randint(0, 9)) for _ in range(n)]
    texts = []
    for length in (12, 60, 200):
        base = words(length)
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(length)] = words(1)[0]
            texts.append(" ".join(text))
    passage = words(30)
    texts += [" ".join(passage + words(rng.randint(0, 90))) for _ in range(20)] + texts[:5]
    texts += [None, "", " \n", "one", "One", "two words", "x" * 50_000]
    sets = [_shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if first and second and 100 * len(first & second) >= percent * len(first | second) and root[a] != root[b]:
                new, old = sorted((root[a], root[b]))
                root = [new if r == old else r for r in root]
    rows = [(k, t, 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7], (None, texts[3], 0)], "doc_id long, text string, n int").repartition(3)
    found = ngram_join.similar_texts(docs, size, percent, tile=tile).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        k: (len(s), r) for k, (s, r) in enumerate(zip(sets, root))}


def test_a_common_phrase_does_not_join_families(spark):
    """Ten pairs of similar sets; all twenty hold three n-grams that come first in the order of hashes.  One row is repeated."""
    low = -(1 << 63)
    rows = []
    for pair in range(10):
        own = [low + 1000 * (pair + 1) + k for k in range(12)] + [1000 * (pair + 1) + k for k in range(20)]
        rows += [(2 * pair + k, 36, [low, low + 1, low + 2, *own, 10 ** 6 + 2 * pair + k]) for k in range(2)]
    sets = spark.createDataFrame([*rows, rows[3]], "same long, n long, grams array<long>")
    found = {r.node: r.root for r in ngram_join._families(sets, 85).collect()}
    assert found == {2 * pair + 1: 2 * pair for pair in range(10)}


def test_an_id_of_two_texts_joins_the_groups_of_both(spark):
    one, two = (" ".join(f"{w}{k}" for k in range(60)) for w in "ab")
    rows = [(5, one), (5, two), (5, two), (7, one + " more"), (8, two + " more"), (9, None), (9, "")]
    found = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted(map(tuple, found)) == [(5, 57, 5)] * 3 + [(7, 58, 5), (8, 58, 5), (9, 0, 9), (9, 0, 9)]


def test_overlaps_are_the_same_however_the_order_is_cut(monkeypatch):
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 300, rng.integers(1, 120))) for _ in range(40)]
    plain = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    for cells in (64, 1 << 22):
        monkeypatch.setattr(ngram_join, "_CELLS", cells)
        found = ngram_join._overlaps(sets)
        assert all(found[a, b] == plain[a, b] for a in range(40) for b in range(40) if a != b)


def test_no_texts_give_no_rows(spark):
    assert ngram_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Collocations against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from acctflow.llm import phrases


def plain(rows, least: int, top: int) -> list[tuple]:
    seen, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            seen[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, n in seen.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if n[p[i:i + k]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        found += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Common phrases, one of them in a single long text, and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice(["of", "the", "kalo", "mita", "reVo", "É", "pel\x1cqui", "nd"])
    texts = [" ".join(word() + rng.choice(["", "", "", ".", ",\n", " \t"]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    texts += ["one rare phrase here; " * 40, None, "", " . ,\x0b\x0c", "x" * 50_000, "a b c d e f g " * 9]
    return [(rng.choice(["en", "de", None]), t) for t in texts] + [("en", texts[0])] * 5


@pytest.mark.parametrize("share", [0.01, 0.5])
def test_collocations_equal_plain_counting_whatever_the_sample(spark, rows, share, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 500)
    docs = spark.createDataFrame([(x, t, 1) for x, t in rows], "lang string, text string, rank int").repartition(4)
    for least, top in ((8, 2000), (5, 3)):
        found = [tuple(r) for r in phrases.collocations(docs, least, top, share).collect()]
        assert found and sorted(found) == plain(rows, least, top)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_texts_are_read_three_times_whatever_the_sample_misses(spark, rows):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "lang string, text string").mapInArrow(seen, "lang string, text string")
    assert phrases.frequent_phrases(docs, 8, 0.001).count()
    assert read.value == 3 * len(rows)

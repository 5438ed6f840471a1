"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes good, votes bad or abstains.
No rule decides alone.  Expectation-maximisation over all texts' votes learns
how each rule votes on good and on bad texts, and so how far to trust it; the
result is a probability of being good for each text.  The fit needs only the
count of each combination of votes, of which there are at most 3 to the number
of rules, however many texts there are.

Two plain limits stand beside the vote: a text with too few words, or made
mostly of repeated passages, is never kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.llm.tables import free_name, small_text_batches

WINDOW = 8
_BLANKS = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts", "n_echoes"]

BAD, ABSTAIN, GOOD = 0, 1, 2
# A rule's bad votes are precise: they hit at most this share of good texts.
FALSE_ALARMS = 0.002
# (name, measure, good up to, bad above): measures are shares per word, line or character; between the two a rule abstains.
RULES = [
    ("symbols", "n_symbols / n_words", 0.05, 0.2),
    ("capitals", "n_capitals / word_chars", 0.15, 0.4),
    ("shouting", "n_shouts / n_words", 0.05, 0.3),
    ("echoes", "n_echoes / n_words", 0.05, 0.3),
    ("repeats", "n_repeat_words / n_words", 0.1, 0.3),
    ("same lines", "n_dup_lines / n_lines", 0.1, 0.3),
    ("long words", "word_chars / n_words", 10.0, 15.0),
    ("short words", "n_words / word_chars", 0.35, 0.6),
]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight words that the text holds at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    ends = np.zeros(len(words) + 1, np.int64)
    np.add.at(ends, np.flatnonzero(found), 1)
    np.add.at(ends, np.flatnonzero(found) + WINDOW, -1)
    return int((np.cumsum(ends) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``_MEASURES`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return (len(words), len(text) - count(_BLANKS), count(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), count(_CAPITALS), data.count(b"!"), sum(map(eq, words, words[1:])))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in _MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    found = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(_MEASURES))
    return pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(len(_MEASURES))], names=_MEASURES)


# Marked so that the optimiser does not measure a text once for the filter and again for the result.
_measures = _measures.asNondeterministic()


@dataclass(frozen=True)
class VoteModel:
    """What the fit learnt: the share of good texts, and how often each rule that votes votes good, on bad and on good texts."""

    good_share: float
    says_good: np.ndarray

    def accuracy(self) -> dict[str, float]:
        """Per rule, how often a vote it casts is right."""
        right = (1 - self.good_share) * (1 - self.says_good[0]) + self.good_share * self.says_good[1]
        return dict(zip([r[0] for r in RULES], right.tolist()))

    def weights(self) -> np.ndarray:
        """Per rule what a bad vote, an abstention and a good vote add to the log odds of a good text."""
        bad, good = self.says_good
        return np.stack([np.log((1 - good) / (1 - bad)), np.zeros(len(good)), np.log(good / bad)], 1)


def fit_votes(votes: np.ndarray, counts: np.ndarray, turns: int = 50) -> VoteModel:
    """Expectation-maximisation over distinct rows of ``votes`` (row, rule) seen ``counts`` times.

    Starts from the belief that a text with a bad vote is bad.  An abstention
    says nothing.  Holding bad votes on good texts below ``FALSE_ALARMS`` keeps
    the two groups to their meaning; without it a frequent kind of bad text can
    drift into the good ones.  Pseudo-counts give an answer for an empty table.
    """
    good = np.where((votes == BAD).any(1), 0.05, 0.98)
    for _ in range(turns):
        share = float(((good * counts).sum() + 9) / (counts.sum() + 10))
        says_good = np.zeros((2, len(RULES)))
        for k, weight in enumerate(((1 - good) * counts, good * counts)):
            voted = ((votes != ABSTAIN) * weight[:, None]).sum(0)
            says_good[k] = (((votes == GOOD) * weight[:, None]).sum(0) + 1.5) / (voted + 2)
        says_good[1] = np.clip(says_good[1], 1 - FALSE_ALARMS, 1 - 1e-6)
        model = VoteModel(share, says_good)
        odds = np.log(share / (1 - share)) + np.take_along_axis(model.weights()[None], votes[:, :, None], 2).sum((1, 2))
        good = 1 / (1 + np.exp(-odds))
    return model


def _votes(measures: str) -> list[Column]:
    def share(text: str) -> Column:
        top, bottom = (F.col(f"{measures}.{x}") for x in text.split(" / "))
        return F.when(bottom > 0, top / bottom).otherwise(0.0)

    return [F.when(share(m) <= good, GOOD).when(share(m) > bad, BAD).otherwise(ABSTAIN) for _, m, good, bad in RULES]


def judge(docs: DataFrame, text_col: str = "text", min_words: int = 20, max_repeat: int = 30,
          threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct ``quality`` of the measures, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat``
    per cent of them in repeated windows.  ``score`` is the probability of being
    good.  ``kept``: not failed, and a score of at least ``threshold``.  Null
    texts count as empty and fail.  Repeated rows are judged alike.  The new
    column's name gets underscores before it if ``docs`` has it already.
    """
    name, votes = free_name(docs, "quality"), free_name(docs, "votes")
    measured = small_text_batches(docs).withColumn(name, _measures(F.col(text_col)))
    n, repeats = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (n < min_words) | (100 * repeats > max_repeat * n)
    # Texts that fail anyway would teach the rules only what the limits know.
    seen = measured.where(~failed).groupBy(F.array(*_votes(name)).alias(votes)).count().collect()
    model = fit_votes(np.array([r[0] for r in seen], int).reshape(-1, len(RULES)), np.array([r[1] for r in seen], float))
    odds = F.lit(float(np.log(model.good_share / (1 - model.good_share))))
    for vote, weights in zip(_votes(name), model.weights().tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, weights)), vote + 1)
    score = 1 / (1 + F.exp(-odds))
    return measured.withColumn(name, F.struct(f"{name}.*", failed.alias("base_failed"), score.alias("score"),
                                              (~failed & (score >= threshold)).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with the columns of ``docs``."""
    judged = judge(docs, text_col)
    return judged.where(F.col(f"{judged.columns[-1]}.kept")).select(*docs.columns)

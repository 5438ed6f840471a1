"""Collocations: phrases whose words come together far more often than chance.

Frequent phrases are found by sampling.  A sample of all texts' pieces proposes
phrases that may be frequent.  One pass over all texts then looks for phrases
that the sample missed.  It takes the negative border: every phrase that was not
proposed although both its first and its last words without one were.  Any
frequent phrase that was not proposed is on the border or holds a frequent one
that is.  So a second pass, which counts exactly, needs only the proposed
phrases, the missed ones and those that hold a missed one.

Proposed and missed phrases are bitmaps of fixed size that phrases hash into.
Two phrases on one bit cost a few needless counts, never a wrong one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.bits import BitSet
from acctflow.llm.tables import small_text_batches, stored

LONGEST = 5
# The share of pieces in the sample, and the part of its expected count at which a phrase is proposed.
SHARE, MARGIN = 1 / 8, 1 / 2
# Words whose phrases a task counts together before it hands them on.
CHUNK = 1 << 18
# Characters of text whose phrases share a shard.
_SHARD = 8 << 20
# Bytes of text taken up at once; longer texts are cut where a piece ends.
_SLICE = 8 << 20
_END = b"."
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _slices(text: str | None) -> Iterator[bytes]:
    """``text`` in lower case with a line for each piece, in parts of about ``_SLICE`` bytes that end with a piece."""
    data = (text or "").encode("utf-8", "replace").lower().translate(_MARKS)
    at = 0
    while at < len(data):
        end = data.find(b"\n", at + _SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def _joined(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The number of a phrase, from those of its first words and of its last word."""
    found = (before ^ before >> np.uint64(29)) * _STEP + last
    return found ^ found >> np.uint64(32)


def _same_words(ids: np.ndarray, at: np.ndarray, size: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases of ``size`` words that start at ``at``, the index of the first of each kind, and how many there are."""
    first, kind, n = np.unique(numbers, return_index=True, return_inverse=True, return_counts=True)[1:]
    if any((ids[at + k] != ids[at[first] + k][kind]).any() for k in range(size)):  # two phrases with one number
        first, n = np.unique(np.stack([ids[at + k] for k in range(size)]), axis=1, return_index=True, return_counts=True)[1:]
    return first, n


def _numbered(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per word its index among the distinct ones, 0 for ``_END``, and its 64-bit number."""
    index = defaultdict(count().__next__)
    index[_END]
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    seed = xxhash.xxh32_intdigest(lang)
    return ids, np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in index), np.uint64, len(index))[ids]


def _border(lang: str, words: list[bytes], proposed: BitSet | None) -> np.ndarray:
    """The numbers of all phrases in ``words``, or of those on the border of ``proposed``, once per occurrence."""
    ids, last = _numbered(lang, words)
    known, numbers, found = ids != 0, last.copy(), []
    for size in range(1, LONGEST + 1):
        if size > 1:
            known = known[:-1] & known[1:]
        at = np.flatnonzero(known)
        now = numbers[at] if size == 1 else _joined(numbers[at], last[at + size - 1])
        numbers[at] = now
        if proposed is not None:
            known[at] = has = proposed.has(now)
            now = now[~has]
        found.append(now)
    return np.concatenate(found)


def _count(lang: str, words: list[bytes], proposed: BitSet, missed: BitSet) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in ``words`` that may be frequent, and of all words under the phrase ``''``.

    Those are the proposed ones, the missed ones on their border, and all that hold a missed one.
    """
    ids, last = _numbered(lang, words)
    known, numbers, late = ids != 0, last.copy(), np.zeros(len(ids), bool)
    texts, counts = [""], [np.count_nonzero(known)]
    for size in range(1, LONGEST + 1):
        if size > 1:
            known, late = known[:-1] & known[1:], late[:-1] | late[1:]
        at = np.flatnonzero(known)
        now = numbers[at] if size == 1 else _joined(numbers[at], last[at + size - 1])
        numbers[at] = now
        has = proposed.has(now)
        late[at] |= ~has & missed.has(now)
        known[at] = chosen = has | late[at]
        at = at[chosen]
        if not len(at):
            break
        first, n = _same_words(ids, at, size, now[chosen])
        texts += [b" ".join(words[i:i + size]).decode() for i in at[first].tolist()]
        counts += n.tolist()
    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(texts), pa.string()), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                     names=["lang", "phrase", "n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of ``(lang, text)`` rows in chunks of one language, with ``_END`` where a piece ends."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _slices(text.as_py()):
                waiting[lang] += part.replace(b"\n", b" . ").split()
                waiting[lang].append(_END)
                if sum(map(len, waiting.values())) >= CHUNK:
                    most = max(waiting, key=lambda k: len(waiting[k]))
                    yield most, waiting.pop(most)
    yield from waiting.items()


def _often(texts: DataFrame, least: int, proposed: BitSet | None, bits: int) -> BitSet:
    """The phrases of ``texts``, or those on the border of ``proposed``, that occur ``least`` times.

    Phrases are told apart by the first ``bits + 32`` bits of their numbers: the
    first ``bits`` name a shard, the others travel there as four bytes.  Two
    phrases that agree in them may pass together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(proposed)
    cut = np.uint64(32 - bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = np.arange(1 << bits)
        for lang, words in _chunks(batches):
            found = np.sort(_border(lang, words, shared.value) >> cut)
            enough = np.zeros(len(found), bool)  # more than ``least`` of a kind say nothing new
            enough[least:] = found[least:] == found[:max(len(found) - least, 0)]
            found = found[~enough]
            ends = np.searchsorted(found, (shards + 1).astype(np.uint64) << np.uint64(32)).astype(np.int32) * 4
            values = pa.Array.from_buffers(pa.binary(), len(shards), [None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(found.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), values], names=["shard", "found"])

    def choose(table: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["found"]]))
        found = np.unique(found[least - 1:][found[least - 1:] == found[:max(len(found) - least + 1, 0)]]).astype(np.uint64)
        numbers = (found | np.uint64(table["shard"][0].as_py() << 32)) << cut
        return pa.table({"number": numbers.view(np.int64)})

    dealt = texts.mapInArrow(deal, "shard long, found binary")
    result = BitSet.of(dealt.groupBy("shard").applyInArrow(choose, "number long"))
    shared.destroy()
    return result


def _sample(texts: DataFrame, share: float) -> DataFrame:
    """``texts`` with each piece kept by chance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            langs, kept = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _slices(text.as_py()):
                    pieces = part.split(b"\n")
                    chosen = np.flatnonzero(rng.random(len(pieces)) < share).tolist()
                    langs.append(lang)
                    kept.append(b"\n".join([pieces[i] for i in chosen]))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())], names=["lang", "text"])

    return texts.mapInArrow(run, "lang string, text string")


def frequent_phrases(docs: DataFrame, least: int, share: float = SHARE, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, words, n)``: every phrase of 1 to 5 words that occurs at least ``least`` times in its language.

    One row per language has the phrase ``''``, ``words`` 0 and the number of all its words.
    """
    texts = small_text_batches(docs).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    sample = stored(_sample(texts, share), "phrase_sample")
    size = (sample.agg(F.sum(F.length("text"))).head()[0] or 0) / share
    bits = min(int(size / _SHARD).bit_length(), 16)
    proposed = _often(sample, max(2, round(least * share * MARGIN)), None, bits)
    shared = texts.sparkSession.sparkContext.broadcast((proposed, _often(texts, least, proposed, bits)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            yield from _count(lang, words, *shared.value)

    counted = texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    result = stored(counted.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", words.alias("words"), "n"), "phrases")
    shared.destroy()
    return result


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, share: float = SHARE,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at ASCII stops, commas, colons, semicolons, question and
    exclamation marks and line ends; phrases of 2 to 5 words lie within one
    piece.  A-Z count as lower case.  ``a`` is how often the phrase occurs, ``n``
    how many words the language has.  Cut in two, with ``l`` and ``r``
    occurrences of the parts, a phrase scores ``floor(1000 * a * n / (l * r))``;
    its lowest-scoring cut counts, of equal ones the earliest.  A phrase that
    occurs only inside one longer phrase is left out.  Ties rank by ``a``, then
    by the phrase's bytes.

    A null language counts as ``und``; null and blank texts have no words.
    Repeated rows count each time.  Other columns are ignored.  Without a
    phrase that occurs ``least`` times the result is empty.
    """
    counted = frequent_phrases(docs, least, share, text_col, lang_col)
    phrases = counted.where("words > 1")
    left = "substring_index(phrase, ' ', cut)"
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr(left), "right": F.expr(f"substring(phrase, length({left}) + 2)")})
    side = lambda name, n: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    totals = counted.where("words = 0").select("lang", F.col("n").alias("n"))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr("(cast(a as decimal(18)) * 1000 * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i ->
                      array_join(slice(split(phrase, ' '), i, k), ' '))))""")
    covered = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("a")).distinct()
    best = scored.select("lang", "phrase", "best.*").join(covered, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

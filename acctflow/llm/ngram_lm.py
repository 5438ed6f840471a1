"""Score texts by an n-gram language model kept as an Elias-Fano trie.

The model gives each word a probability after the word before it.  Its trie has
two levels.  The first holds, per context word, a monotone pointer to its range
in the second.  The second holds the words seen after each context, relative to
the end of the range before, which makes the whole level one rising sequence;
their discounted probabilities are rounded to a byte.  What the discount takes
from a context goes to all words by their own frequency.  A word is looked up as the
successor of its place relative to its context.

Every word has pairs of its own, however rare.  Frequent words are named by
their rank, which every task knows, and all others by a 63-bit hash.  A shard
numbers the words that it has.

The trie is cut into shards by a hash of word pairs, so neither a frequent word
nor a frequent pair loads one task.  Pairs after a rare word, which are few, lie
in one shard, which thus knows what the discount leaves to others.  Texts are held in chunks of ids.  A chunk
asks each shard once for every distinct pair it has, so a pair that fills a
third of a chunk still is one question.  Shards are memory-mapped where they
are asked.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.elias_fano import EliasFano
from acctflow.llm.tables import small_text_batches, stored

# Name of the end of a text. Listed words follow it.
END = 0
# Set in the names of all words that are not listed.
HASHED = 1 << 63
# Words whose exact counts every task receives. The counts of all others are joined.
LISTED = 1 << 19
# What each seen word pair gives up of its count; the sum goes to the frequency of words alone.
DISCOUNT = 0.75
# Steps of a probability's negative decimal logarithm; a byte reaches 10 ** -15.8.
STEPS = 16
# Word pairs in one shard of the trie, roughly, and tokens in one chunk of texts.
SHARD = 2_000_000
CHUNK = 500_000
# Word pairs of a shard whose trie is built and asked at once.
PART = 250_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, count)`` over all texts; the empty word stands for the end of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "count"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
                seen[b""] += 1
                if len(seen) > 500_000:
                    yield out()
                    seen.clear()
        yield out()

    return docs.select(text_col).mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """Word counts of the training texts: totals, the listed words by falling count, and all others as a table."""

    tokens: int
    types: int
    ends: int
    words: list[bytes]
    counts: np.ndarray
    others: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, listed: int = LISTED) -> "Vocabulary":
        counts = stored(counts, "word_counts")
        tokens, types, ends = counts.agg(F.sum("count"), F.count("*"), F.sum(F.when(F.col("word") == b"", F.col("count")))).first()
        words = counts.where(F.col("word") != b"")
        # The lowest count at which not too many words are listed. There are few distinct counts, as they must sum to the total.
        least, total = 1 << 62, 0
        for row in words.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
            total += row.n
            if total > listed:
                break
            least = row["count"]
        top = words.where(F.col("count") >= least).toArrow()
        order = np.lexsort((np.arange(top.num_rows), -top["count"].to_numpy()))
        return cls(tokens or 0, types, ends or 0, top["word"].take(pa.array(order)).to_pylist(), top["count"].to_numpy()[order],
                   words.where(F.col("count") < least))

    def base(self, count):
        """Decimal logarithm of a word's smoothed frequency among all tokens."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def name_counts(self) -> np.ndarray:
        """Counts of the end of a text and of each listed word, by name."""
        return np.append(self.ends, self.counts).astype(np.int64)


class _Ranks(dict):
    """Rank of each listed word; all others get the rank after the last."""

    def __missing__(self, word: bytes) -> int:
        return len(self)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compress better."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str, text_col: str, train: Column) -> DataFrame:
    """Texts as chunks of word numbers: names of listed words, and after these places in the chunk's own list ``rare``."""
    listed = docs.sparkSession.sparkContext.broadcast(vocabulary.words)
    ranks: list[_Ranks] = []
    rows = small_text_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not ranks:
            ranks.append(_Ranks(zip(listed.value, range(len(listed.value)))))
        first = len(ranks[0])
        chunk = TaskContext.get().partitionId() << 32
        one = lambda values, kind: pa.array([values], pa.list_(kind))

        def flush(batch: pa.RecordBatch) -> pa.RecordBatch:
            ends = pa.array([0, len(lengths)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([chunk]), pa.ListArray.from_arrays(ends, batch.column(0)), pa.ListArray.from_arrays(ends, batch.column(2)),
                one(lengths, pa.int32()), pa.array([_planes(np.concatenate(parts))]), one(list(rare), pa.binary())],
                names=["chunk", "id", "train", "lengths", "ids", "rare"])

        for batch in batches:
            parts, lengths, rare, first_row, tokens_held = [], [], {}, 0, 0
            for row, text in enumerate(batch.column(1)):
                tokens = _words(text.as_py())
                rank = np.fromiter(map(ranks[0].__getitem__, tokens), np.uint32, len(tokens))
                for i in np.flatnonzero(rank == first).tolist():
                    rank[i] = first + rare.setdefault(tokens[i], len(rare))
                parts += [rank + np.uint32(1), np.array([END], np.uint32)]
                lengths.append(len(tokens) + 1)
                tokens_held += len(tokens)
                if tokens_held >= CHUNK or row == batch.num_rows - 1:
                    yield flush(batch.slice(first_row, row + 1 - first_row))
                    parts, lengths, rare, first_row, tokens_held = [], [], {}, row + 1, 0
                    chunk += 1

    return stored(rows.mapInArrow(run, f"chunk long, id array<{kind}>, train array<boolean>, lengths array<int>, ids binary, rare array<binary>"),
                  "encoded_texts")


class _Pairs:
    """The distinct pairs of a chunk, each token with the one before it, in the order of their shards.

    ``counts`` has how often each occurs among the tokens that ``counted`` marks.
    """

    def __init__(self, ids: np.ndarray, rare: list[bytes], listed: int, shards: int, counted: np.ndarray | None = None):
        ids = ids.astype(np.uint64)
        pairs, which = np.unique(np.append(np.uint64(END), ids[:-1]) << np.uint64(32) | ids, return_inverse=True)
        counts = np.bincount(which, counted, len(pairs))
        names = np.append(np.arange(listed + 1, dtype=np.uint64), np.array([xxhash.xxh64_intdigest(w) | HASHED for w in rare], np.uint64))
        before, word = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        mixed = names[before] * np.uint64(0x9E3779B97F4A7C15) + np.where(before > listed, np.uint64(0), names[word] + np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        shard = ((mixed >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        # Numbers in the chunk, names everywhere, counts, and the pair of each token.
        self.before, self.word, self.counts, self.which = before[order], word[order], counts[order], place[which]
        self.names = names[self.before], names[self.word]
        shard = shard[order]
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else np.zeros(0, np.int64)
        self.shards, self.cuts = shard[starts], np.append(starts, len(shard))

    def cut(self, numbers: np.ndarray) -> pa.Array:
        """``numbers``, one per pair, as one value per shard."""
        return pa.array([_planes(numbers[x:y]) for x, y in zip(self.cuts, self.cuts[1:])], pa.binary())


class Trie:
    """Both levels for the word pairs of one shard, over the sorted names of its words."""

    TYPES = [np.int64, np.uint8, np.uint64, np.int64, np.int64] * 2 + [np.uint8, np.uint64, np.float32]

    def __init__(self, pointers: EliasFano, words: EliasFano, codes: np.ndarray, names: np.ndarray, left: np.ndarray):
        self.pointers, self.words, self.codes, self.names, self.left = pointers, words, codes, names, left

    @classmethod
    def build(cls, before: np.ndarray, after: np.ndarray, counts: np.ndarray, name_counts: np.ndarray) -> "Trie":
        """From the names in each pair, which may repeat, with their counts."""
        names = np.unique(np.append(before, after))
        size = len(names)
        pairs, which = np.unique(np.searchsorted(names, before) * size + np.searchsorted(names, after), return_inverse=True)
        counts = np.bincount(which, counts, len(pairs))
        context, word = pairs // max(size, 1), pairs % max(size, 1)
        pointers = np.searchsorted(context, np.arange(size + 1))
        # Each range goes on from the last number of the range before it.
        last = np.flatnonzero(np.append(context[1:] != context[:-1], True)) if len(pairs) else np.zeros(0, np.int64)
        base = np.append(0, np.cumsum(word[last] + 1)[:-1]) if len(last) else last
        rising = word + np.repeat(base, np.diff(np.append(-1, last)))
        totals = np.bincount(context, counts, size)
        listed = np.searchsorted(names, np.uint64(HASHED))
        totals[:listed] = name_counts[names[:listed].astype(np.int64)]
        codes = np.clip(np.round(-np.log10((counts - DISCOUNT) / totals[context]) * STEPS), 0, 254).astype(np.uint8) + np.uint8(1)
        left = np.where(np.diff(pointers) > 0, DISCOUNT * np.diff(pointers) / np.maximum(totals, 1), 1.0)
        return cls(EliasFano.build(pointers), EliasFano.build(rising), codes, names, left)

    def find(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each pair's probability, 0 for pairs not in the trie, and what a rare context leaves to others."""
        if not self.words.size:
            return np.zeros(len(before), np.uint8), np.ones(len(before), np.float32)
        at = [np.minimum(np.searchsorted(self.names, x), len(self.names) - 1) for x in (before, after)]
        known = [self.names[k] == x for k, x in zip(at, (before, after))]
        contexts, which = np.unique(at[0], return_inverse=True)
        start, end = self.pointers[contexts], self.pointers[contexts + 1]
        wanted = np.where(start > 0, self.words[np.maximum(start - 1, 0)] + 1, 0)[which] + at[1]
        place = self.words.successor(wanted)
        inside = np.minimum(place, self.words.size - 1)
        found = known[0] & known[1] & (place < end[which]) & (self.words[inside] == wanted)
        return np.where(found, self.codes[inside], 0).astype(np.uint8), np.where(known[0], self.left[at[0]], 1).astype(np.float32)

    def to_bytes(self) -> bytes:
        parts = [*self.pointers.parts, *self.words.parts, self.codes, self.names, self.left]
        parts = [np.ascontiguousarray(a, t) for a, t in zip(parts, self.TYPES)]
        return b"".join([np.array([len(a) for a in parts], np.int64).tobytes(), *(a.tobytes() + bytes(-a.nbytes % 8) for a in parts)])

    @classmethod
    def of(cls, data: np.ndarray) -> "Trie":
        """A trie over the bytes in ``data``, which are not copied."""
        at, parts = 8 * len(cls.TYPES), []
        for length, kind in zip(data[:at].view(np.int64).tolist(), cls.TYPES):
            size = length * np.dtype(kind).itemsize
            parts.append(data[at:at + size].view(kind))
            at += size + -size % 8
        return cls(EliasFano(*parts[:5]), EliasFano(*parts[5:10]), *parts[10:])


def _parts(before: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """``order``, which sorts ``before``, in parts of about ``PART`` places that never divide equal values."""
    start = 0
    while start < len(order):
        last = before[order[min(start + PART, len(order)) - 1]]
        end = int(np.searchsorted(before, last, "right", sorter=order))
        yield order[start:end]
        start = end


def ask_trie(encoded: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """Build the trie's shards from the chunks' training texts and look up every chunk's pairs in them.

    Both need each chunk's distinct pairs, which therefore travel once: to the
    task of their shard, which builds its trie and answers from it.  Returns
    ``(chunk, asked, codes, left)``: what the shard ``asked`` has for the pairs of a chunk, ``left`` for rare
    contexts only.  One row per shard also has how many words follow each of its
    listed contexts, as ``context`` and ``followers``.
    """
    listed = len(vocabulary.words)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, rare, train, lengths in zip(*batch.columns):
                counted = np.repeat(train.values.to_numpy(zero_copy_only=False), lengths.values.to_numpy())
                pairs = _Pairs(_numbers(ids.as_py(), np.uint32), rare.as_py(), listed, shards, counted)
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()] * len(pairs.shards), pa.int64()), pa.array(pairs.shards),
                                                  *map(pairs.cut, (*pairs.names, pairs.counts.astype(np.uint32)))],
                                                 names=["chunk", "shard", "before", "after", "counts"])

    name_counts = encoded.sparkSession.sparkContext.broadcast(vocabulary.name_counts())

    def answer(asked: pa.Table) -> pa.Table:
        numbers = lambda name, kind: np.concatenate([_numbers(x.as_py(), kind) for x in asked[name]])
        ends = np.cumsum([0, *(len(x.as_buffer()) // 8 for x in asked["before"])])
        before, after, counts = numbers("before", np.uint64), numbers("after", np.uint64), numbers("counts", np.uint32)
        # A context needs only its own pairs. Taken in their order, a part at a time, the pairs and their answers
        # lie close together, and what it takes to build a trie is held for one part only.
        order = np.argsort(before)
        code, over = np.zeros(len(order), np.uint8), np.zeros(len(order), np.float32)
        contexts, followers = [], []
        for part in _parts(before, order):
            x, y, n = before[part], after[part], counts[part]
            trie = Trie.build(x[n > 0], y[n > 0], n[n > 0], name_counts.value)
            with tempfile.TemporaryDirectory() as folder:
                path = os.path.join(folder, "trie")
                with open(path, "wb") as file:
                    file.write(trie.to_bytes())
                trie = Trie.of(np.memmap(path, np.uint8, "r"))
                code[part], over[part] = trie.find(x, y)
                known = int(np.searchsorted(trie.names, np.uint64(HASHED)))
                n = np.diff(trie.pointers[np.arange(known + 1)]) if known else np.zeros(0, np.int64)
                contexts.append(trie.names[:known][n > 0].astype(np.int32))
                followers.append(n[n > 0].astype(np.int32))
        rare = before >= np.uint64(HASHED)
        codes = [code[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        left = [over[a:b][rare[a:b]].tobytes() for a, b in zip(ends, ends[1:])]
        once = lambda parts: pa.array([_planes(np.concatenate(parts))] + [None] * (asked.num_rows - 1), pa.binary())
        return pa.table({"chunk": asked["chunk"], "asked": asked["shard"], "codes": pa.array(codes, pa.binary()), "left": pa.array(left, pa.binary()),
                         "context": once(contexts), "followers": once(followers)})

    questions = encoded.select("chunk", "ids", "rare", "train", "lengths").mapInArrow(
        ask, "chunk long, shard long, before binary, after binary, counts binary")
    return stored(questions.groupBy("shard").applyInArrow(
        answer, "chunk long, asked long, codes binary, left binary, context binary, followers binary"), "ngram_answers")


def left_over(answers: DataFrame, name_counts: np.ndarray) -> np.ndarray:
    """Per listed context the probability that the discount leaves to words by their own frequency; 1 for unseen contexts."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array(_numbers(x.as_py(), np.int32)) for x in row], names=["context", "n"])

    # One row per listed word at most.
    rows = answers.where("context is not null").select("context", "followers").mapInArrow(spread, "context int, n int")
    rows = rows.groupBy("context").agg(F.sum("n").alias("n")).toArrow()
    left = np.ones(len(name_counts))
    context = rows["context"].to_numpy()
    left[context] = DISCOUNT * rows["n"].to_numpy() / name_counts[context]
    return left


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", listed: int = LISTED) -> DataFrame:
    """Scores of all ``docs`` by a model learnt from the rows where ``train`` holds.

    Returns per row ``id, trained_on, n_tokens, n_known, train_tokens,
    base_score, score``.  Tokens are words in lower case (A-Z) and one end per
    text; known ones occur in the training texts.  ``base_score`` sums the
    decimal logarithms of smoothed word frequencies, ``score`` those of the
    model.  Null texts count as empty, a null in ``train`` as false, and
    repeated rows are scored each.  Without training texts all words are unknown.
    """
    vocabulary = Vocabulary.of(count_words(docs.where(train), text_col), listed)
    encoded = encode(docs, vocabulary, id_col, text_col, train)
    shards, names = max(1, vocabulary.tokens // SHARD), len(vocabulary.words)
    answers, name_counts = ask_trie(encoded, vocabulary, shards), vocabulary.name_counts()
    shared = encoded.sparkSession.sparkContext.broadcast((left_over(answers, name_counts), name_counts))
    smooth = vocabulary.tokens + 0.5 * (vocabulary.types + 1)
    kind = encoded.schema["id"].dataType.elementType.simpleString()

    def total(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = {name: chunks[name][0] for name in chunks.column_names}
        lengths = chunk["lengths"].values.to_numpy()
        ids = _numbers(chunk["ids"].as_py(), np.uint32)
        answers = answers.sort_by("asked")
        rare = next((x.as_py() for x in answers["counts"] if x.is_valid), [])
        pairs = _Pairs(ids, chunk["rare"].as_py(), names, shards)
        code, over = (np.frombuffer(b"".join(x for x in answers[c].to_pylist() if x), t) for c, t in (("codes", np.uint8), ("left", np.float32)))
        left_of, counts = shared.value
        counts = np.append(counts, np.array(rare, np.int64))
        frequency = (counts + 0.5) / smooth
        left = left_of[np.minimum(pairs.before, names)]
        left[pairs.before > names] = over
        chance = np.log10(np.where(code > 0, 10 ** ((1.0 - code) / STEPS), 0.0) + left * frequency[pairs.word])
        sums = lambda values: np.add.reduceat(values, np.append(0, np.cumsum(lengths)[:-1]))
        return pa.table({"id": chunk["id"].values, "trained_on": chunk["train"].values, "n_tokens": lengths.astype(np.int64),
                         "n_known": sums((counts > 0).astype(np.int64)[ids]), "base_score": sums(np.log10(frequency)[ids]),
                         "score": sums(chance[pairs.which])})

    rare = encoded.select("chunk", F.posexplode("rare").alias("at", "word")).join(vocabulary.others, "word", "left")
    rare = rare.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"))))["count"].alias("counts"))
    answers = answers.drop("context", "followers").unionByName(rare.withColumn("asked", F.lit(-1).cast("long")), allowMissingColumns=True)
    scores = encoded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        total, f"id {kind}, trained_on boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("id").alias(id_col), "trained_on", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")

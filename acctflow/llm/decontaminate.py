"""Find documents that contain benchmark items, also with other numbers, names or units.

Texts are read as templates: words in lower case without punctuation, with
numbers, names and units replaced by typed placeholders.  Windows of template
words are joined by hash between benchmark and documents.  Where a document's
windows line up with an item's, the same value of the item stands for the same
value of the document.  Words that break this do not count, those around them
and values left as they were do.  A question asked anew with other values is
found, also if some of these coincide, and so is a copy with single edits.

Only windows that may occur in the benchmark leave the scan of the documents.
A bit table of fixed size, which every task receives, tells them apart.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.llm.tables import free_name, small_text_batches, stored

WINDOW = 5
# Bits of the table of benchmark windows, as a power of two.
_BITS = 24
# Words whose codes a task remembers at once.
_CACHE = 400_000
_MARKS = re.compile(r"^\W+|\W+$")
_NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?").fullmatch
# Units of measure and money that a question may swap for one another.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros usd eur gbp degrees celsius fahrenheit "
    "meter meters metre metres kilometer kilometers kilometre kilometres kilogram kilograms".split())


def _code(word: bytes) -> int:
    """A number other than 0 for a template word."""
    return xxhash.xxh64_intdigest(word, 1) | 1


class _Templates(dict):
    """Per raw word the index of its codes: as read anywhere, and as read inside a sentence, where a capital makes a name."""

    def __init__(self):
        self.plain, self.inside, self.ends = array("Q", [0]), array("Q", [0]), array("B", [0])

    def __missing__(self, raw: bytes) -> int:
        word = raw.rstrip(b".,;:!?").decode("utf-8", "replace")
        number = None
        if not word.isalpha():  # most words are letters only and need no pattern
            word = _MARKS.sub("", word)
            number = _NUMBER(word)
        low = word.lower()
        kind = "<number>" if number else "<unit>" if low in UNITS else low
        plain = inside = _code(kind.encode("utf-8", "replace")) if word else 0
        if low != word and kind == low and word[0].isupper() and not (len(word) > 1 and word.isupper()):
            inside = _code(b"<name>")
        at = self[raw] = len(self.plain)
        self.plain.append(plain)
        self.inside.append(inside)
        self.ends.append(raw[-1:] in b".!?:")
        return at

    def read(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word its plain code, its code inside a sentence, and whether it ends one."""
        at = np.fromiter(map(self.__getitem__, raw), np.int64, len(raw))
        return np.frombuffer(self.plain, np.uint64)[at], np.frombuffer(self.inside, np.uint64)[at], np.frombuffer(self.ends, np.uint8)[at]


def _hashes(codes: np.ndarray) -> np.ndarray:
    found = np.zeros(max(len(codes) - WINDOW + 1, 0), np.uint64)
    for k in range(WINDOW):
        found = found * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(found)]
    return found ^ (found >> np.uint64(29))


def windows(texts: DataFrame, key: str, text: str, known: np.ndarray | None = None) -> DataFrame:
    """``(key, words, position, window, slots)``: the template windows of each text.

    ``slots`` has a window's words where placeholders stand, else nulls.  A text
    is read twice, with capitalised words inside sentences as names and as plain
    words, so that a copy in other letter case is found.  With ``known``, a bit
    table, only windows that it may hold are given.
    """
    spark = texts.sparkSession
    table = None if known is None else spark.sparkContext.broadcast(known)
    words: list[_Templates] = []
    kind = "array<struct<words:int,position:int,window:bigint,slots:array<string>>>"
    fields = ["words", "position", "window", "slots"]

    @F.arrow_udf(kind)
    def run(column: pa.Array) -> pa.Array:
        rows, counts = [], [0]
        for text in column:
            if not words or len(words[0]) > _CACHE:
                words[:] = [_Templates()]
            raw = (text.as_py() or "").encode("utf-8", "replace").split()
            plain, inside, ends = words[0].read(raw)
            starts = np.append(True, ends[:-1] > 0)[:len(plain)]
            read = plain > 0
            at, plain, typed = np.flatnonzero(read), plain[read], np.where(starts, plain, inside)[read]
            found = _hashes(typed)
            places = np.arange(len(found))
            if (typed != plain).any():  # names: read them as plain words too
                second = _hashes(plain)
                places = np.concatenate([places, np.flatnonzero(second != found)])
                found = np.concatenate([found, second[second != found]])
            if table is not None:
                bit = found >> np.uint64(64 - _BITS)
                hit = (table.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
                found, places = found[hit], places[hit]
            for place, window in zip(places.tolist(), found.view(np.int64).tolist()):
                slots = [_MARKS.sub("", raw[i].decode("utf-8", "replace")).lower() for i in at[place:place + WINDOW]]
                named = (typed != plain)[place:place + WINDOW].tolist()
                slots = [x if name or _NUMBER(x) or x in UNITS else None for x, name in zip(slots, named)]
                rows.append((len(plain), place, window, slots))
            counts.append(len(rows))
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(
            [dict(zip(fields, r)) for r in rows],
            pa.struct([("words", pa.int32()), ("position", pa.int32()), ("window", pa.int64()), ("slots", pa.list_(pa.string()))])))

    return small_text_batches(texts).select(F.col(key).alias("key"), run(F.col(text)).alias("found")).select("key", F.inline("found"))


def _bit_table(items: DataFrame) -> np.ndarray:
    """A bit for each leading part that the windows of ``items`` have; its size is fixed, whatever their number."""
    bit = F.shiftrightunsigned("window", 64 - _BITS)
    rows = items.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - _BITS}) & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (_BITS - 6), np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _words_held(lines: list[dict]) -> int:
    """How many of an item's words a document has, over all offsets at which windows of the two line up.

    A value of the item stands for the value that the document has most often
    in its place where most windows line up.  A word with another value does
    not count, unless it is the item's own; the words around it do.  A changed
    value of the document counts for one word of the item, else a list of
    numbers would match any other by way of several offsets.
    """
    held: set[int] = set()
    stands: dict = {}
    taken: dict[int, int] = {}
    for line in sorted(lines, key=lambda x: (-len(x["places"]), x["shift"])):
        best: dict = {}
        for (item, doc), n in Counter((s["item"], s["doc"]) for s in line["slots"]).items():
            best[item] = max(best.get(item, (0, False, "")), (n, item == doc, doc))
        stands = {item: doc for item, (_, _, doc) in best.items()} | stands
        off = {s["at"] for s in line["slots"] if s["doc"] != s["item"] and s["at"] not in held and not (
            s["doc"] == stands[s["item"]] and taken.setdefault(s["at"] + line["shift"], s["at"]) == s["at"])}
        held |= {place + k for place in line["places"] for k in range(WINDOW)} - off
    return len(held)


@F.arrow_udf(T.IntegerType())
def _held(lines: pa.Array) -> pa.Array:
    return pa.array([_words_held(x.as_py()) for x in lines], pa.int32())


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item_id, covered)`` for each document and item of which it holds at least ``share`` of the words.

    ``covered`` is that share.  Words count if they lie in a window of five that
    both have, at one offset to each other, and their values are consistent.  Items
    with the same text are reported under the smallest id.  Null texts count as
    empty; items of fewer than five words cannot be told from chance and match
    nothing.  Repeated documents give their rows once.
    """
    items = benchmark.groupBy(F.trim(F.coalesce(F.col(item_text), F.lit(""))).alias("text")).agg(F.min(item_key).alias("item"))
    items = stored(windows(items, "item", "text"), "benchmark_windows").withColumnsRenamed(
        {"key": "item", "words": "item_words", "position": "item_position", "slots": "item_slots"})
    hits = windows(docs, key, text, _bit_table(items)).join(items, "window")
    slots = F.filter(F.transform(F.arrays_zip("item_slots", "slots"), lambda s, k: F.struct(
        (F.col("item_position") + k).alias("at"), s["item_slots"].alias("item"), s["slots"].alias("doc"))),
        lambda s: s["item"].isNotNull() & s["doc"].isNotNull())
    lines = hits.groupBy("key", "item", "item_words", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.collect_set("item_position").alias("places"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    spread = F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + WINDOW - 1))
    # Values are compared only where the words suffice if all of them agree.
    near = (lines.groupBy("key", "item", "item_words")
            .agg(F.size(F.array_distinct(F.flatten(spread))).alias("most"), F.collect_list(F.struct("shift", "places", "slots")).alias("lines"))
            .where(F.col("most") / F.col("item_words") >= share))
    return (near.select("key", "item", (_held("lines") / F.col("item_words")).alias("covered")).where(F.col("covered") >= share)
            .select(F.col("key").alias(key), F.col("item").alias("item_id"), "covered"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without benchmark items.  Texts are told by their digest, so ids may be null or repeat."""
    name = free_name(docs, "digest")
    marked = docs.withColumn(name, F.md5(F.coalesce(F.col(text), F.lit(""))))
    leaks = stored(find_leaks(marked, benchmark, share, name, text).select(name).distinct(), "leaks")
    return marked.join(leaks, name, "left_anti").select(*docs.columns)

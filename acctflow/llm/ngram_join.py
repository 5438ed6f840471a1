"""Texts that share most of their word n-grams: an exact join on Jaccard similarity.

Every distinct n-gram has a place in one global order, that of its hash.  The
order is cut into fragments, overlaps are counted within each fragment alone,
and the counts are summed.

1. A text's n-grams in the first fragment that no other text has already rule
   it out if they are too many for any partner.  That ends most texts after a
   quarter of their n-grams.  The rest are counted once more, in all fragments
   and only among each other.
2. Two similar texts share one of their leading n-grams, whatever the order.
   Here the first fragment is put in order of how many texts hold an n-gram,
   so that the leading ones are rare and a common phrase does not link texts
   that have nothing else in common.  Linked texts form families, in which
   texts of similar length meet.
3. A family is dealt into tiles of bounded size, and every pair of tiles is a
   row of its own.  There the overlaps of all pairs are summed fragment by
   fragment, as products of small matrices.  Each pair of tiles reports a
   spanning forest of its links, so the output stays in proportion to the input
   however many copies a text has.

Equal sets of n-grams are one set throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.bits import BitSet
from acctflow.llm.components import connected_components, spanning_forest
from acctflow.llm.tables import small_text_batches, stored

# Texts and n-grams in one tile, on average.
TILE, TILE_GRAMS = 1024, 1 << 20
# Numbers that counting within one fragment takes at once.
_CELLS = 1 << 22
# Hashes below this bound are the first fragment, a quarter of all.
_FIRST = -(1 << 62)
_CACHE = 400_000
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _grams(text: str | None, size: int, hashes: _WordHashes) -> np.ndarray:
    """The distinct n-grams of ``text`` as sorted 64-bit hashes; a shorter text is one n-gram, a blank one has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(each))
    if not size:
        return np.empty(0, np.int64)
    found = np.zeros(len(each) - size + 1, np.uint64)
    for k in range(size):
        found = found * _STEP + each[k:len(each) - size + 1 + k]
    found = (found ^ found >> np.uint64(32)) * _MIX
    return np.unique((found ^ found >> np.uint64(32)).view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, np.empty(0, np.int64)])))


def _sets(texts: DataFrame, size: int, only: BitSet | None = None) -> DataFrame:
    """``(id, n, same, grams)`` per row of ``texts (id, text)``.

    ``same`` is equal for equal sets.  ``grams`` has the first fragment; or all
    n-grams, of those rows alone whose hashed id may be in ``only``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            if shared.value is not None:
                batch = batch.filter(pa.array(shared.value.has(batch.column(2).to_numpy().view(np.uint64))))
            sets = [_grams(t.as_py(), size, hashes) for t in batch.column(1)]
            same = np.fromiter((xxhash.xxh3_64_intdigest(s) for s in sets), np.uint64, len(sets)).view(np.int64)
            parts = sets if shared.value is not None else [s[:np.searchsorted(s, _FIRST)] for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array([*map(len, sets)], np.int64)), pa.array(same), _lists(parts)],
                                             names=["id", "n", "same", "grams"])

    return small_text_batches(texts).select("id", "text", F.xxhash64("id")).mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n long, same long, grams array<long>")


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """``(same, n, id)`` of the distinct sets that share enough of their ``grams`` with others to be similar to one."""
    grams = sets.select("same", F.explode("grams").alias("gram"))
    alone = (grams.groupBy("gram").agg(F.min("same").alias("same"), F.max("same").alias("last")).where("same = last")
             .groupBy("same").agg(F.count(F.lit(1)).alias("alone")))
    distinct = sets.where("n > 0 and id is not null").groupBy("same").agg(F.first("n").alias("n"), F.min("id").alias("id"))
    shared = F.col("n") - F.coalesce("alone", F.lit(0))
    return distinct.join(alone, "same", "left").where(100 * shared >= percent * F.col("n")).select("same", "n", "id")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of ``sets`` share, summed over fragments of the order.

    Within a fragment, n-grams of few sets count their pairs one by one, and those of many as a matrix product.
    """
    size = len(sets)
    total = np.zeros((size, size), np.int64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(size), list(map(len, sets)))
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    held_by = np.diff(np.append(starts, len(grams)))
    starts, held_by = starts[held_by > 1], held_by[held_by > 1]
    few = held_by <= max(2, size // 11)
    work = np.cumsum(np.where(few, held_by ** 2, size))
    cuts = np.searchsorted(work, np.arange(0, work[-1] + _CELLS, _CELLS)) if len(work) else []
    for first, last in zip(cuts, cuts[1:]):
        at, n, rare = starts[first:last], held_by[first:last], few[first:last]
        for k in np.unique(n[rare]):
            holders = owner[at[rare & (n == k)][:, None] + np.arange(k)]
            total += np.bincount((holders[:, :, None] * size + holders[:, None, :]).ravel(), minlength=size * size).reshape(size, size)
        if not rare.all():
            n = n[~rare]
            place = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(place)) - np.repeat(np.cumsum(n) - n, n)
            held = np.zeros((size, len(n)), np.float32)
            held[owner[np.repeat(at[~rare], n) + within], place] = 1
            total += (held @ held.T).astype(np.int64)
    return total


def _similar(ids: list, sizes: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[list, list]]:
    """The similar pairs between the rows ``left`` and ``right`` of a tile pair."""
    shared = _overlaps(sets)[np.ix_(left, right)]
    x, y = np.nonzero(100 * shared >= percent * (sizes[left][:, None] + sizes[right][None] - shared))
    yield [ids[i] for i in left[x].tolist()], [ids[i] for i in right[y].tolist()]


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)``: the family of each set of ``sets (same, n, grams)`` but the smallest of a family.  Rows may repeat.

    Sets are linked over their leading n-grams, so many that two similar sets
    have one in common.  Those are the rarest of the first fragment, and the next
    in the order if it has too few.
    """
    leading = (F.col("n") - F.floor((percent * F.col("n") + 99) / 100) + 1).cast("int")
    grams = sets.select("same", leading.alias("leading"), F.posexplode("grams").alias("at", "gram")).where((F.col("gram") < _FIRST) | (F.col("at") < F.col("leading")))
    holders, rarest = Window.partitionBy("gram"), Window.partitionBy("same").orderBy("held_by", "gram")
    held = grams.select("*", F.count(F.lit(1)).over(holders).alias("held_by"), F.min("same").over(holders).alias("first"))
    # Repeated rows share a rank.
    links = held.withColumn("place", F.dense_rank().over(rarest)).where("place <= leading and same <> first")
    return connected_components(stored(links.select(F.col("same").alias("u"), F.col("first").alias("v")).distinct(), "ngram_leaders"))


def _links(sets: DataFrame, chosen: DataFrame, percent: int, tile: int) -> DataFrame:
    """Links ``(u, v)`` that join the ids of ``chosen (same, n, id)`` into the same groups as all similar pairs would.

    ``sets (same, n, grams)`` has their n-grams; its rows may repeat.
    """
    family = _families(sets, percent).withColumnRenamed("node", "same")

    # Lengths of similar texts differ by a factor of 100 / percent at most, which is one step here: each text also visits the step above.
    step = F.floor(F.log(F.col("n")) / (math.log(100 / percent) * (1 + 1e-9))).cast("int")
    placed = chosen.join(family, "same", "left").select(
        "same", "id", "n", F.coalesce("root", "same").alias("root"), F.posexplode(F.array(step, step + 1)).alias("guest", "step"))
    homes = placed.groupBy("root", "step").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("grams"), F.min("guest").alias("guest"))
    homes = stored(homes.where("rows > 1 and guest = 0").select(
        "root", "step", F.ceil(F.greatest(F.col("rows") / tile, F.col("grams") / TILE_GRAMS)).cast("int").alias("tiles")), "ngram_homes")
    dealt = placed.drop("n", "guest").join(homes, ["root", "step"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiles = (sets.select("same", "n", "grams").dropDuplicates(["same"]).join(dealt, "same")
             .groupBy("root", "step", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
             .agg(F.collect_list(F.struct("id", "n", "own", "grams")).alias("rows")).select("a", "b", "rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, b, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids, sizes, own, grams = rows.values.flatten()
                own = own.to_numpy()
                parts = [g.values.to_numpy() for g in grams]
                pairs = _similar(ids.to_pylist(), sizes.to_numpy(), parts, np.flatnonzero(own == a), np.flatnonzero(own == b), percent)
                links += spanning_forest(pairs)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], kind) for k in (0, 1)], names=["u", "v"])

    kind = pa.int64()
    return stored(tiles.mapInArrow(run, "u long, v long").distinct(), "ngram_links")


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """``(id, n_shingles, component_id)`` per row of ``docs``, whose ids are whole numbers.

    Two texts link when their distinct n-grams of ``size`` words overlap in at
    least ``percent`` of their union.  ``component_id`` is the smallest id
    reachable over links, itself included.  Words are runs of characters other
    than ASCII blanks, with A-Z in lower case.  A text of fewer words is one
    n-gram; null and blank texts have none and link with nothing.  Repeated rows
    give repeated results.  Rows without an id get a component only from an equal text
    that has one, and link no others.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = stored(_sets(texts, size), "ngram_sets")
    likely = stored(_with_partners(prints, percent), "ngram_likely")
    # The few other texts that the bitmap lets pass do no harm: they are counted like the rest.
    sets = stored(_sets(texts, size, only=BitSet.of(likely.select(F.xxhash64("id")))), "ngram_likely_sets")
    chosen = stored(_with_partners(sets, percent), "ngram_chosen")
    roots = connected_components(_links(sets.join(chosen.select("same"), "same", "left_semi"), chosen, percent, tile))
    first = prints.where("n > 0").groupBy("same").agg(F.min("id").alias("node"))
    component = first.join(roots, "node", "left").select("same", F.coalesce("root", "node").alias("component_id"))
    return prints.join(component, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))

"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint: of the hashes of its word shingles, a bit
is set where more than half have it.  Texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

Links are found by exact comparison in tiles.  Fingerprints that differ in at
most ``max_bits`` bits agree on at least one of ``max_bits + 1`` blocks of
bits, so only fingerprints with an equal block are compared.  Those of one
block value are dealt into tiles of bounded size, and every pair of tiles is a
row of its own: a block value shared by a third of all texts spreads over many
tasks.  Within a pair, strips sorted by population count are compared with
numpy's exclusive-or and bit count; strips whose population counts differ by
more than ``max_bits`` are skipped, since the fingerprints must differ too.
A pair of tiles reports a spanning forest of its links, not all of them, which
keeps groups whole while the output stays in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.components import connected_components, spanning_forest
from acctflow.llm.tables import free_name, small_text_batches, stored

SEED = 42
# Fingerprints in one tile. A pair of tiles is compared within one task.
TILE = 8192
_STRIP = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text``; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), SEED)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    n = len(starts)
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    rows = small_text_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _close_pairs(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``max_bits``, between two tiles or (``right`` None) within one, strip by strip."""
    sides = []
    for tile in (left, left if right is None else right):
        weight = np.bitwise_count(tile)
        order = np.argsort(weight, kind="stable")
        tile, weight = tile[order], weight[order].astype(int)
        sides.append([(tile[k:k + _STRIP], weight[k], weight[min(k + _STRIP, len(tile)) - 1])
                      for k in range(0, len(tile), _STRIP)])
    for i, (a, a_low, a_high) in enumerate(sides[0]):
        for b, b_low, b_high in sides[1][i if right is None else 0:]:
            if max(a_low, b_low) - min(a_high, b_high) <= max_bits:
                x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
                yield a[x], b[y]


def near_links(prints: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct values of ``prints (fp)`` within ``max_bits`` bits of each other.

    The links join the same values into groups as all close pairs would; pairs
    that add nothing to a group are left out.
    """
    blocks = max_bits + 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    block = F.array(*[F.shiftrightunsigned("fp", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])])
    keyed = prints.select("fp", F.posexplode(block).alias("block", "value"))
    crowded = keyed.groupBy("block", "value").count().where(F.col("count") > tile).select(
        "block", "value", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    dealt = keyed.join(crowded, ["block", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("fp", "block"), F.col("tiles")).cast("int")
    paired = (dealt.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("block", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                      F.when(F.col("own") <= F.col("other"), F.col("fp")).alias("left"),
                      F.when(F.col("own") > F.col("other"), F.col("fp")).alias("right")))
    tiles = (paired.groupBy("block", "value", "a", "b")
             .agg(F.collect_list("left").alias("left"), F.collect_list("right").alias("right"))
             .where(F.size("left") + F.size("right") > 1).select((F.col("a") == F.col("b")).alias("same"), "left", "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for same, left, right in zip(*batch.columns):
                left, right = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                pairs = _close_pairs(left, None if same.as_py() else right, max_bits)
                links += spanning_forest((x.tolist(), y.tolist()) for x, y in pairs)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

    return tiles.mapInArrow(run, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` has 16 lower-case hexadecimal digits.  ``component_id`` is
    the smallest id in the row's group of near duplicates, itself included.
    Words are runs of characters other than ASCII blanks, with A-Z in lower
    case.  A text of fewer words than a shingle counts as one shingle.  Null
    and blank texts have fingerprint 0 and are linked like any other.  Repeated
    rows give repeated results; a null id stays null and is the smallest of a
    group only if the group has no other.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "simhash_fingerprints")
    texts = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = stored(near_links(texts.select("fp"), max_bits), "simhash_links")
    roots = connected_components(links).withColumnRenamed("node", "fp")
    texts = texts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = texts.join(texts.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fp", "component_id"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that repeat that id one stays.  Rows without an id stay, as no group can name them.
    """
    groups = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    name = free_name(docs, "kept_id")
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(name)).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(kept, F.col(id_col) == F.col(name)).drop(name)
    return named.dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))

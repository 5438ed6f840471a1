"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut into full sequences and a rest.  The
documents are dealt at random into groups of bounded size, and each group is
packed on its own: longest piece first, into the first sequence with room.  A
tournament tree over the free room of the sequences finds that one in
logarithmic time.  Only a group's last few sequences stay part empty.
"""

from __future__ import annotations

import os
import re
from functools import cache
from struct import pack as pack_ints
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.tables import small_text_batches, stored

# Pieces in a group, on average.
GROUP = 4096
# Words after which a process starts a new generation of those it remembers.
_CACHE = 300_000
# Slots, a power of two, that mark which words were seen once.
_SLOTS = 1 << 21
# Latin letters, and common marks behind them: the vocabulary always reads the two apart.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_MARKS = b".,;:!?|#$%&*"
# The vocabulary ignores case, save beside these: separate accents, some of which join small letters only, and its control words.
_CASED = b"\xcc", b"\xcd", b"<|"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)}


class WordIds(dict):
    """The token ids of a word, as bytes of little-endian unsigned 32-bit integers.

    White space always ends a token in this vocabulary, so a text's ids are
    those of its words in turn, and a common word needs to be encoded only once.
    A word is remembered when it is met again.  Words in use move from each
    generation into the next; the others are forgotten, so that rare words do
    not fill the memory.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.before: dict[bytes, bytes] = {}
        self.met = bytearray(_SLOTS)

    def of_text(self, text: str | None) -> bytes:
        """The ids of all words of ``text``."""
        data = (text or "").encode("utf-8", "replace")
        if not any(map(data.__contains__, _CASED)):
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))

    def __missing__(self, word: bytes) -> bytes:
        found = self.before.get(word)
        if found is None:
            found, slot = self.encode(word), hash(word) % _SLOTS
            if not self.met[slot]:
                self.met[slot] = 1
                return found
        if len(self) >= _CACHE:
            self.before, self.met = dict(self), bytearray(_SLOTS)
            self.clear()
        self[word] = found
        return found

    def encode(self, word: bytes) -> bytes:
        """The ids of a word not seen lately; case and marks are taken off first, as the bare word may be known."""
        bare = word.rstrip(_MARKS)
        if not _LETTERS(bare.decode("utf-8", "replace")):
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        elif (plain := bare.lower()) != word:
            return self[plain] + (self[word[len(bare):]] if len(bare) < len(word) else b"")
        else:
            text = word.decode()
            if not word.isascii():
                text = text.lower().encode().decode("latin1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(text)]
        return pack_ints(f"<{len(ids)}I", *ids)


@cache
def word_ids(path: str) -> WordIds:
    """The words known to this process, for the vocabulary at ``path``: later tasks go on from what earlier ones learnt."""
    return WordIds(path)


def pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, keep_ids: bool,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``id, lot, start, length, ids_crc32, doc_tokens`` and, if wanted, ``ids``.

    ``lot`` is a random number from 0 to 1, the same for all pieces of a document.
    ``ids`` are bytes, two for each id of a piece if that is enough, else four:
    they are written and shuffled before documents are placed.
    """
    kind = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint" + ",ids:binary" * keep_ids + ">>"
    names = ["start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        words = word_ids(vocabulary)
        rows, ids, counts = [], [], [0]
        end = np.array([end_id], "<u4").tobytes()
        for text in texts:
            data = words.of_text(text.as_py()) + end
            for at in range(0, len(data), 4 * length):
                part = data[at:at + 4 * length]
                rows.append((at // 4, len(part) // 4, crc32(part), len(data) // 4))
                if keep_ids:
                    found = np.frombuffer(part, "<u4")
                    ids.append(found.astype("<u2").tobytes() if found.max() < 1 << 16 else part)
            counts.append(len(rows))
        rows = np.array(rows, np.int64).reshape(-1, 4)
        columns = [pa.array(rows[:, k]) for k in range(4)]
        if keep_ids:
            columns.append(pa.array(ids, pa.binary()))
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, names=names))

    cut = small_text_batches(docs).select(F.col(id_col).alias("id"), F.rand(11).alias("lot"), run(F.col(text_col)).alias("pieces"))
    return cut.select("id", "lot", F.inline("pieces"))


def _as_lists(ids: pa.ChunkedArray, lengths: np.ndarray) -> pa.ListArray:
    """The ids of :func:`pieces` as lists of integers."""
    ends = np.append(0, np.cumsum(lengths))
    flat = np.empty(ends[-1], np.int32)
    for data, start, end in zip(ids, ends.tolist(), ends[1:].tolist()):
        data = data.as_py()
        flat[start:end] = np.frombuffer(data, f"<u{len(data) // (end - start)}")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its sequence and its offset there; lengths are at most ``room``."""
    n = len(lengths)
    leaves = 1 << max(n - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # a parent holds the larger of its children
    where, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, size in zip(order.tolist(), lengths[order].tolist()):
        at = 1
        while at < leaves:
            at *= 2
            if free[at] < size:
                at += 1
        where[item], offset[item] = at - leaves, room - free[at]
        free[at] -= size
        while at > 1:
            at //= 2
            top = max(free[2 * at], free[2 * at + 1])
            if free[at] == top:
                break
            free[at] = top
    return where, offset


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = 4096, end_id: int = 2, keep_ids: bool = True,
         id_col: str = "doc_id", text_col: str = "text", group: int = GROUP) -> DataFrame:
    """Pieces of all documents with their place: ``id, start, length, ids_crc32, doc_tokens[, ids], sequence_id, offset``.

    ``vocabulary`` is the file of a tokenizer whose tokens never span white
    space; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    ``end_id`` closes each document, so a null or blank text gives a piece with
    that id alone.  Repeated rows are packed once each; ids may be null.  Every
    token lies in exactly one piece, and offsets in a sequence have no gaps.
    ``ids_crc32`` lets a loader verify a piece.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = stored(pieces(docs, vocabulary, length, end_id, keep_ids, id_col, text_col), "packing_pieces")
    groups = max(1, -(-cut.count() // group))

    def place(table: pa.Table) -> pa.Table:
        word_ids.cache_clear()  # all texts are encoded by now
        lengths = table["length"].to_numpy()
        where, offset = first_fit_decreasing(lengths, length)
        base = table["lot"][0].as_py() << 32
        if keep_ids:
            table = table.set_column(table.column_names.index("ids"), "ids", _as_lists(table["ids"], lengths))
        return (table.drop_columns("lot").append_column("sequence_id", pa.array(where + base))
                .append_column("offset", pa.array(offset)))

    dealt = cut.withColumn("lot", F.floor(F.col("lot") * groups).cast("long"))
    fields = ", ".join(f"`{f.name}` {'array<int>' if f.name == 'ids' else f.dataType.simpleString()}"
                       for f in dealt.schema if f.name != "lot")
    packed = dealt.groupBy("lot").applyInArrow(place, f"{fields}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def digests(packed: DataFrame) -> DataFrame:
    """The result of :func:`pack` without ``ids``, with each piece's length and checksum taken from the ids it was packed with."""
    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([crc32(np.ascontiguousarray(x.values.to_numpy(), "<i4")) for x in ids], pa.int64())

    return packed.withColumns({"length": F.size("ids").cast("long"), "ids_crc32": checksum("ids")}).drop("ids")

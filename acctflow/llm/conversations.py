"""Repair the structure of chat conversations at the least cost.

A training conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Each conversation is brought into that form by edits of
its turns: keep (0), give the role user or assistant (3), delete (4) or insert
an empty turn (3).  Blank and repeated turns must go; a truncated turn that
stays costs 3 more.

Spark orders each conversation's turns in one shuffle and streams them through
Python, where a dynamic program holds the cheapest edits for each place in the
form.  Edit lists share their beginnings as linked nodes, so a turn adds a few
nodes whatever came before.  Each node knows its ancestors at distances of
powers of two and a rolling hash of its whole list.  Of equally cheap lists the
one first in ASCII order wins, found by a search for their longest common beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.tables import small_text_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
_BLANKS = " \t\n\x0b\f\r"
# Where an edited conversation may stand: nothing yet, after the system turn, a user turn, an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_MODULUS = (1 << 61) - 1


class Edits:
    """A list of edits that ends with ``letter`` and begins as ``before`` does."""

    __slots__ = ("cost", "letter", "length", "hash", "up")

    def __init__(self, before: Edits | None, letter: str, cost: int):
        self.cost, self.letter = cost, letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) % _MODULUS if before else 0
        self.up = up = [before] if before else []
        k = 0
        while k < len(up) and k < len(up[k].up):
            up.append(up[k].up[k])
            k += 1

    def first(self, length: int) -> Edits:
        """The beginning of this list with ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))

    def __lt__(self, other: Edits) -> bool:
        """Cheaper, or as cheap and first in ASCII order."""
        if self.cost != other.cost:
            return self.cost < other.cost
        shorter = min(self.length, other.length)
        a, b = self.first(shorter), other.first(shorter)
        if a.hash == b.hash:
            return self.length < other.length if _equal(a, b) else str(self) < str(other)
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        return a.letter < b.letter if _equal(a.up[0], b.up[0]) else str(self) < str(other)


def _equal(a: Edits, b: Edits) -> bool:
    """Whether two lists with equal hashes are equal; they mostly are the same node."""
    while a is not b and a.up:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def _better(best: Edits | None, before: Edits | None, letter: str, cost: int) -> Edits | None:
    """The better of ``best`` and ``before`` with one more edit."""
    if before is None or best is not None and before.cost + cost > best.cost:
        return best
    new = Edits(before, letter, before.cost + cost)
    return new if best is None or new < best else best


def _inserted(at: list[Edits | None]) -> list[Edits | None]:
    """``at``, where empty turns may have been inserted last."""
    empty, system, user, assistant = at
    for before in (empty, system, assistant):
        user = _better(user, before, INSERT, COST[INSERT])
    return [empty, system, user, _better(assistant, user, INSERT, COST[INSERT])]


class Repair:
    """The cheapest edits of the turns seen so far, for each place where the conversation may stand."""

    def __init__(self):
        self.at = _inserted([Edits(None, "", 0), None, None, None])

    def turn(self, initial: str, must_go: bool, truncated: bool) -> None:
        new = [_better(None, before, DELETE, COST[DELETE]) for before in self.at]
        if not must_go:
            more = TRUNCATED_COST * truncated
            if initial == "s":
                new[SYSTEM] = _better(new[SYSTEM], self.at[EMPTY], KEEP, more)
            for place, before in enumerate(self.at):
                after = _NEXT[place]
                edit = KEEP if initial == _ROLE[after][0] else REROLE
                new[after] = _better(new[after], before, edit, COST[edit] + more)
        self.at = _inserted(new)

    def best(self) -> Edits:
        return min(x for x in (self.at[EMPTY], self.at[ASSISTANT]) if x is not None)


def edited(turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """``turns`` (role and text) after ``edits``, one letter each."""
    place, rest = EMPTY, iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        system = letter == KEEP and role[:1] == "s"
        place = SYSTEM if system else _NEXT[place]
        yield role if letter == KEEP else _ROLE[place], text


class _Conversation:
    """One conversation's turns in order, with its counts and its repair so far."""

    def __init__(self, key):
        self.key, self.turns, self.repair = key, [], Repair()
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if self.turns:
            self.illegal += self.turns[-1][0][:1] + role[:1] not in ("su", "ua", "au")
        if fault:
            self.faults[fault] += 1
        self.turns.append((role, text))
        self.repair.turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated")

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        best = self.repair.best()
        audit = str(best)
        return self.key, gaps, *self.faults.values(), self.illegal, best.cost, audit, list(edited(self.turns, audit))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _table(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows))
    turns = [t for row in columns[-1] for t in row]
    ends = [0]
    for row in columns[-1]:
        ends.append(ends[-1] + len(row))
    pairs = pa.StructArray.from_arrays([pa.array([t[k] for t in turns], pa.string()) for k in (0, 1)], names=["role", "text"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], key_type), *[pa.array(c, pa.int64()) for c in columns[1:-2]], pa.array(columns[-2], pa.string()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
        names=["conv_id", *_COUNTS, "audit", "turns"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)``, repaired.

    ``turns`` has the repaired roles and texts, ``audit`` the initials of the
    edits (Keep, Rerole, Delete, Insert), ``cost`` their cost.  ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault: no text but
    ASCII blanks; role and text as in an earlier turn; a last character other
    than ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours that are not
    system-user, user-assistant or assistant-user, and ``gaps`` the numbers missing
    between the first and the last turn.  Roles count by their first letter.

    A null role or text counts as one blank.  Turns without a number come first;
    those with equal numbers go by role and text.  A null ``conv_id`` is a conversation of
    its own.  Conversations that only ``conversations (conv_id)`` lists have no
    turns: all counts are 0.  Other columns are ignored.
    """
    said = turns.select("conv_id", F.lit(True).alias("real"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    same = Window.partitionBy("conv_id").orderBy("role", "text", "turn")
    repeated = (F.col("role") == F.lag("role").over(same)) & (F.col("text") == F.lag("text").over(same))
    body = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(body == "", "blank").when(repeated, "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = small_text_batches(said.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for key, real, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                if now is None or key != now.key:
                    if now is not None:
                        done.append(now.result())
                    now = _Conversation(key)
                if real:
                    now.add(*turn)
            if done:
                yield _table(done, batch.schema.field(0).type)
        if now is not None:
            yield _table([now.result()], batch.schema.field(0).type)

    key = said.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {key}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, turns array<struct<role:string,text:string>>")

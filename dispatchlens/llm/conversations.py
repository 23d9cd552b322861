"""Repair of damaged conversations by the cheapest edits, with an audit of what was done.

A conversation should alternate between user and assistant, after an optional
system turn.  Its turns are read once, in order.  For each role that the
repaired conversation may end with so far, the cheapest edit sequence is kept
as a linked node that shares its beginning with the others.  Sequences of
equal cost are compared letter by letter: nodes know their ancestors 1, 2, 4
... steps back and a rolling hash of all letters, so the first difference is
found by halving.  A task holds the nodes of one conversation and one turn's
text at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted turn that breaks off adds to the cost.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: Initials of the roles that may follow each one; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """A sequence of edits: its last letter and the sequence before it."""

    __slots__ = ("letter", "length", "hash", "back", "twin")

    def __init__(self, letter: str = "", before: Edits | None = None) -> None:
        self.letter, self.length, self.hash, self.back, self.twin = letter, 0, 0, [], None
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
            self.back.append(before)
            while len(self.back[-1].back) >= len(self.back):
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def first(self, length: int) -> Edits:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            step = (node.length - length).bit_length() - 1
            node = node.back[step]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.length:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))


def really_equal(one: Edits, other: Edits) -> bool:
    """Whether sequences of equal length and hash have equal letters; remembers it for the next comparison."""
    a, b = one, other
    while a.length and a is not b and a.twin is not b and b.twin is not a:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    if one is not other:
        one.twin = other
    return True


def comes_before(one: Edits, other: Edits) -> bool:
    """Whether the letters of ``one`` sort before those of ``other``."""
    length = min(one.length, other.length)
    a, b = one.first(length), other.first(length)
    if a.hash == b.hash:
        return one.length < other.length if really_equal(a, b) else one.letters() < other.letters()
    step = len(a.back) - 1
    while step >= 0:
        if step < len(a.back) and a.back[step].hash != b.back[step].hash:
            a, b = a.back[step], b.back[step]
        step -= 1
    # All before these two letters has equal hashes.
    return a.letter < b.letter if really_equal(a.back[0], b.back[0]) else one.letters() < other.letters()


class Repair:
    """The cheapest repairs of the turns read so far, by the initial of the role they end with."""

    def __init__(self, keep_messages: bool) -> None:
        # Cost, edits, digest of the messages (None without any), and the messages from last to first (if kept).
        self.paths: dict[str, tuple] = {"": (0, Edits(), None, ())}
        self.keep_messages = keep_messages
        self.seen: set[bytes] = set()
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.lowest = self.highest = self.initial = None
        self.distinct_turns = 0

    def offer(self, paths: dict[str, tuple], end: str, path: tuple, letter: str, extra: int = 0, message: tuple = ()) -> None:
        """Take ``path`` with one more edit, and the ``message`` it leaves, if no better one ends with ``end``."""
        cost, edits, digest, messages = path
        cost += COSTS[letter] + extra
        best = paths.get(end)
        if best and best[0] < cost:
            return
        edits = Edits(letter, edits)
        # At equal cost neither sequence starts with the other, so later edits never change the order.
        if best and best[0] == cost and not comes_before(edits, best[1]):
            return
        if message:
            line = ":".join(message) if digest is None else "\n" + ":".join(message)
            digest = digest.copy() if digest else hashlib.sha256()
            digest.update(line.encode())
            messages = (message, messages) if self.keep_messages else ()
        paths[end] = (cost, edits, digest, messages)

    def insert_turns(self, paths: dict[str, tuple]) -> None:
        for end, follows in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if end in paths:
                self.offer(paths, follows, paths[end], INSERT, message=(ROLES[follows], ""))

    def read(self, turn: int | None, role: str, text: str) -> None:
        """Take in the next turn; turns come by number, those without one first."""
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest, self.distinct_turns = turn, self.distinct_turns + 1
        initial, body = role[:1], text.rstrip(WHITE_SPACE)
        if self.initial is None:
            self.insert_turns(self.paths)
        elif self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not body else "duplicate" if key in self.seen else "truncated" if body[-1] not in ".!?" else ""
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        extra = TRUNCATED_COST if fault == "truncated" else 0
        paths: dict[str, tuple] = {}
        for end, path in self.paths.items():
            self.offer(paths, end, path, DELETE)
            for to in "" if fault in ("blank", "duplicate") else FOLLOWS[end]:
                if to == initial:
                    self.offer(paths, to, path, KEEP, extra, (role, text))
                elif to in ROLES:
                    self.offer(paths, to, path, REROLE, extra, (ROLES[to], text))
        self.insert_turns(paths)
        self.paths = paths

    def result(self) -> dict:
        """Figures of the whole conversation; a repaired one ends with the assistant or has no turns."""
        best = self.paths[""]
        if "a" in self.paths:
            other = self.paths["a"]
            best = other if other[0] < best[0] or other[0] == best[0] and comes_before(other[1], best[1]) else best
        cost, edits, digest, left = best
        messages = []
        while left:
            (role, text), left = left
            messages.append({"role": role, "text": text})
        return {
            "gaps": self.highest - self.lowest + 1 - self.distinct_turns if self.distinct_turns else 0,
            **self.counts, "cost": cost, "audit": edits.letters(), "repaired_sha256": (digest or hashlib.sha256()).hexdigest(),
            **({"messages": messages[::-1]} if self.keep_messages else {}),
        }


NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])


def repair_conversations(turns: DataFrame, lost: Column | None = None, keep_messages: bool = False) -> DataFrame:
    """Find the cheapest repair of every conversation; one row per ``conv_id``.

    ``turns`` needs ``conv_id``, ``turn`` (its number), ``role`` and ``text``;
    other columns are ignored.  Turns are read by number, those without one
    first, ties by role and text; a null role or text counts as one space.
    Turns for which ``lost`` is true are not read, but their conversation is
    reported.  Rows without ``conv_id`` form one conversation.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` (role and
    text seen before) and ``truncated`` (no closing ``.``, ``!`` or ``?``)
    count turns by their first fault, ``illegal`` the neighbours whose roles
    may not follow each other.  ``audit`` has one letter per edit: Keep,
    Rerole, Delete, or Insert of an empty turn; of the cheapest sequences it
    is the first in ASCII order, and ``cost`` is what it costs.
    ``repaired_sha256`` is the digest of the repaired conversation's
    ``role:text`` lines.  ``keep_messages`` adds ``messages``, the repaired
    conversation itself, which then has to fit the memory of a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, done = None, None, []
        for batch in batches:
            columns = [batch.schema.field("conv_id"), *((c, pa.int64()) for c in NUMBERS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
            schema = pa.schema([*columns, ("messages", pa.list_(MESSAGE))] if keep_messages else columns)
            for conv_id, turn, role, text, read in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv_id != current:
                    if repair:
                        done.append({"conv_id": current, **repair.result()})
                    current, repair = conv_id, Repair(keep_messages)
                if read:
                    repair.read(turn, role, text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if repair:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **repair.result()}], schema)

    read = F.lit(True) if lost is None else ~F.coalesce(lost, F.lit(False))
    space = F.lit(" ")
    turns = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"), read.alias("read"),
    )
    fields = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {' long, '.join(NUMBERS)} long, audit string, repaired_sha256 string"
    fields += ", messages array<struct<role: string, text: string>>" if keep_messages else ""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, fields)

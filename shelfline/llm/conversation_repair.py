"""The cheapest edits that make a conversation well formed.

A well-formed conversation is empty, or an optional system message and then user
and assistant in turn. Messages may be kept, deleted, given another role, or an
empty one inserted; the edits' letters D, I, K and R, in order, name a repair, and
of equally cheap ones the first in ASCII order is taken.

The costs of what is left to repair depend on the messages still to come, so they
are worked out backwards, while the edits are wanted forwards. Only the costs at
every n-th message are stored, n being about the square root of the conversation's
length; those between are worked out again on the way forward. Spark hands each
conversation to a task twice in a row, first a few bytes per message and then the
texts, so a task never holds the texts of a long conversation.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
Costs = tuple[int, int, int, int]

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
# States: nothing yet, after the system message, after a user, after an assistant.
#: The state after a message that gets the role needed next, and that role.
NEXT = (2, 2, 3, 2)
NEEDED = ("user", "user", "assistant", "user")
#: The state after a kept message with the initial s, u or a; none if it cannot be kept.
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Costs after the last message: what is missing of the last exchange is inserted.
END: Costs = (0, 2 * INSERT, INSERT, 0)
INITIALS = "sua-"
SOUND, BLANK, DUPLICATE, CUT = range(4)

Report = dict[str, object]


def _choices(initial: str, fault: int, after: Costs, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, next state) of the edits that deal with a message."""
    yield DELETE + after[state], "D", state
    if fault in (SOUND, CUT):
        extra = TRUNCATED if fault == CUT else 0
        if initial in KEPT[state]:
            yield extra + after[KEPT[state][initial]], "K", KEPT[state][initial]
        yield extra + REROLE + after[NEXT[state]], "R", NEXT[state]


@functools.cache
def _before(initial: str, fault: int, after: Costs) -> tuple[int, Costs]:
    """Costs before a message from those after it; the least is taken off and returned apart,
    so that few different costs occur and each is worked out once."""
    dealt = [min(c for c, _, _ in _choices(initial, fault, after, s)) for s in range(4)]
    for _ in range(2):  # more than two messages in a row are never inserted
        dealt = [min(dealt[s], INSERT + dealt[NEXT[s]]) for s in range(4)]
    low = min(dealt)
    return low, tuple(c - low for c in dealt)


@functools.cache
def _edits(initial: str, fault: int, after: Costs, state: int) -> tuple[str, int]:
    """Letters of the least tight edits up to and with the message, and the state after them."""
    low, here = _before(initial, fault, after)
    letters = ""
    while True:
        tight = [(letter, to) for cost, letter, to in _choices(initial, fault, after, state) if cost == low + here[state]]
        if here[state] == INSERT + here[NEXT[state]]:
            tight.append(("I", NEXT[state]))
        letter, to = min(tight)
        letters, state = letters + letter, to
        if letter != "I":
            return letters, state


class Repair:
    """The repair of one conversation, from its messages' initials and faults."""

    def __init__(self, initials: bytes, faults: np.ndarray):
        self.kinds = [(i, f) for i in INITIALS for f in range(4)]
        self.codes = np.frombuffer(initials, np.uint8) * 4 + faults.astype(np.uint8)
        self.step = math.isqrt(len(self.codes)) + 1
        self.stored: list[Costs] = []
        costs, self.cost = END, 0
        for k in range(len(self.codes) - 1, -1, -1):
            if (k + 1) % self.step == 0 or k + 1 == len(self.codes):
                self.stored.append(costs)
            low, costs = _before(*self.kinds[self.codes[k]], costs)
            self.cost += low
        self.cost += costs[0]

    def __iter__(self) -> Iterator[str]:
        """For each message its edit's letter after those of the messages inserted before it; then those at the end."""
        state = 0
        for first in range(0, len(self.codes), self.step):
            block = self.codes[first:first + self.step]
            after = [self.stored.pop()]
            for code in block[:0:-1]:
                after.append(_before(*self.kinds[code], after[-1])[1])
            for code in block:
                letters, state = _edits(*self.kinds[code], after.pop(), state)
                yield letters
        yield "I" * (END[state] // INSERT)


@dataclass
class _Conversation:
    """A conversation whose messages are read twice."""

    id: int

    def __post_init__(self):
        self.initials, self.flags, self.keys = bytearray(), bytearray(), []
        self.turns, self.first, self.last = 0, None, None
        self.repair, self.state = None, 0

    def outline(self, initial: int, fault: int, key: int, turn: int | None) -> None:
        self.initials.append(initial)
        self.flags.append(fault)
        self.keys.append(key)
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first

    def settle(self) -> None:
        """Find the repair once all messages are outlined."""
        keys, faults = np.array(self.keys, np.int64), np.frombuffer(self.flags, np.uint8).copy()
        repeated = np.ones(len(keys), dtype=bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        faults[repeated & (faults != BLANK)] = DUPLICATE
        repair = Repair(bytes(self.initials), faults)
        roles = np.frombuffer(self.initials, np.uint8)
        pairs = roles[:-1].astype(int) * 4 + roles[1:]
        legal = [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")]
        self.report: Report = {
            "conv": self.id, "gaps": 0 if self.first is None else self.last - self.first + 1 - self.turns,
            "blank": int((faults == BLANK).sum()), "duplicate": int((faults == DUPLICATE).sum()),
            "truncated": int((faults == CUT).sum()), "illegal": int((~np.isin(pairs, legal)).sum()), "cost": repair.cost}
        self.keys, self.repair = [], iter(repair)

    def edit(self, role: str = "", text: str = "") -> Iterator[tuple[str, str, str]]:
        """(letter, role, text) of the edits up to and with the next message, or of those at the end."""
        for letter in next(self.repair):
            if letter == "I":
                yield letter, NEEDED[self.state], ""
            elif letter == "R":
                yield letter, NEEDED[self.state], text
            else:
                yield letter, role, text
            if letter != "D":
                self.state = KEPT[self.state][role[:1]] if letter == "K" else NEXT[self.state]


def _conversations(batches: Batches) -> Iterator[tuple[_Conversation, tuple[str, str, str] | None]]:
    """Each edit of each conversation; none follows the last one."""
    now = None
    for batch in batches:
        for conv, texts, initial, fault, key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.id != conv:
                if now:
                    yield from ((now, edit) for edit in now.edit())
                    yield now, None
                now = _Conversation(conv)
            if not texts:
                now.outline(initial, fault, key, turn)
                continue
            if now.repair is None:
                now.settle()
            yield from ((now, edit) for edit in now.edit(role, text))
    if now:
        yield from ((now, edit) for edit in now.edit())
        yield now, None


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


EDITS = pa.schema([("conv", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORT = pa.schema([(c, pa.int64()) for c in ("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _all_edits(batches: Batches) -> Batches:
    rows, size, step = [], 0, 0
    for conversation, edit in _conversations(batches):
        if edit is None:
            step = 0
            continue
        step += 1
        rows.append((conversation.id, step, *edit))
        size += 100 + len(edit[2])
        if size > 1 << 22:
            yield _record(rows, EDITS)
            rows, size = [], 0
    if rows:
        yield _record(rows, EDITS)


def _reports(batches: Batches) -> Batches:
    rows, audit, digest = [], bytearray(), None
    for conversation, edit in _conversations(batches):
        if edit is None:
            rows.append((*conversation.report.values(), audit.decode(), (digest or hashlib.sha256()).hexdigest()))
            audit, digest = bytearray(), None
            if len(rows) == 10_000:
                yield _record(rows, REPORT)
                rows = []
            continue
        letter, role, text = edit
        audit += letter.encode()
        if letter != "D":
            if digest is None:
                digest = hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if rows:
        yield _record(rows, REPORT)


def _read_twice(messages: DataFrame) -> DataFrame:
    """Each conversation's messages in order, first without their texts and then with them."""
    blanks = " \t\n\x0b\x0c\r"
    rows = messages.select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("conv is not null")
    end = F.right(F.rtrim("text", F.lit(blanks)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT)
    initial = F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1)))
    rows = rows.withColumns({
        "initial": F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(3), "fault": fault,
        "key": F.xxhash64("role", "text"), "head": F.left("text", F.lit(32))})
    outline = rows.withColumns({"texts": F.lit(False), "text": F.lit(None).cast("string")})
    return (outline.unionByName(rows.withColumn("texts", F.lit(True))).repartition("conv")
            .sortWithinPartitions("conv", "texts", F.asc_nulls_first("turn"), "role", "head", "key")
            .select("conv", "texts", "initial", "fault", "key", "turn", "role", "text"))


def _apply(messages: DataFrame, run: Callable[[Batches], Batches], schema: str) -> DataFrame:
    return _read_twice(messages).mapInArrow(run, schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, step, edit, role, text): the edits of each conversation, in order.

    `messages` has conv_id, turn, role and text; other columns are ignored. They
    are ordered by turn, those without one first, and within a turn by role and
    text. A null role or text counts as empty; messages without conv_id are left
    out. Without the steps deleted (D), what remains is the repaired conversation.
    Blank messages and repeated ones (role and text) are always deleted; one that
    does not end in a full stop, exclamation or question mark costs 3 to keep.
    """
    return _apply(messages, _all_edits, "conv_id long, step long, edit string, role string, text string")


def repair_reports(messages: DataFrame) -> DataFrame:
    """One row per conversation of `messages`: its faults, the cost and letters of its
    repair, and the SHA-256 of the repaired messages as `role:text` lines.

    gaps: turns missing between the first and the last; blank, duplicate and
    truncated: messages by their first fault; illegal: neighbours whose roles do
    not follow each other in a well-formed conversation. Messages as in
    `repair_conversations`.
    """
    return _apply(messages, _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, audit string, repaired_sha256 string")

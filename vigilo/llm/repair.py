"""Cheapest repair of damaged conversations by iterative-deepening A*.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Each row can be deleted, kept, or given the other role,
and empty turns can be inserted.  The search goes depth first through the edits in
ASCII order of their initials under a cost bound that grows until a path is
accepted, so the first one found is the cheapest, and of these the ASCII-least.

The search sees one byte for each row, never its text.  It works on short blocks of
rows, once for each way the pattern can stand before and after a block; as most
blocks look alike, their answers are kept and put together in row order.  That keeps
the work in proportion to a conversation's length and finds the same path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# What came last in the repaired conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
# A role's initial as the search sees it, and a row's first fault.
NO_INITIAL, OTHER_INITIAL = 0, 4
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
BLOCK = 8
# Two inserted turns lead from any state to what another one has to come next; a kept system turn saves a deletion.
CATCH_UP_COST = 2 * INSERT_COST + DELETE_COST
# Rows that must go look the same to the search, whatever their role.
_ALIKE = bytes(DUPLICATE if mark % 4 >= DUPLICATE else mark for mark in range(256))


def _next_role(state: int) -> int:
    """The role that has to come next, unless it is a system turn at the start."""
    return ASSISTANT if state == USER else USER


def _after_keeping(initial: int, state: int) -> int | None:
    """The state once a row is kept, or none where its role doesn't fit."""
    if initial == NO_INITIAL:
        return state
    return initial if initial == _next_role(state) or (initial == SYSTEM and state == START) else None


def _least(mark: int) -> int:
    """A cost that no treatment of a row goes below."""
    initial, fault = divmod(mark, 4)
    return DELETE_COST if fault else int(initial == OTHER_INITIAL)


@lru_cache(maxsize=1 << 17)
def search(marks: bytes, entry: int, leave: int | None) -> tuple[int, str] | None:
    """The cheapest edits that lead from state ``entry`` over a block to state ``leave``, and their cost.

    Without ``leave`` the conversation ends with the block: the path must end in a
    sound one, and turns may be inserted after the last row.
    """
    rest = [0]
    for mark in reversed(marks):
        rest.append(rest[-1] + _least(mark))
    rest.reverse()
    n = len(marks)

    def deepen(at: int, state: int, left: int) -> str | None:
        if left < rest[at] or failed.get((at, state), -1) >= left:
            return None
        if at == n and (state in (START, ASSISTANT) if leave is None else state == leave):
            return ""
        edits = []
        if at < n:
            initial, fault = divmod(marks[at], 4)
            edits.append((DELETE, at + 1, state, DELETE_COST))
        if at < n or leave is None:
            edits.append((INSERT, at, _next_role(state), INSERT_COST))
        if at < n and fault < DUPLICATE:
            own = TRUNCATED_COST * (fault == TRUNCATED)
            kept = _after_keeping(initial, state)
            if kept is not None:
                edits.append((KEEP, at + 1, kept, own))
            edits.append((REROLE, at + 1, _next_role(state), own + REROLE_COST))
        for edit, there, then, cost in edits:
            path = deepen(there, then, left - cost)
            if path is not None:
                return edit + path
        failed[at, state] = left
        return None

    # Deleting every row and inserting two turns leads wherever a block can lead at all.
    for bound in range(rest[0], n * DELETE_COST + 2 * INSERT_COST + 1):
        failed: dict[tuple[int, int], int] = {}
        path = deepen(0, entry, bound)
        if path is not None:
            return bound, path
    return None


def cheapest_edits(marks: bytes, block: int = BLOCK) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits of a conversation.

    Between blocks, no turn is inserted before the next row is treated.  So no path
    up to there begins another one, and their order stays that of the whole paths.
    """
    if not marks:
        return 0, ""
    marks = marks.translate(_ALIKE)
    reached, steps = {START: (0, 0)}, []
    cuts = range(0, len(marks), block)
    for first in cuts:
        best: dict[int | None, tuple] = {}
        for leave in (None,) if first == cuts[-1] else (START, SYSTEM, USER, ASSISTANT):
            for entry, (cost, order) in reached.items():
                if leave in (START, SYSTEM) and entry > leave:
                    continue  # no edit leads back there
                found = search(marks[first : first + block], entry, leave)
                if found:
                    path = (cost + found[0], order, found[1], entry)
                    best[leave] = min(best.get(leave, path), path)
        least = min(path[0] for path in best.values())
        best = {state: path for state, path in best.items() if path[0] <= least + CATCH_UP_COST}
        ordered = sorted(best, key=lambda state: best[state][1:3])
        steps.append({state: best[state][2:] for state in best})
        reached = {state: (best[state][0], i) for i, state in enumerate(ordered)}
    parts, state = [], None
    for step in reversed(steps):
        path, state = step[state]
        parts.append(path)
    return reached[None][0], "".join(reversed(parts))


def _marked(turns: DataFrame) -> DataFrame:
    """Every row's initial and first fault in place of its text, with all rows of a conversation in one task."""
    bare = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.lit(OTHER_INITIAL)
    for letter, code in {**INITIALS, "": NO_INITIAL}.items():
        initial = F.when(F.substring("role", 1, 1) == letter, code).otherwise(initial)
    narrow = turns.select(
        "conv_id", "turn", "role", "digest", initial.alias("initial"), (bare == "").alias("blank"), (~F.substring(bare, -1, 1).isin(*SENTENCE_ENDS)).alias("cut")
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), BLANK).when(earlier, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    return narrow.withColumn("mark", F.col("initial") * 4 + fault).sortWithinPartitions("conv_id", "turn", "role", "digest", "mark").select("conv_id", "turn", "mark")


_FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _summary(conv_id: int | None, marks: bytearray, turns: list) -> tuple:
    faults = [sum(marks.count(initial * 4 + fault) for initial in range(5)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    illegal = sum((a // 4, b // 4) not in _LEGAL for a, b in zip(marks, marks[1:]))
    first, last, distinct = turns
    return conv_id, last - first + 1 - distinct if distinct else 0, *faults, illegal, *cheapest_edits(bytes(marks))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted task: its faults and cheapest edits."""
    names = [field.split()[0] for field in _FOUND.split(", ")]
    now, marks, turns = None, bytearray(), [None, None, 0]
    for batch in batches:
        done = []
        for conv_id, turn, mark in zip(*[c.to_pylist() for c in batch.columns]):
            if conv_id != now and marks:
                done.append(_summary(now, marks, turns))
                marks, turns = bytearray(), [None, None, 0]
            now = conv_id
            marks.append(mark)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])
    if marks:
        yield pa.RecordBatch.from_pylist([dict(zip(names, _summary(now, marks, turns)))])


class _Repaired:
    """Digest of a repaired conversation whose rows come one at a time."""

    def __init__(self, found: dict):
        self.found, self.at, self.state = found, 0, START
        self.sha, self.between = hashlib.sha256(), ""

    def _write(self, role: str, text: str) -> None:
        self.sha.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"

    def _insert(self) -> None:
        while self.found["audit"][self.at : self.at + 1] == INSERT:
            self.state, self.at = _next_role(self.state), self.at + 1
            self._write("user" if self.state == USER else "assistant", "")

    def row(self, role: str, text: str) -> None:
        self._insert()
        edit, self.at = self.found["audit"][self.at], self.at + 1
        if edit == REROLE:
            self.state = _next_role(self.state)
            self._write("user" if self.state == USER else "assistant", text)
        elif edit == KEEP:
            self.state = INITIALS.get(role[:1], self.state)
            self._write(role, text)

    def end(self) -> dict:
        self._insert()
        return {**self.found, "repaired_sha256": self.sha.hexdigest()}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit conversations whose edits come first and whose rows follow in order."""
    names = [field.split()[0] for field in _FOUND.split(", ")]
    now = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                if now:
                    done.append(now.end())
                now = _Repaired({name: row[name] for name in names})
            else:
                now.row(row["role"], row["text"])
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if now:
        yield pa.RecordBatch.from_pylist([now.end()])


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the
    last; how many rows are ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no sentence end), by their first fault; ``illegal``, the neighbours
    whose roles don't follow each other; the ``cost`` and ``audit`` (initials) of the
    edits; and ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    Blank and duplicate rows are always deleted.  Null roles and texts are one space.
    Rows go by turn, null first, and where turns repeat by role and text digest.  Rows
    without a conversation form one of their own.  Both id columns are long, and other
    columns are ignored.

    A conversation's texts pass through one task in order, as its digest needs, but
    one at a time; what is held of it is a byte for each row.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    own = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), space(role_col).alias("role"), space(text_col).alias("text"))
    own = own.withColumn("digest", F.unhex(F.sha2("text", 256)))
    found = _marked(own).mapInArrow(_audit, _FOUND)
    both = found.unionByName(own, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").drop("turn", "digest")
    return ordered.mapInArrow(_apply, f"{_FOUND}, repaired_sha256 string")

"""Conversation repair against an exhaustive search and hand-made damage."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pytest
from helpers import database
from vigilo.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Cheapest edits of ``(initial, fault)`` rows, by trying all paths in order of cost, then of text."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:]) in seen or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:]))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault < repair.DUPLICATE:
                own = cost + 5 * (fault == repair.TRUNCATED)
                heapq.heappush(heap, (own, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (own + 1, audit + "R", at + 1, roles + role))


def test_search_finds_the_cheapest_and_least_edits():
    codes = {"": 0, "s": 1, "u": 2, "a": 3, "x": 4}
    rng = random.Random(11)
    cases = [list(p) for n in range(4) for p in itertools.product([(i, f) for i in codes for f in range(3)], repeat=n) if n < 3 or rng.random() < 0.2]
    cases += [[(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(4, 14))] for _ in range(1500)]
    for rows in cases:
        marks = bytes(codes[i] * 4 + f for i, f in rows)
        want = cheapest(rows)
        for block in (1, 3, 8, 99):
            assert repair.cheapest_edits(marks, block) == want, (rows, block)


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(5)
    marks = bytes(rng.choice([8, 12]) + rng.choice([0] * 9 + [1, 2, 3]) for _ in range(200_000))
    cost, audit = repair.cheapest_edits(marks)
    assert len(audit.replace("I", "")) == len(marks) and cost > 0


def test_repairs_rows(spark):
    # Made-up chat turns with nulls, repeats and an unknown role.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"),
        (2, None, None, "So."), (2, 3, "assistant", None),
        (3, 0, "system", "Be kind!"), (3, 1, "assistant", "Hello. \n"),
        (None, 0, "user", "a?"), (None, 1, "assistant", "b."),
    ]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    want = {
        1: (2, 0, 1, 1, 1, 4, "KKDD", sha("user:Hi.", "assistant:Yes.")),
        2: (0, 1, 0, 0, 1, 4, "DD", sha()),
        3: (0, 0, 0, 0, 1, 1, "RK", sha("user:Be kind!", "assistant:Hello. \n")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:a?", "assistant:b.")),
    }
    found = repair.repair_conversations(turns.repartition(4))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert repair.repair_conversations(turns.limit(0)).count() == 0


def repaired(rows: list[tuple]) -> tuple:
    """What repairing ``(turn, role, text)`` rows gives, worked out row by row."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append(repair.BLANK if not bare else repair.DUPLICATE if (role, text) in seen else repair.SOUND if bare[-1] in ".!?" else repair.TRUNCATED)
        seen.add((role, text))
    cost, audit = cheapest([(r[1][:1], f) for r, f in zip(rows, faults)])
    lines, roles, left = [], "", iter(rows)
    for edit in audit:
        other = "a" if roles[-1:] == "u" else "u"
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit in "IR":
            role = {"u": "user", "a": "assistant"}[other]
        if edit != "D":
            roles += role[:1]
            lines.append(f"{role}:{text}")
    turns = {r[0] for r in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in (repair.BLANK, repair.DUPLICATE, repair.TRUNCATED)]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_matches_python_on_shortened_conversations(spark, db):
    turns = spark.read.parquet(f"{database(db)}/conversations.parquet").where("turn IS NULL OR (conv_id + turn) % 4 > 0")
    rows = defaultdict(list)
    for r in turns.collect():
        rows[r.conv_id].append((r.turn, r.role, r.text))
    assert {r[0]: tuple(r[1:]) for r in repair.repair_conversations(turns).collect()} == {c: repaired(own) for c, own in rows.items()}

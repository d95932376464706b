"""Repaired conversations against a shortest-path search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

import pytest

from flightrisk.llm import conversations as C

SPACE = " \t\n\r\x0b\x0c"
SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, audit string"


def cheapest(rows):
    """(cost, audit, repaired turns): the cheapest edits, then the first audit in ASCII order, whole audits compared."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at > len(rows):
            return cost, audit, out
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            heapq.heappush(heap, (cost, audit, at + 1, last, out))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, role[0], (*out, (role, ""))))
        if at == len(rows):
            continue
        own, text, fault = rows[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
        if fault in ("", "truncated"):
            extra = 3 * (fault == "truncated")
            if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, own[0], (*out, (own, text))))
            heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, role[0], (*out, (role, text))))


def expected(turns):
    turns = sorted((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in turns)
    seen, rows = set(), []
    for _, _, role, text in turns:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for known, t, *_ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest(rows)
    counts = [sum(f == fault for *_, f in rows) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? \t", "Ünï 漢字", "end.\x1c"]
    out = [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
            rng.choice(texts), "c", "a") for c in range(80) for _ in range(rng.randrange(1, 9))]
    out += [(100, i, ("user", "assistant")[i % 2], f"turn {i}.", "c", "a") for i in range(3000)]  # one very long conversation
    return out + out[:20]


def test_equals_a_search_over_all_edits(spark, rows):
    found = {r[0]: tuple(r)[1:] for r in C.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    by_conv = {c: [r[1:4] for r in group] for c, group in groupby(sorted(rows, key=lambda r: r[0]), lambda r: r[0])}
    assert found == {c: expected(turns) for c, turns in by_conv.items()}


def test_no_turns(spark):
    assert C.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_endings_are_worked_out_once(monkeypatch):
    made = []
    monkeypatch.setattr(C, "before", lambda node, *symbol, real=C.before: made.append(symbol) or real(node, *symbol))
    endings = sorted(["EIEI", "AEIEI", "IIEI", "EI"], key=lambda s: s[::-1])
    assert len(list(C.best_edits(endings))) == 4
    assert len(made) == len({s[i:] for s in endings for i in range(len(s))})

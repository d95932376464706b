"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. The cheapest edits that make one sound depend only on the roles and
faults of its turns, its signature. Conversations that end alike share the rest of the
way: signatures are sorted from their ends, so each common ending is one node of an
automaton, and its cost and best edits are found once for all conversations and every
state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flightrisk.llm.text import NOT_SPACE
from flightrisk.sources.store import TableStore

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
FAULTS = ("none", "blank", "duplicate", "truncated")
ROLES = "sua"
# States of the grammar: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after the user or assistant turn that a state asks for.
WANTED = (USER, USER, ASSISTANT, USER)
_NEVER = (1 << 60, "~")
_FACTS = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"

Node = tuple[tuple[int, str], ...]


def _with_inserts(best: list[tuple[int, str]]) -> Node:
    """Best (cost, edit) per state when turns may also be inserted first."""
    def insert(after: tuple[int, str]) -> tuple[int, str]:
        return INSERT + after[0], "I"

    user, assistant = min(best[USER], insert(best[ASSISTANT])), min(best[ASSISTANT], insert(best[USER]))
    return min(best[START], insert(user)), min(best[SYSTEM], insert(user)), user, assistant


END: Node = _with_inserts([(0, ""), _NEVER, _NEVER, (0, "")])


def _after_keeping(state: int, role: str) -> int | None:
    """State after a turn kept as it is, None if it may not stand there."""
    if role == "s":
        return SYSTEM if state == START else None
    return WANTED[state] if role == ("a" if state == USER else "u") else None


def before(node: Node, role: str, fault: str) -> Node:
    """The node of an ending with one more turn in front of it. Equal costs take the first letter."""
    best = []
    for state in range(4):
        edits = [(DELETE + node[state][0], "D")]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            kept = _after_keeping(state, role)
            if kept is not None:
                edits.append((extra + node[kept][0], "K"))
            edits.append((REROLE + extra + node[WANTED[state]][0], "R"))
        best.append(min(edits))
    return _with_inserts(best)


def _symbol(letter: str) -> tuple[str, str]:
    at = ord(letter) - 65
    return (ROLES + "?")[at // 4], FAULTS[at % 4]


def best_edits(signatures: Iterable[str]) -> Iterator[tuple]:
    """``(signature, blank, duplicate, truncated, illegal, cost, audit)`` of signatures sorted from their ends.

    Only the nodes of the current signature are held; the next one goes on from the ending
    that both share.
    """
    path, last = [END], ""
    for signature in signatures:
        turns = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(turns, last)) if a != b), min(len(turns), len(last)))
        del path[shared + 1:]
        for letter in turns[shared:]:
            path.append(before(path[-1], *_symbol(letter)))
        last = turns

        symbols = [_symbol(letter) for letter in signature]
        edits, state, at = [], START, 0
        while edit := path[len(turns) - at][state][1]:
            edits.append(edit)
            if edit in "IR":
                state = WANTED[state]
            elif edit == "K":
                state = _after_keeping(state, symbols[at][0])
            at += edit != "I"
        roles = [role for role, _ in symbols]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        faults = [fault for _, fault in symbols]
        yield signature, *(faults.count(f) for f in FAULTS[1:]), illegal, path[-1][START][0], "".join(edits)


def apply_edits(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired ``(role, text)`` turns of a conversation."""
    turns, state = iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = _after_keeping(state, role[:1])
        else:
            state = WANTED[state]
            role = "assistant" if state == ASSISTANT else "user"
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1024)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts read as one space, and the columns that order them within a turn number."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 16).alias("opening"),
        F.xxhash64(role, text).alias("digest"), F.xxhash64(text, role).alias("digest2"), text.alias("text"))


_ORDER = ("turn", "role", "opening", "digest", "digest2")


def signatures(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, signature``: one letter for the role and first fault of every turn.

    ``gaps`` counts the turn numbers missing between the first and the last. Digests stand for
    the texts, so these are not shuffled.
    """
    def fault(repeated: Column) -> Column:
        return F.when(F.col("is_blank"), 1).when(repeated, 2).when(F.col("is_cut"), 3).otherwise(0)

    blank = ~F.col("text").rlike(NOT_SPACE)
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    slim = _in_order(turns).withColumns({"is_blank": blank, "is_cut": cut}).drop("text").repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "digest", "digest2").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    letters = slim.withColumn("nth", nth).sortWithinPartitions("conv_id", *_ORDER, "nth").select(
        "conv_id", "turn", (65 + 4 * role + fault(F.col("nth") > 1)).cast("int").alias("letter"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one_each() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                signature, first, last, different = bytearray(), None, None, 0
                for _, turn, letter in rows:
                    signature.append(letter)
                    if turn is not None and turn != last:
                        first, last, different = turn if first is None else first, turn, different + 1
                yield conv, 0 if first is None else last - first + 1 - different, signature.decode()

        return _batches(one_each(), pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("signature", pa.string())]))

    return letters.mapInArrow(join, "conv_id bigint, gaps bigint, signature string")


def _solve(different: DataFrame) -> DataFrame:
    """Faults, cost and edits of each different signature."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("known", pa.string()), *((c.split()[0], pa.int64()) for c in _FACTS.split(", ")[:-1]), ("audit", pa.string())])
        return _batches(best_edits(signature for signature, in _rows(batches)), schema)

    ending = F.reverse("signature")
    return different.repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(solve, f"known string, {_FACTS}")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts count as one space, turns
    without a number come first, and turns that share a number follow role and text. A turn's
    first fault counts: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (no full stop, exclamation or question mark at its end). ``illegal`` counts
    neighbours that may not follow each other. ``audit`` has one letter for each edit: K keep,
    R change the role, D delete, I insert an empty turn. ``repaired_sha256`` digests the repaired
    ``role:text`` lines.

    Turns pass through in order and are never gathered, so a conversation may be of any length;
    its digest can only be made in one task.
    """
    store = TableStore(turns.sparkSession)
    read = store.write_and_read(signatures(turns), "llm/signatures")
    solved = store.write_and_read(_solve(read.select("signature").distinct()), "llm/signature_edits")
    facts = read.join(solved, F.col("signature") == F.col("known"))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    # Each conversation's edits travel as a row that sorts before its turns.
    edits = facts.select("conv_id", F.lit(0).alias("is_turn"), F.struct(*names).alias("facts"))
    texts = _in_order(turns).withColumn("is_turn", F.lit(1))
    both = edits.unionByName(texts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", *_ORDER).select("conv_id", "facts", "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one_each() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                found = next(rows)[1]
                made, gap = sha256(), b""
                for role, text in apply_edits(found["audit"], ((role, text) for _, _, role, text in rows)):
                    made.update(gap + f"{role}:{text}".encode())
                    gap = b"\n"
                yield conv, *(found[n] for n in names), made.hexdigest()

        return _batches(one_each(), pa.schema([
            ("conv_id", pa.int64()), *((n, pa.int64()) for n in names[:-1]), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    return both.mapInArrow(digest, f"conv_id bigint, gaps bigint, {_FACTS}, repaired_sha256 string")

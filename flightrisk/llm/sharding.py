"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Rows hash to slots of a ring and belong to the next virtual node clockwise.
Every shard has room for an equal number of rows; rows that find their shard full
continue clockwise to the next one with room. Counts therefore differ by at most
one, while most rows stay with the shard that their hash names, so few move when
the number of shards changes.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.text import spread_sums


def ring_owners(shards: int, nodes: int, slots: int) -> list[int]:
    """The shard owning each slot: that of the next virtual node clockwise."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            at = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % slots
            while at in taken:
                at = (at + 1) % slots
            taken[at] = shard
    owners, owner = [0] * slots, taken[min(taken)]
    for slot in reversed(range(slots)):
        owner = taken.get(slot, owner)
        owners[slot] = owner
    return owners


def fill_ring(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal the rows of every slot to shards: ``(slot, first row, shard, first place in the shard)``.

    A slot's rows first fill what room its own shard has left, in ring order. The
    rest continue clockwise, skipping full shards.
    """
    total, slots = sum(counts), len(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, pieces, overflow = [0] * shards, [], []

    def put(slot: int, first: int, shard: int, rows: int) -> int:
        fits = min(rows, room[shard] - used[shard])
        if fits:
            pieces.append((slot, first, shard, used[shard]))
            used[shard] += fits
        return fits

    for slot, rows in enumerate(counts):
        fits = put(slot, 0, owners[slot], rows)
        if fits < rows:
            overflow.append((slot, fits, rows - fits))
    for slot, first, rows in overflow:
        at = slot
        while rows:
            at = (at + 1) % slots
            fits = put(slot, first, owners[at], rows)
            first, rows = first + fits, rows - fits
    return pieces


def assign_shards(
    rows: DataFrame, shards: int = 40, key: str = "doc_id", ties: tuple[str, ...] = (), nodes: int = 32, slots: int = 8192
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard.

    The driver sees one count for each of ``slots`` ring slots, whatever the size of
    the data, and plans the overflow from these. ``ties`` names columns that tell
    rows of equal key apart; wholly equal rows are interchangeable. A null key
    hashes like any other value. Columns named shard or slot are replaced.
    """
    slots = max(slots, 4 * shards * nodes)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    spot = F.xxhash64(F.lit("ring"), key)
    placed = rows.select(
        F.struct(*kept).alias("row"), F.struct(key, *ties).alias("tie"), spot.alias("spot"),
        F.pmod(spot, F.lit(slots)).cast("int").alias("ring"))
    counts = [0] * slots
    for r in rows.select(F.pmod(spot, F.lit(slots)).cast("int").alias("ring")).groupBy("ring").count().collect():
        counts[r["ring"]] = r["count"]
    pieces = fill_ring(counts, ring_owners(shards, nodes, slots), shards)
    ends: dict[int, list[int]] = {}
    for slot, first, _, _ in pieces:
        ends.setdefault(slot, []).append(first)
    nexts = {(s, a): b for s, firsts in ends.items() for a, b in zip(sorted(firsts), sorted(firsts)[1:] + [counts[s]])}
    plan = [[s, a, nexts[s, a], shard, base] for s, a, shard, base in pieces]
    spark = rows.sparkSession
    table = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(plan)), "array<array<bigint>>")).alias("p")).select(
        *(F.col("p")[i].alias(name) for i, name in enumerate(("at", "first", "end", "shard", "base"))))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("ring").orderBy("spot", "tie")) - 1)
    here = (F.col("ring") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(table), here).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def order_slots(sharded: DataFrame, time: str, ties: tuple[str, ...], cells: int = 64) -> DataFrame:
    """Number the places of every shard anew, in the order of ``time`` (0 to 1) and then ``ties``.

    Each shard's rows are sorted in ``cells`` parts of the time, so no task sorts a whole shard.
    """
    spot = ((F.least(F.col(time), F.lit(1 - 2.0**-50)) - 0.5) * 2.0**64).cast("long")
    rows = sharded.drop("slot").withColumn("_spot", spot).withColumn("_one", F.lit(1).cast("long"))
    return spread_sums(rows, "shard", ["_spot", *ties], "_one", cells, "slot").drop("_spot", "_one")

"""Join helpers: broadcast only a side whose size has been checked."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows that one task may sort or hash, whatever the size of the tables.
ROWS_PER_PARTITION = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the planner falls back to a shuffle join (and adaptive
    execution can still switch to a broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is fixed by construction (a grid, a few
    categories, one row per model), not by the data volume."""
    return F.broadcast(df)


def partitions_for(*tables: DataFrame) -> int:
    """Partitions that hold the rows of ``tables`` together, ``ROWS_PER_PARTITION`` in each."""
    return partitions_of(sum(t.count() for t in tables))


def partitions_of(rows: int) -> int:
    """Partitions that hold ``rows`` rows, ``ROWS_PER_PARTITION`` in each."""
    return max(1, math.ceil(rows / ROWS_PER_PARTITION))


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partition an input by ``keys`` over ``spark.sql.shuffle.partitions``
    tasks, or ``at_least`` so many, before a step that expands each row many times
    or needs much memory for it.

    An explicit partition count is not coalesced by adaptive execution, so
    the expansion runs in parallel; a later aggregate on the same keys reuses
    this partitioning instead of shuffling the expanded rows.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, at_least), *keys)

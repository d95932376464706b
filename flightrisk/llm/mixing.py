"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight schedule over training time 0 to 1, given at evenly
spaced knots and linear between them. The integral of the schedule sets how many
words the source supplies in all, and inverting its running integral tells
when in training each document is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.text import count_words, spread_sums
from flightrisk.sources.store import TableStore

#: Schedules dealt to the sources in turn; their mean weights are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))
MAX_REPEATS = 2


def _mean_weight(schedule: tuple[float, ...]) -> float:
    return sum(a + b for a, b in zip(schedule, schedule[1:])) / 2 / (len(schedule) - 1)


def source_targets(sizes: DataFrame, schedules=SCHEDULES, total_share: float = 1.5) -> DataFrame:
    """Words each source supplies: ``source, source_size, target, turn``.

    The mix takes ``total_share`` times all words, split by mean weight. No target
    exceeds twice its source's size; what a capped source leaves is shared again
    among the others by weight. Filling sources in the order in which they reach
    their cap settles this in one pass of running sums over one row per source.
    Sources are ordered by code point, a null source last.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(schedules)))
    weight = F.element_at(F.array(*(F.lit(_mean_weight(s)) for s in schedules)), F.col("turn") + 1)
    rated = per_source.withColumn("turn", turn.cast("int")).withColumn("weight", weight).withColumn(
        "cap", MAX_REPEATS * F.col("source_size").cast("double")).withColumn("fills_at", F.col("cap") / F.col("weight"))
    fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), fill.rowsBetween(Window.unboundedPreceding, -1)
    left = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rated = rated.withColumn("level", level).withColumn("capped", F.col("level") >= F.col("fills_at"))
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(every)
    return rated.withColumn("shared", shared).select(
        "source", "source_size", "turn",
        F.when(F.col("capped"), F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def _time_of(demand: Column, turn: Column, schedules) -> Column:
    """Training time at which a source has supplied the share ``demand`` of its target."""
    out = None
    for i, knots in enumerate(schedules):
        step, done, at = 1.0 / (len(knots) - 1), 0.0, F.lit(1.0)
        whole, pieces = _mean_weight(knots), []
        for k, (a, b) in enumerate(zip(knots, knots[1:])):
            area = (a + b) / 2 * step
            pieces.append((done, done + area, k, a, (b - a) / step))
            done += area
        for low, high, k, a, slope in reversed(pieces):
            rest = F.greatest(demand * whole - low, F.lit(0.0))
            inside = k * step + 2 * rest / (a + F.sqrt(F.greatest(a * a + 2 * slope * rest, F.lit(0.0))))
            at = F.when((demand * whole <= high) & (rest > 0), inside).when(demand * whole <= low, F.lit(k * step)).otherwise(at)
        out = F.when(turn == i, at) if out is None else out.when(turn == i, at)
    return F.least(out, F.lit(1.0))


def mix(sizes: DataFrame, targets: DataFrame, schedules=SCHEDULES, seed: int = 17, cells: int = 256) -> DataFrame:
    """How often and when the mix reads each document.

    ``sizes`` has doc_id, source, size and ``tie`` (any value that tells rows of one
    doc_id apart), and may have more. Returns these with source_size, target, ``taken`` (size times
    the number of readings, 0 to 2), ``position`` and ``repeat_position`` (training
    times of the readings, null without one). Documents of a source come in a
    seeded hash order, and one is read when the middle of its words lies within the
    target, so a source misses its target by at most half a document. Documents
    without words are never read.
    """
    order = sizes.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
    placed = spread_sums(order, "source", ["_order", "doc_id", "tie"], "size", cells, "_start")
    known = targets.withColumnRenamed("source", "_source")
    placed = placed.join(known, placed["source"].eqNullSafe(known["_source"]))
    middle = F.col("_start") + F.col("size") / 2
    first, second = middle, F.col("source_size") + middle
    read = lambda at: (F.col("size") > 0) & (at < F.col("target"))
    time = lambda at: F.when(read(at), _time_of(F.try_divide(at, F.col("target")), F.col("turn"), schedules))
    return placed.select(
        *sizes.columns, "source_size", "target",
        (F.col("size") * (read(first).cast("long") + read(second).cast("long"))).alias("taken"),
        time(first).alias("position"), time(second).alias("repeat_position"))


def in_training_order(docs: DataFrame, time: str | None = None) -> DataFrame:
    """The documents as training reads them: sorted by position, repeated ones twice, unread ones left out.

    ``time`` names a column to add with the training time, 0 to 1, of each reading.
    """
    rows = docs.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"),
        F.struct(*docs.columns).alias("row"))
    targets = source_targets(TableStore(docs.sparkSession).write_and_read(rows.select("source", "size"), "llm/sizes"))
    mixed = mix(rows, targets)
    readings = F.explode(F.array_compact(F.array("position", "repeat_position")))
    return mixed.select("row", "doc_id", readings.alias("at")).orderBy("at", "doc_id").select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != time), *([] if time is None else [F.col("at").alias(time)]))


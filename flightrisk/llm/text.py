"""Word splitting and small expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def spread_sums(df: DataFrame, group: str, order: list[str], value: str, cells: int, start: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the group's earlier rows in ``order``.

    ``order[0]`` must be an evenly spread bigint hash. Its range is cut into
    ``cells`` equal parts; the totals of the parts give each part its offset, and
    only the rows of one part are sorted together, so a group that holds most of
    the rows is still spread over many tasks.
    """
    cell = F.floor((F.col(order[0]) / F.lit(2.0**64) + 0.5) * cells).cast("int")
    df = df.withColumn("_cell", F.least(cell, F.lit(cells - 1)))
    totals = df.groupBy(group, "_cell").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_cell").alias("_part"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    earlier = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(offsets, df[group].eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_part")))
    return joined.withColumn(
        start, F.col("_offset") + F.coalesce(F.sum(value).over(earlier), F.lit(0))
    ).drop("_cell", "_group", "_part", "_offset")

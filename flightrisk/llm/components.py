"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.sources.store import TableStore


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each linked node; the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are
    hung on its smallest neighbour, then its smaller ones are. Long chains shrink
    by a factor each round. Each round is written to the shared table store, so
    the plan stays short and a lost executor costs one round at most. Links with
    a null end and links of a node with itself are ignored.
    """
    store = TableStore(links.sparkSession)
    write = lambda df: store.write_and_read(df.where("a > b").distinct(), "llm/links")
    links = write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null"))
    before, state = None, _state(links)
    while state[0] and state != before:
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = write(small.union(least.select("a", F.col("m").alias("b"))))
        state = _state(links)
    found = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return found.union(links.select("b", "b").distinct())

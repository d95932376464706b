"""Keyed tables that streams keep up to date, one touched partition at a time.

A table is a series of versions in the table store. Each version holds only
the partitions that one delivery touched, merged with what was there before,
and readers take the newest complete copy of every partition. A merge keeps
one row per key by a rule that does not depend on order, so a delivery that
is merged again after a failure changes nothing, and no file is ever replaced
under a reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.store import TableStore, list_children

PART = "part"


def partition_paths(store: TableStore, table: str) -> dict[str, str]:
    """Folder of the newest complete copy of each partition, by folder name."""
    found: dict[str, str] = {}
    for version in store.complete_versions(table):
        for path, is_dir, _ in list_children(store.spark, version):
            if is_dir:
                found.setdefault(path.rsplit("/", 1)[-1], path)
    return found


def read_table(store: TableStore, table: str, schema: StructType) -> DataFrame:
    """The merged table as it stands; empty before the first delivery."""
    paths = partition_paths(store, table).values()
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def merge_delivery(
    store: TableStore, table: str, delivery: DataFrame, keep: Callable[[DataFrame], DataFrame], part: Column
) -> None:
    """Merge ``delivery`` into ``table``.

    ``keep`` reduces rows to one per key, whatever their order. ``part`` is an
    expression over the key that deals rows to partitions. Only partitions
    with delivered rows are read and written again; large ones are split over
    several tasks.
    """

    def write(rows: DataFrame, name: str) -> str:
        dealt = keep(rows).withColumn(PART, part).hint("rebalance", PART)
        return store.write(dealt, name, partition_by=[PART])

    schema = delivery.schema
    fresh = write(delivery, f"{table}_delivered")
    new = {path.rsplit("/", 1)[-1]: path for path, is_dir, _ in list_children(store.spark, fresh) if is_dir}
    if not new:
        return
    known = partition_paths(store, table)
    old = [known[name] for name in new if name in known]
    write(store.spark.read.schema(schema).parquet(*new.values(), *old), table)


def merge_stream(
    stream: DataFrame, root: str, table: str, keep: Callable[[DataFrame], DataFrame], part: Column
) -> StreamingQuery:
    """Merge everything that has arrived since the last call into ``table``
    under the store folder ``root``, then stop. Progress is kept beside the table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_delivery(TableStore(batch.sparkSession, root), table, batch, keep, part)

    writer = stream.writeStream.foreachBatch(merge).trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{root}/{table}_progress").start()

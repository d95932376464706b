"""Versioned table store under a shared folder.

Stage tables and reports are written as a new version folder on every run and
readers take the newest complete version, so a run "replaces" a table
without deleting what an earlier run wrote. The root is the session setting
``spark.flightrisk.store.dir`` or else the cluster's ``spark.checkpoint.dir``;
only a local session without either gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.flightrisk.store.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(path, is_directory, total bytes) of each entry directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        size = int(fs.getContentSummary(child).getLength()) if st.isDirectory() else int(st.getLen())
        out.append((child.toString(), bool(st.isDirectory()), size))
    return out


def store_root(spark: SparkSession) -> str:
    """Shared root folder of the store, taken from the session settings."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/flightrisk"
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {STORE_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="flightrisk-")
    spark.sparkContext.setCheckpointDir(local + "/checkpoints")
    spark.conf.set(STORE_CONF, local + "/store")
    return local + "/store"


class TableStore:
    """Write and read named tables as immutable, time-ordered versions."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str) -> str:
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return f"{self.table_dir(name)}/{version}"

    def complete_versions(self, name: str) -> Iterator[str]:
        """Version folders that finished writing, newest first."""
        versions = [
            p for p, is_dir, _ in list_children(self.spark, self.table_dir(name))
            if is_dir and p.rsplit("/", 1)[-1].startswith("v")
        ]
        for p in sorted(versions, reverse=True):
            if path_exists(self.spark, p + "/_SUCCESS"):
                yield p

    def latest_path(self, name: str) -> str | None:
        """Newest version folder that finished writing, or None."""
        return next(self.complete_versions(name), None)

    def write(
        self,
        df: DataFrame,
        name: str,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        single_file: bool = False,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and return its path.

        ``single_file`` coalesces to one task; use it only for small reports.
        """
        path = self.new_version_path(name)
        out = df.coalesce(1) if single_file else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False
            ).csv(path)
        else:
            writer.format(fmt).save(path)
        return path

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no stored version of table {name!r} under {self.root}")
        reader = self.spark.read
        if fmt == "csv":
            return reader.option("header", True).option("inferSchema", True).csv(path)
        return reader.format(fmt).load(path)

    def write_and_read(self, df: DataFrame, name: str, **kwargs) -> DataFrame:
        """Write a new version and return it read back, which cuts the lineage."""
        path = self.write(df, name, **kwargs)
        fmt = kwargs.get("fmt", "parquet")
        reader = self.spark.read
        if fmt == "csv":
            return reader.option("header", True).option("inferSchema", True).csv(path)
        return reader.format(fmt).load(path)

"""Crash-safe table versions and append batches on plain Parquet folders.

All layouts write the data first and a *ledger* (what the version or batch
covers) last; a version or batch exists only once its ledger's ``_SUCCESS``
marker is there.  A run that stops part-way leaves an uncommitted folder that
readers ignore and the next run overwrites, so applying the same input twice,
or retrying after a failure, never doubles rows.

* :class:`VersionedTable` keeps whole snapshots ``v=<n>/table`` with a
  cumulative ledger ``v=<n>/ledger`` (for merges that rewrite the table).
* :class:`TableSet` keeps several tables that grow together, one folder
  ``data/run=<n>`` for each run with a ledger ``ledger/run=<n>`` that makes all
  its parts visible at once.
* :class:`BatchLog` keeps appended batches ``data/batch=<n>`` with per-batch
  ledgers ``ledger/batch=<n>`` (for append-only loads).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at `path`, or None while nothing exists there; a damaged table still raises.

    With the declared `schema` (partition columns included), a folder that holds
    no rows yet, such as after an empty or interrupted first write, is an empty table.
    """
    fs, p = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else None


def _committed_numbers(spark: SparkSession, parent: str, prefix: str, marker_sub: str) -> list[int]:
    """Numbers n of ``parent/<prefix>=n`` folders whose ``marker_sub/_SUCCESS`` exists."""
    fs, p = _fs(spark, parent)
    if not fs.exists(p):
        return []
    out = []
    pattern = re.compile(rf"^{prefix}=(\d+)$")
    for status in fs.listStatus(p):
        m = pattern.match(status.getPath().getName())
        if not m:
            continue
        marker_parent = status.getPath().toString() + (f"/{marker_sub}" if marker_sub else "")
        mfs, mp = _fs(spark, marker_parent + "/_SUCCESS")
        if mfs.exists(mp):
            out.append(int(m.group(1)))
    return sorted(out)


class VersionedTable:
    """Snapshots of a table, each with the ledger of inputs it includes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def latest_version(self) -> int | None:
        versions = _committed_numbers(self.spark, self.root, "v", "ledger")
        return versions[-1] if versions else None

    def read(self) -> tuple[DataFrame, DataFrame] | None:
        """(table, ledger) of the latest committed version, or None before the first commit."""
        v = self.latest_version()
        if v is None:
            return None
        base = f"{self.root}/v={v}"
        return self.spark.read.parquet(f"{base}/table"), self.spark.read.parquet(f"{base}/ledger")

    def commit(self, table: DataFrame, ledger: DataFrame) -> int:
        """Writes the next version: table first, then the ledger that commits it."""
        v = (self.latest_version() or 0) + 1
        base = f"{self.root}/v={v}"
        table.write.mode("overwrite").parquet(f"{base}/table")
        ledger.write.mode("overwrite").parquet(f"{base}/ledger")
        return v


class BatchLog:
    """Append-only batches, each with the ledger of inputs it loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def committed(self) -> list[int]:
        return _committed_numbers(self.spark, f"{self.root}/ledger", "batch", "")

    def ledger(self, schema: StructType) -> DataFrame:
        """All committed ledger rows (empty with `schema` before the first batch)."""
        ids = self.committed()
        if not ids:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/ledger/batch={i}" for i in ids]
        return self.spark.read.schema(schema).parquet(*paths)

    def data(self, schema: StructType) -> DataFrame:
        """All rows of committed batches."""
        ids = self.committed()
        if not ids:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/data/batch={i}" for i in ids]
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, data: DataFrame, ledger: DataFrame) -> int:
        """Writes the next batch (data, then the ledger that commits it); returns its number."""
        ids = self.committed()
        n = (ids[-1] if ids else 0) + 1
        data.write.mode("overwrite").parquet(f"{self.root}/data/batch={n}")
        ledger.write.mode("overwrite").parquet(f"{self.root}/ledger/batch={n}")
        return n


class TableSet:
    """Several tables that one run changes together: each run adds a part to every table, or a new snapshot of it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def runs(self) -> list[int]:
        return _committed_numbers(self.spark, f"{self.root}/ledger", "run", "")

    def ledger(self) -> DataFrame | None:
        """The ledger rows of all committed runs, or None before the first."""
        runs = self.runs()
        return self.spark.read.parquet(*[f"{self.root}/ledger/run={n}" for n in runs]) if runs else None

    def all(self, table: str) -> DataFrame | None:
        """The parts that all committed runs added to `table`, or None before the first."""
        return self._read(table, self.runs())

    def latest(self, table: str) -> DataFrame | None:
        """The snapshot of `table` that the last committed run wrote, or None before the first."""
        return self._read(table, self.runs()[-1:])

    def _read(self, table: str, runs: list[int]) -> DataFrame | None:
        parts = [f"{self.root}/data/run={n}/{table}" for n in runs]
        return self.spark.read.parquet(*parts) if parts else None

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Writes the next run's part of `table` and reads it back; nobody else sees it before `commit`."""
        path = f"{self.root}/data/run={(self.runs() or [0])[-1] + 1}/{table}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, ledger: DataFrame) -> None:
        """Makes everything written since the last commit visible at once."""
        ledger.write.mode("overwrite").parquet(f"{self.root}/ledger/run={(self.runs() or [0])[-1] + 1}")

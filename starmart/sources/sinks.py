"""Writers for result tables: Parquet folders and JDBC tables, both replacing the previous table.

:class:`ParquetTables` and :class:`DatabaseTables` are two places for a set of
tables with the same two methods, so a load need not know where it writes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from starmart.sources.jdbc import read_jdbc


def write_parquet(df: DataFrame, folder: str, table: str) -> str:
    """Replaces ``<folder>/<table>`` with `df` as Parquet; returns the table's path."""
    path = os.path.join(folder, table)
    df.write.mode("overwrite").parquet(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Replaces a database table over JDBC.  Pass credentials, driver, batchsize or numPartitions in `options`."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


class Tables(Protocol):
    """A place that holds tables by name."""

    def write(self, df: DataFrame, table: str) -> None:
        """Replaces the table by `df`."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table as it was last written."""


@dataclass(frozen=True)
class ParquetTables:
    """Tables as Parquet folders under `folder`."""

    folder: str

    def write(self, df: DataFrame, table: str) -> None:
        write_parquet(df, self.folder, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(os.path.join(self.folder, table))


@dataclass(frozen=True)
class DatabaseTables:
    """Tables of a relational database; nested columns are kept there as JSON text."""

    url: str
    options: dict[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, table: str) -> None:
        nested = {f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))}
        write_jdbc(df.select(*[F.to_json(c).alias(c) if c in nested else c for c in df.columns]), self.url, table, self.options)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_jdbc(spark, self.url, table, self.options)

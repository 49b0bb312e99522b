"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PARSE_PARTITIONS = "starmart.parse.partitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table `name` from `tables_dir`; filters and projections are pushed into the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """`df` dealt over as many partitions as the setting ``starmart.parse.partitions`` says; unset, `df` as it is.

    Parsing landed lines is CPU-bound and runs in the scan stage.  Set this only for
    a table with fewer row groups than there are cores, since it shuffles every line.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df

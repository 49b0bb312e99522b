"""JDBC table scans.  The caller supplies the connection options; nothing is hard-coded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    partitioning: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Reads a whole table with the database's schema.

    `partitioning` is (column, lower_bound, upper_bound, num_partitions) and
    splits the scan into parallel range queries; without it one task reads the
    table, which only suits small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partitioning:
        column, lower, upper, n = partitioning
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(n))
        )
    return reader.load()

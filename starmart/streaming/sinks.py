"""An update log: each micro-batch's changed rows written to their own folder.

``foreachBatch`` may run a batch again after a failure; writing batch `n` to
``batch=<n>`` with overwrite makes that retry replace, not add.  The current
table is, per key, the row of the highest committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(out: str):
    """A ``foreachBatch`` function appending each batch's rows under ``out/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Per key, the row from the latest batch of an update log."""
    rows = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")

"""Deterministic surrogate keys that scale.

``monotonically_increasing_id`` depends on partitioning, so two evaluations of
the same dimension can disagree.  Here a row's key depends only on its values:

* rows are spread over ``buckets`` buckets by a hash of all their columns;
* within a bucket, rows are numbered by (hash, then every column, NULLs first),
  which is a total order because the rows are distinct;
* key = (number - 1) * buckets + bucket.

The window is partitioned by bucket, so no task ever holds more than its share
of the distinct rows and nothing passes through a single partition.  Keys are
unique and non-negative, repeat for the same input, and are about as dense as
the table is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def with_surrogate_key(df: DataFrame, name: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds a unique, deterministic, non-negative bigint key `name` to distinct rows of `df`."""
    cols = df.columns
    h = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    keyed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy("_b").orderBy(*order)
    key = (F.row_number().over(w) - 1).cast("bigint") * buckets + F.col("_b")
    return keyed.withColumn(name, key).drop("_h", "_b")

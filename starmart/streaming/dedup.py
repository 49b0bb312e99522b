"""Removing resent reviews from the landing stream.

Reviews are copies when user_id, gmap_id and review_time are all equal and
non-NULL; of each group only the first arrival, by (landed_at, path, line_no),
is kept, and reviews with any of the three NULL pass through.

Each micro-batch is handled in ``foreachBatch`` with plain DataFrame
operations:

* within the batch, each key's earliest arrival is chosen with ``min_by``,
  a partial-then-final aggregation, so a key with a great many copies is
  combined on the map side rather than sent whole to one task;
* keys already seen in earlier batches are removed with an anti-join against
  the key store.  Copies share their review time, so the store is partitioned
  by the month of review time and a batch reads only the months it holds;
* the kept rows and the batch's new keys are written to ``batch=<id>``
  folders, overwritten if Spark retries the batch, and the key store is read
  only for batches before the current one, so a retry sees what the first
  attempt saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators import normalize
from starmart.operators.versioned import read_if_written

MONTH_MS = 30 * 86_400_000
KEY = ["user_id", "gmap_id", "review_time"]
KEY_SCHEMA = "user_id string, gmap_id string, review_time bigint, batch bigint, month bigint"
# A month's new keys are written by several tasks, since most reviews of a batch share a month.
KEY_PARTS = 16
ROW_COLUMNS = normalize.REVIEW_COLUMNS


def _month() -> Column:
    """Thirty-day span of the review time, also for times outside the calendar."""
    return F.floor(F.col("review_time") / MONTH_MS)


def _has_key() -> Column:
    return F.col("user_id").isNotNull() & F.col("gmap_id").isNotNull() & F.col("review_time").isNotNull()


def _first_arrivals(reviews: DataFrame, columns: list[str], *more: Column) -> DataFrame:
    return reviews.groupBy(*KEY, *more).agg(F.min_by(F.struct(*columns), F.struct("landed_at", "path", "line_no")).alias("r")).select("r.*")


def without_copies(reviews: DataFrame) -> DataFrame:
    """The reviews that the stream would keep of a whole table with landed_at, which is read once."""
    # A review without a whole key is a group of its own.
    return _first_arrivals(reviews, ROW_COLUMNS, F.when(~_has_key(), F.monotonically_increasing_id()).alias("alone"))


def dedup_batch(batch: DataFrame, batch_id: int, out: str, columns: list[str] = ROW_COLUMNS) -> None:
    """Keeps `columns` of the first arrival of every key in one micro-batch of reviews and records the new keys."""
    spark = batch.sparkSession
    reviews = batch.persist()
    has_key = _has_key()
    firsts = _first_arrivals(reviews.where(has_key), columns)
    seen = read_if_written(spark, f"{out}/keys", KEY_SCHEMA)
    if seen is not None:
        months = [r.month for r in reviews.where(has_key).select(_month().alias("month")).distinct().collect()]
        firsts = firsts.join(seen.where((F.col("batch") < batch_id) & F.col("month").isin(months)).select(*KEY), KEY, "left_anti")
    firsts = firsts.persist()
    kept = firsts.unionByName(reviews.where(~has_key).select(*columns))
    kept.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
    keys = firsts.select(*KEY, _month().alias("month"))
    keys.repartition("month", F.pmod(F.xxhash64(*KEY), F.lit(KEY_PARTS))).write.mode("overwrite").partitionBy("month").parquet(f"{out}/keys/batch={batch_id}")
    firsts.unpersist()
    reviews.unpersist()


def start_dedup(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Starts the dedup job over a stream of landed lines; kept reviews go to ``out/rows``."""
    reviews = normalize.normalize_reviews(lines, context=True).select(*ROW_COLUMNS, "landed_at")
    w = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: dedup_batch(df, batch_id, out)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    """The kept reviews of all batches."""
    return spark.read.parquet(f"{out}/rows").select(*ROW_COLUMNS)

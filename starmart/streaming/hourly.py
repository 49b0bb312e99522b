"""Hourly review counts by review time, with a one-day watermark on the landing stream.

The watermark at arrival instant T is the greatest review time among reviews
that landed strictly before T, minus one day; a review below the watermark when
it lands is dropped, the others count in the UTC hour holding their review
time.

Spark's built-in watermark moves only between micro-batches and its windowed
aggregation drops a row only once the row's whole window is closed, so both
would keep reviews that the rule drops.  The job therefore applies the rule in
``foreachBatch``:

* the state carried between batches is the greatest review time of every
  arrival instant, so two batches may share an instant;
* running maxima, first over days and then over the instants of each day, give
  every instant the greatest review time landed before it;
* the batch's surviving reviews are counted per hour and written, with its
  maxima, to ``batch=<id>`` folders (overwritten if Spark retries the
  batch), so a restart neither loses nor repeats a batch.

A review time outside the calendar counts as no time.

The hourly table is the sum of the per-batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.calendar import in_calendar
from starmart.operators import normalize
from starmart.operators.versioned import read_if_written

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _watermarks(maxima: DataFrame, delay_ms: int) -> DataFrame:
    """(landed_at, _watermark) from the greatest review time of every arrival instant."""
    day = F.to_date("landed_at").alias("day")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per day is few enough for the one task of this window.
    days = maxima.groupBy(day).agg(F.max("max_time").alias("m")).select("day", F.max("m").over(before(Window.orderBy("day"))).alias("_earlier"))
    within = F.max("max_time").over(before(Window.partitionBy("day").orderBy("landed_at")))
    placed = maxima.withColumn("day", day).withColumn("_within", within).join(days, "day")
    return placed.select("landed_at", (F.greatest("_earlier", "_within") - delay_ms).alias("_watermark"))


def count_batch(batch: DataFrame, batch_id: int, out: str, delay_ms: int = DAY_MS) -> None:
    """Applies the watermark rule to one micro-batch of reviews and writes its hourly counts and its maxima."""
    spark = batch.sparkSession
    reviews = batch.select("landed_at", in_calendar(F.col("review_time")).alias("review_time")).where("review_time IS NOT NULL").persist()
    own = reviews.groupBy("landed_at").agg(F.max("review_time").alias("max_time"))
    earlier = read_if_written(spark, f"{out}/max", "landed_at timestamp, max_time bigint, batch bigint")
    maxima = own
    if earlier is not None:
        every = own.unionByName(earlier.where(F.col("batch") < batch_id).select("landed_at", "max_time"))
        maxima = every.groupBy("landed_at").agg(F.max("max_time").alias("max_time"))
    kept = reviews.join(_watermarks(maxima, delay_ms), "landed_at").where(
        F.col("_watermark").isNull() | (F.col("review_time") >= F.col("_watermark"))
    )
    hour = F.timestamp_millis(F.floor(F.col("review_time") / HOUR_MS) * HOUR_MS).alias("window_start")
    kept.groupBy(hour).agg(F.count(F.lit(1)).alias("reviews")).write.mode("overwrite").parquet(
        f"{out}/counts/batch={batch_id}"
    )
    own.write.mode("overwrite").parquet(f"{out}/max/batch={batch_id}")
    reviews.unpersist()


def start_hourly_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Starts the hourly count job over a stream of landed lines."""
    reviews = normalize.normalize_reviews(lines, context=True).select("landed_at", "review_time")
    w = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: count_batch(df, batch_id, out)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final hourly counts: per hour, the sum of the per-batch counts."""
    counts = spark.read.parquet(f"{out}/counts").groupBy("window_start").agg(F.sum("reviews").alias("reviews"))
    return counts.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "reviews"
    )

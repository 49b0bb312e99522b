"""Reviews per state and landing day, kept current over the landing stream.

A file counts for the day it landed, however late the stream reads it.  The
counts live in Spark's state store and grow with states and days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators import normalize
from starmart.streaming.sinks import batch_writer, read_latest


def start_daily_volume(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Brings the counts under `out` up to date with every batch of landed `lines`."""
    reviews = normalize.normalize_reviews(lines, context=True)
    counts = reviews.groupBy(F.col("file_state").alias("state"), F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.max("landed_at").alias("last_landed_at")
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(batch_writer(out)).start()


def read_daily_volume(spark: SparkSession, out: str) -> DataFrame:
    """The counts after the last finished batch."""
    return read_latest(spark, out, ["state", "landing_date"]).select("state", "landing_date", "reviews", "last_landed_at")

"""Alerts on businesses whose third bad review in a row has landed.

Reviews count in order of arrival, resent ones once.  A run of bad reviews may
reach over files and micro-batches.  Within a batch every file is looked at on
its own first, so the reviews of a busy business are spread over its files; one
row for each file then says how long a run it passes on.  Between batches the
length of each business's open run is kept.  Both are written to ``batch=<id>``
folders and only earlier batches are read, so a repeated batch gives the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators import normalize
from starmart.operators.versioned import read_if_written
from starmart.streaming.dedup import KEY, dedup_batch

BAD = 2
RUN = 3
STATE_SCHEMA = "gmap_id string, open bigint, batch bigint"
FILE = ["gmap_id", "landed_at", "path"]


def alert_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Writes the alerts that one micro-batch of reviews raises, and the runs that it leaves open."""
    spark = batch.sparkSession
    # Texts and names play no part here, so they are neither parsed nor stored.
    rows = batch.select(*KEY, "rating", "landed_at", "path", "line_no")
    dedup_batch(rows, batch_id, f"{out}/dedup", rows.columns)
    kept = spark.read.schema(rows.schema).parquet(f"{out}/dedup/rows/batch={batch_id}")

    arrival = Window.partitionBy(*FILE).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        kept.where("gmap_id IS NOT NULL AND rating IS NOT NULL").select(*FILE, "line_no", (F.col("rating") <= BAD).alias("bad"))
        .withColumn("at", F.count(F.lit(1)).over(arrival))
        .withColumn("good", F.max(F.when(~F.col("bad"), F.col("at"))).over(arrival))
    )
    # What a file passes on: the bad reviews at its end, which add to an earlier run if it has no other review.
    files = placed.groupBy(*FILE).agg((F.max("at") - F.coalesce(F.max("good"), F.lit(0))).alias("tail"), F.max("good").isNotNull().alias("ends"))
    seen = read_if_written(spark, f"{out}/runs", STATE_SCHEMA)
    if seen is None:
        seen = spark.createDataFrame([], STATE_SCHEMA)
    earlier = seen.where(F.col("batch") < batch_id).groupBy("gmap_id").agg(F.max_by("open", "batch").alias("open"))
    order = Window.partitionBy("gmap_id").orderBy("landed_at", "path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    files = (
        files.join(earlier, "gmap_id", "left")
        .withColumn("sum", F.coalesce(F.sum("tail").over(before), F.lit(0)))
        .withColumn("since", F.max(F.when(F.col("ends"), F.col("sum"))).over(before))
        .withColumn("carried", F.col("sum") - F.coalesce("since", -F.col("open"), F.lit(0)))
        .select(*FILE, "carried", (F.col("tail") + F.when(F.col("ends"), 0).otherwise(F.col("carried"))).alias("open"))
    ).persist()
    length = F.col("at") - F.coalesce("good", -F.col("carried"))
    alerts = placed.join(files, FILE).where(F.col("bad") & (length == RUN))
    alerts.select("gmap_id", "path", "line_no", F.col("landed_at").alias("alerted_at")).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
    left = files.groupBy("gmap_id").agg(F.max_by("open", F.struct("landed_at", "path")).alias("open"))
    left.write.mode("overwrite").parquet(f"{out}/runs/batch={batch_id}")
    files.unpersist()


def start_alerts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Starts the alerts over a stream of landed lines; files must reach it in the order in which they landed."""
    reviews = normalize.normalize_reviews(lines, context=True)
    w = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, batch_id: alert_batch(df, batch_id, out))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts of all batches."""
    return spark.read.parquet(f"{out}/alerts").drop("batch")

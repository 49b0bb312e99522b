"""Continuous review ingest: normalised reviews and rejected lines, each to its own file sink.

Normalisation is stateless, so each micro-batch is parsed and typed exactly as
in batch mode.  Spark's file sink keeps a commit log beside the data, and the
checkpoint records which source files each batch read, so after a stop the job
resumes with the next unread file and no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators import normalize


def start_review_ingest(
    lines: DataFrame, reviews_out: str, rejects_out: str, checkpoint: str, available_now: bool = False
) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the two sinks over a stream of landed lines; returns both queries."""
    reviews = normalize.normalize_reviews(lines)
    rejects = normalize.rejected_lines(lines).where("entity = 'review'")
    queries = []
    for df, out, name in ((reviews, reviews_out, "reviews"), (rejects, rejects_out, "rejects")):
        w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.outputMode("append").start())
    return queries[0], queries[1]

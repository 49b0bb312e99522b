"""Line deduplication over levelled sorted runs of line hashes.

The index of lines seen so far is a few Parquet runs, each sorted by line hash.
A new batch of documents is merge-anti-joined with the runs: lines no run holds
get their owner from the batch, and lines already known only add to the count.
The batch's lines then become a run of their own.  Whenever a level has
collected enough runs they are compacted into one run of the next level, so a
batch meets few runs and a line is rewritten only once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.stored import stored
from starmart.llm.text import SPACE_CHARS, ascii_lower, digest, whole
from starmart.session import configure

BATCHES = 4
RUNS_PER_LEVEL = 3


class LineRuns:
    """Levelled runs of (key, docs, owner): a line's hash, documents holding it, and the document that keeps it."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (doc_id, key).  A line's owner is the largest doc_id of the first batch holding it."""
        # One row per line and document first: a line that most documents share never meets in one task.
        own = (
            lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
            .groupBy("key").agg(F.count("one").alias("docs"), F.max("doc_id").alias("owner"))
        )
        if self.runs:
            own = stored(own, "batch")
            known = reduce(DataFrame.unionByName, [run.select("key") for run in self.runs])
            fresh = own.join(known, "key", "left_anti")
            again = own.join(known, "key", "left_semi").withColumn("owner", F.lit(None).cast("bigint"))
            own = fresh.unionByName(again)
        self._write(own, 0)

    def _write(self, entries: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(entries.repartition("key").sortWithinPartitions("key"), f"run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        every = reduce(DataFrame.unionByName, runs)
        return every.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("owner").alias("owner"))

    def entries(self) -> DataFrame:
        """One row per line over all runs."""
        return self._merged(self.runs)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    """`docs` (doc_id, text) with ``kept``, the text without its repeated lines, ``n_lines`` and ``n_dropped``.

    Lines are compared without ASCII white space at their ends and with A-Z in
    lower case.  A line of at least `min_chars` characters held by at least
    `min_docs` documents stays only in the document with the largest doc_id,
    there with all its copies.  NULL text is one empty line.  Rows that repeat
    a doc_id count as one document; rows without doc_id keep all lines and
    count for none.  Other columns are ignored.
    """
    configure(docs.sparkSession)
    docs = docs.select("doc_id", whole().alias("text"))
    line = F.btrim(F.col("line"), F.lit(SPACE_CHARS))
    lines = stored(
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("place", "line"))
        .where(F.length(F.col("line")) >= min_chars)
        .withColumn("line", line)
        .where(F.length("line") >= min_chars)
        .select("doc_id", "version", "place", digest(F.col("line")).alias("key")),
        "lines",
    )
    # Later documents come first, so that the batch that brings a line also holds its owner.
    cuts = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    runs = LineRuns()
    for low, high in zip([*reversed(cuts), None], [None, *reversed(cuts)], strict=True):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add((batch if high is None else batch.where(F.col("doc_id") <= high)).select("doc_id", "key"))
    common = stored(runs.entries().where(F.col("docs") >= min_docs).select("key", "owner"), "common")
    dropped = (
        lines.join(common, "key").where("doc_id <> owner")
        .groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped"))
    )
    parts = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("dropped"))
    return (
        docs.withColumn("version", F.xxhash64("text")).join(stored(dropped, "dropped"), ["doc_id", "version"], "left")
        .withColumn("parts", parts)
        .select(
            "doc_id", "text", F.size("parts").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(places, lambda i: F.get("parts", i)), "\n")).alias("kept"),
        )
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated elsewhere, and a digest of the text that stays."""
    out = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

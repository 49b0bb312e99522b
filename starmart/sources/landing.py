"""Landed files as a table of lines ``(path, line_no, landed_at, line)``.

The landing folder holds gzipped JSON Lines files (``review-<State>.json.gz``,
``meta-<State>.json.gz``) and stray files.  Spark's text source decompresses
gzip by extension and reads each file in one task (gzip does not split), plain
files in blocks.  It takes far longer to open a file than to read a few lines, so
small gzip files, of which a folder may hold millions, are read whole instead.  Line numbers are rebuilt without sending a file through one
task: each block's rows are numbered by ``monotonically_increasing_id`` (which
increases along a partition), and a small per-block count table gives each
block's offset within its file.  ``landed_at`` is the file's modification time.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


SMALL_FILE = 1 << 15
BATCH_BYTES = 1 << 24


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Within this context, a task reads thousands of small files; by default Spark gives it about thirty."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(1 << 16))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _unzipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, the bytes of a gzip file, by its lines, split where the text source does."""
    for batch in batches:
        start, lines, size = 0, [], 0
        for i, content in enumerate(batch.columns[-1]):
            text = gzip.decompress(content.as_py()).removeprefix(b"\xef\xbb\xbf")
            lines.append(text.splitlines())
            size += len(text)
            if size > BATCH_BYTES or i + 1 == batch.num_rows:
                others = batch.slice(start, len(lines)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, pa.array(lines, pa.list_(pa.binary()))], ["path", "landed_at", "lines"])
                start, lines, size = i + 1, [], 0


def landed_rows(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Every line of the files under `folder`, read once, with a ``line_no`` that only rises within each ``block`` of a file.

    A name glob that matches nothing gives an empty table rather than an error.
    A damaged file makes the job that reads it fail.
    """

    def files(source: str) -> DataFrame:
        reader = spark.read.format(source).option("recursiveFileLookup", str(recursive).lower()).option("ignoreCorruptFiles", "false")
        return (reader.option("pathGlobFilter", glob) if glob else reader).load(folder)

    small = (F.col("_metadata.file_size") <= SMALL_FILE) & F.col("_metadata.file_name").endswith(".gz")
    path, landed_at = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed_at")
    rows = files("text").where(~small).select(
        path, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line_no"), landed_at, F.col("value").alias("line")
    )
    whole = files("binaryFile").where(small).select(path, landed_at, "content").mapInArrow(_unzipped, "path string, landed_at timestamp, lines array<binary>")
    whole = whole.select("path", "landed_at", F.posexplode("lines").alias("line_no", "line")).select(
        "path", F.lit(0).cast("bigint").alias("block"), F.col("line_no").cast("bigint").alias("line_no"), "landed_at", F.col("line").cast("string").alias("line")
    )
    return rows.unionByName(whole).withColumn("path", _decoded_path(F.col("path")))


def with_line_numbers(rows: DataFrame, every: DataFrame) -> DataFrame:
    """`rows` of `landed_rows` with 1-based line numbers; `every` has all rows of the same files and the same reading."""
    blocks = every.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_rows"), F.min("line_no").alias("_first"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("path", "block", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = rows.join(shifts, ["path", "block"]).withColumn("line_no", F.col("line_no") + F.col("_shift"))
    return numbered.select(*[c for c in rows.columns if c != "block"])


def read_landed_lines(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Every line of the files under `folder` (optionally those matching `glob`), with 1-based line numbers.

    Files are read twice, once to count their lines.  Store `landed_rows` and use
    `with_line_numbers` on them to read large files only once.
    """
    rows = landed_rows(spark, folder, glob, recursive)
    return with_line_numbers(rows, rows)


def _decoded_path(uri):
    """File URIs are percent-encoded; '+' is literal in a path, so protect it before decoding."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^file:", "")

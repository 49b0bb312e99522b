"""Intermediate tables in the cluster's shared folder, and Arrow tasks over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.tokens import in_blocks
from starmart.session import configure, run_dir

ROWS_PER_BATCH = 500


_scopes: list[list[str]] = []


def stored(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Writes `df` as Parquet in a new shared folder and reads it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs its own tasks and never the steps before.  Within
    `temporary_tables`, a table that isn't `lasting` goes at the end.
    """
    path = run_dir(df.sparkSession, purpose)
    if _scopes and not lasting:
        _scopes[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that `stored` writes inside, once the work inside is done or has failed."""
    made: list[str] = []
    _scopes.append(made)
    try:
        yield
    finally:
        _scopes.remove(made)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def map_texts(
    df: DataFrame, function: Callable[[list[bytes]], dict[str, object]], schema: str, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Applies `function` to blocks of column ``text`` and adds the columns it returns to the `keep` columns.

    A block holds about half a megabyte of text, or one longer text, so memory
    stays small whatever the batch.  `function` returns one value per text for
    every column that `schema` names beyond `keep`.
    """
    configure(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    kept = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in in_blocks(batch):
                columns = {c: batch.column(c)[rows.start : rows.stop] for c in kept}
                yield pa.RecordBatch.from_pydict(columns | function(texts))

    fields = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, f"{fields}, {schema}" if kept else schema)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat `values`, `counts` of them for each row."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

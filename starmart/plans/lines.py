"""Line filters and counts over text lines.

Counting several predicates is one pass: a single aggregation with one
``count_if`` per predicate, partial on every task and merged at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lines_containing(df: DataFrame, needle: str, col: str = "line") -> DataFrame:
    """Rows whose `col` contains `needle` literally (case and accents significant, no pattern syntax)."""
    return df.where(F.col(col).contains(F.lit(needle)))


def count_matching(df: DataFrame, predicates: dict[str, Column], keys: list[str] | None = None) -> DataFrame:
    """One count per named predicate, globally or per `keys`, in a single pass."""
    aggs = [F.count_if(p).alias(name) for name, p in predicates.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def _needle_predicates(col: str, needles) -> dict[str, Column]:
    return {f"lines_with_{n}": F.coalesce(F.col(col).contains(F.lit(n)), F.lit(False)) for n in needles}


def line_counts(df: DataFrame, needles=("a", "b"), col: str = "line") -> DataFrame:
    """Lines containing each needle; a line counts once per needle it contains."""
    return count_matching(df, _needle_predicates(col, needles))


def line_counts_by_file(df: DataFrame, needles=("a", "b"), col: str = "line") -> DataFrame:
    """Per path: lines, and lines containing each needle."""
    preds = {"lines": F.lit(True), **_needle_predicates(col, needles)}
    return count_matching(df, preds, keys=["path"])

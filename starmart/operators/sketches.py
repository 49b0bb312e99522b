"""Heavy hitters and reproducible samples in bounded memory.

Heavy hitters use Misra-Gries summaries: every partition reduces its values to
at most ``k`` counters (any value holding more than n_p / (k + 1) of the
partition survives), the summaries are merged and cut to ``k`` again, and the
surviving candidates (at most ``k``, so a broadcast of proven size) are counted
exactly in a second pass.  Only k rows per partition are shuffled, however many
distinct values there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ship_package


def _cut(counts: Counter, k: int) -> Counter:
    """Misra-Gries reduction of exact counts to at most k counters."""
    if len(counts) <= k:
        return counts
    top = counts.most_common(k + 1)
    floor = top[k][1]
    return Counter({v: c - floor for v, c in top[:k] if c > floor})


def _partition_summary(col: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for b in batches:
            vc = b[col].dropna().astype(object).value_counts()
            counts.update({k: int(v) for k, v in zip(vc.index.tolist(), vc.tolist())})
            if len(counts) > 4 * k:
                counts = _cut(counts, k)
        counts = _cut(counts, k)
        yield pd.DataFrame({
            col: pd.Series(list(counts.keys()), dtype=object),
            "_c": pd.Series([int(c) for c in counts.values()], dtype="int64"),
        })

    return summarise


def heavy_hitter_candidates(df: DataFrame, col: str, k: int) -> DataFrame:
    """At most k values of `col` including every value with more than 1/(k+1) of the non-NULL rows."""
    ship_package()
    schema = f"{col} {dict(df.dtypes)[col]}, _c long"
    summaries = df.select(col).mapInPandas(_partition_summary(col, k), schema)
    merged = summaries.groupBy(col).agg(F.sum("_c").alias("_c"))
    # Cutting the merged summary: keep the k largest counters above the (k+1)-th; the table has at most k rows per partition.
    ranked = merged.orderBy(F.col("_c").desc(), F.col(col)).limit(k + 1)
    kth = ranked.agg(F.count(F.lit(1)).alias("n"), F.min("_c").alias("m")).first()
    floor = kth.m if kth.n > k else 0
    return ranked.where(F.col("_c") > F.lit(floor)).select(col)


def heavy_hitters(df: DataFrame, col: str, min_share: float, k: int | None = None) -> DataFrame:
    """Values of `col` holding at least `min_share` of the non-NULL rows, with exact counts and shares.

    k defaults to 2 / min_share counters, so every qualifying value is a candidate.
    """
    k = k or int(2 / min_share)
    rows = df.where(F.col(col).isNotNull())
    candidates = heavy_hitter_candidates(rows, col, k)
    total = rows.agg(F.count(F.lit(1)).alias("n")).first().n
    counted = rows.join(F.broadcast(candidates), col, "left_semi").groupBy(col).agg(F.count(F.lit(1)).alias("approx_reviews"))
    out = counted.withColumn("share", F.col("approx_reviews") / F.lit(float(total)) if total else F.lit(None).cast("double"))
    return out.where(F.col("share") >= F.lit(min_share))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Keeps each row independently with probability `fraction`, decided by a seeded hash of its id columns.

    The decision depends only on the row's ids and the seed, not on partitioning,
    so a rerun with the same seed keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))

"""The items that score highest for each user, when a score is the product of two factor vectors.

A product is at most the product of both lengths, so the longest items are
scored first, for everybody.  The worst of a user's best `k` among them then
rules out most other items by their length alone, and those left are scored in
blocks, of which only better ones are kept.  No match is lost, and what is
passed on is little more than the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 1 << 14
BLOCK = 1 << 13
ROWS = 256
# Lengths and products are rounded differently, so a bound is taken slightly larger than it is.
MARGIN = 1.0001


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _blocks(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df` as arrays of up to `BLOCK` rows that follow each other in a partition."""
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK.bit_length() - 1)
    return df.select(block.alias("block"), F.struct("*").alias("row")).groupBy("block").agg(F.collect_list("row").alias(name)).drop("block")


def best_unseen(users: DataFrame, items: DataFrame, k: int, longest: int = LONGEST) -> DataFrame:
    """(u, i, rating): for `users` (u, features, seen) the `k` best `items` (i, features) whose i is not in the array ``seen``.

    A user may have more rows than `k`, but all of the best are among them.  The
    first `longest` items are collected, whatever the number of items.
    """
    items = items.withColumn("length", _length("features")).checkpoint(eager=True)
    first = items.orderBy(F.desc("length"), "i").limit(longest).toPandas().sort_values("i")
    ids = first["i"].to_numpy(np.int32)
    vectors = np.array(first["features"].tolist(), np.float32)

    def score_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                scores = _matrix(part["features"]) @ vectors.T
                seen = part["seen"].flatten().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(part)), part["seen"].value_lengths().to_numpy(zero_copy_only=False))
                place = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                known = ids[place] == seen
                scores[row[known], place[known]] = -np.inf
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(part), 1))
                rating = np.take_along_axis(scores, best, axis=1)
                least = rating.min(axis=1) if len(ids) >= k else np.full(len(part), -np.inf, np.float32)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * best.shape[1])
                yield pa.RecordBatch.from_pydict({
                    "u": part["u"], "features": part["features"], "least": pa.array(least),
                    "best": pa.ListArray.from_arrays(ends, pa.array(ids[best].ravel())),
                    "ratings": pa.ListArray.from_arrays(ends, pa.array(rating.ravel())),
                })

    schema = "u int, features array<float>, least float, best array<int>, ratings array<float>"
    scored = users.select("u", "features", "seen").mapInArrow(score_first, schema).checkpoint(eager=True)
    found = scored.select("u", F.inline(F.arrays_zip(F.col("best").alias("i"), F.col("ratings").alias("rating")))).where(
        F.col("rating") > F.lit(float("-inf"))
    )
    if len(ids) < longest:
        return found

    last = first.sort_values(["length", "i"], ascending=[True, False]).iloc[0]
    others = items.where((F.col("length") < float(last["length"])) | ((F.col("length") == float(last["length"])) & (F.col("i") > int(last["i"]))))
    asking = scored.withColumn("length", _length("features")).where(F.col("length") * float(last["length"]) * MARGIN > F.col("least"))

    def score_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                those, block = batch["users"].slice(n, 1).flatten(), batch["items"].slice(n, 1).flatten()
                i, length, against = block.field("i").to_numpy(), block.field("length").to_numpy().max(), _matrix(block.field("features")).T
                u, least, own = those.field("u").to_numpy(), those.field("least").to_numpy(), _matrix(those.field("features"))
                possible = np.flatnonzero(those.field("length").to_numpy() * length * MARGIN > least)
                for at in range(0, len(possible), ROWS):
                    rows = possible[at : at + ROWS]
                    scores = own[rows] @ against
                    row, column = np.nonzero(scores > least[rows, None])
                    yield pa.RecordBatch.from_pydict({"u": u[rows[row]], "i": i[column], "rating": scores[row, column]})

    parts = users.sparkSession.sparkContext.defaultParallelism
    user_blocks = _blocks(asking.select("u", "features", "least", "length"), "users").repartition(2 * parts)
    # Items of like length share a block, so one bound fits them all.
    item_blocks = _blocks(others.repartitionByRange("length").sortWithinPartitions("length"), "items").repartition(4)
    better = user_blocks.crossJoin(item_blocks).mapInArrow(score_others, "u int, i int, rating float")
    seen = users.select("u", F.explode("seen").alias("i"))
    return found.unionByName(better.join(seen, ["u", "i"], "left_anti"))

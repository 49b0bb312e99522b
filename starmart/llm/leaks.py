"""Benchmark decontamination with spaced seeds.

A spaced seed hashes some words of a nine-word window and ignores the others,
so a text whose words were partly replaced still shares hashes with its source.
Seeds of benchmark items and documents are joined; each hit aligns the two
texts, and the aligned words are then compared one by one.  A long item leaks
as soon as one stretch of it is repeated; an item too short for a seed is looked
up whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.stored import stored
from starmart.llm.text import SPACE, ascii_lower, non_empty, whole
from starmart.session import configure

SPAN = 9
# Places of the window that each seed looks at.
SEEDS = ((0, 1, 2, 6, 7, 8), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8))
SHARE = 0.6
# Shorter items are everyday phrases, which a document may hold without having copied them.
PHRASE = 5
# A stretch of so many words of an item is enough for a leak, however long the item is.
STRETCH = 30
# Places where an item would begin in a document differ by less than this within one copy, if words were added or left out.
SHIFT = 10
BROADCAST_ROWS = 500_000


def _seed_hashes(words: str, at: str, short: list[int]) -> Column:
    """Hashes of the window at `at`: one for each seed, and one for each length in `short`, of all its words."""
    seeds = [(n, SPAN, seed) for n, seed in enumerate(SEEDS)] + [(-n, n, range(n)) for n in short]
    fits = lambda length: F.col(at) + length <= F.size(words)
    # A window that ends beyond the text has NULL, which joins with nothing.
    return F.array(*[F.when(fits(length), F.xxhash64(F.lit(n), *[F.get(words, F.col(at) + k) for k in seed])) for n, length, seed in seeds])


def _words() -> Column:
    return non_empty(F.split(ascii_lower(whole()), SPACE))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, n_words, n_found): benchmark items that a document repeats, wholly or in part.

    A document repeats an item if it holds at least `share` of the item's
    words, or that share of any `STRETCH` successive ones in one place.  Items
    of fewer than nine words must stand in it word for word.  n_found counts
    the item's words found anywhere in the document.

    `docs` has doc_id and text, `benchmark` item_id and text; words are split
    at ASCII white space, A-Z in lower case.  Words must stand in the item's
    order; replaced words and shifts between found parts are allowed.  Texts
    without words and rows without id match nothing.  Rows that repeat an id are
    one document or item, whose best match counts.  Other columns are ignored.
    """
    configure(docs.sparkSession)
    items = stored(
        benchmark.where("item_id IS NOT NULL").select("item_id", _words().alias("item")).where(F.size("item") > 0)
        .select(F.struct("item_id", F.xxhash64("item").alias("version")).alias("key"), "item").dropDuplicates(["key"]),
        "items",
    )
    n = F.size("item")
    short = sorted(r.n for r in items.where(n < SPAN).select(n.alias("n")).distinct().collect())
    places = F.explode(F.sequence(F.lit(0), F.greatest(n - SPAN, F.lit(0)))).alias("place")
    of_item = F.when(F.col("n") >= SPAN, _seed_hashes("item", "place", [])).otherwise(F.array(F.xxhash64(-F.col("n"), *[F.get("item", F.lit(k)) for k in range(SPAN)])))
    seeds = stored(items.select("key", n.alias("n"), "item", places).select("key", "n", "place", F.explode(of_item).alias("seed")), "seeds")
    # A benchmark of usual size goes to every executor; a very large one is joined by shuffling.
    few = seeds.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    start = F.col("at") - F.col("place")
    least = min([SPAN, *short])
    hits = (
        docs.where("doc_id IS NOT NULL").select("doc_id", _words().alias("w"))
        .where(F.size("w") >= least)
        .select("doc_id", "w", F.explode(F.sequence(F.lit(0), F.size("w") - least)).alias("at"))
        .select("doc_id", "w", "at", F.explode(_seed_hashes("w", "at", short)).alias("seed"))
        .join(F.broadcast(seeds) if few else seeds, "seed")
        .select("doc_id", "key", start.alias("start"), F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0))).alias("window"))
        .groupBy("doc_id", "key", "start").agg(F.first("window").alias("window"))
    )
    skipped = F.greatest(-F.col("start"), F.lit(0))
    same = F.filter(
        F.sequence(skipped, skipped + F.size("window") - 1), lambda i: F.get("item", i) == F.get("window", i - skipped)
    )
    # Copies of one stretch begin at most `SHIFT` words apart, so at least one of the areas holds them all.
    area = F.floor(F.col("start") / SHIFT)
    enough = math.ceil(share * STRETCH)
    dense = F.exists(
        F.sequence(F.lit(0), F.size("places") - enough), lambda i: F.get("places", i + (enough - 1)) - F.get("places", i) < STRETCH
    )
    return (
        hits.join(items, "key").select("doc_id", "key", n.alias("n_words"), F.explode(F.array(area, area + 1)).alias("area"), same.alias("same"))
        .select("doc_id", "key", "n_words", "area", F.explode("same").alias("place"))
        .groupBy("doc_id", "key", "n_words", "area").agg(F.array_sort(F.collect_set("place")).alias("places"))
        .withColumn("dense", (F.size("places") >= enough) & dense)
        .select("doc_id", "key", "n_words", "dense", F.explode("places").alias("place"))
        .groupBy("doc_id", "key", "n_words").agg(F.count_distinct("place").alias("n_found"), F.max("dense").alias("dense"))
        .where(F.when(F.col("n_words") < SPAN, F.col("n_found") == F.col("n_words")).otherwise(F.col("dense") | (F.col("n_found") >= share * F.col("n_words"))))
        .groupBy("doc_id", F.col("key.item_id").alias("item_id"))
        .agg(F.max_by("n_words", "n_found").alias("n_words"), F.max("n_found").alias("n_found"))
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how much of it they hold."""
    read = spark.read.parquet
    return find_leaks(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that repeat a benchmark item of `PHRASE` words or more.

    Rows without text or doc_id stay, and other columns are passed on as they are.
    """
    found = find_leaks(docs, benchmark).where(F.col("n_words") >= PHRASE).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)

"""Mixing documents to target weights of their domains, with soft membership.

A classifier trained on a labelled table gives every document a chance of
belonging to each domain.  Each document then gets a rate, how often it should
be used, so that the expected tokens of every domain meet their target.  The
rates minimise the squared relative misses by projected gradient steps: Spark
sums the domains' tokens under the current rates, and each document follows
the same few numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.stored import lists, map_texts, stored
from starmart.llm.tokens import PUNCTUATION, U64, Words

CELLS = 1 << 16
MAX_ROWS = 10_000
SHARPNESS = 20
FLATTENING = 0.7
STEPS_PER_TABLE = 10


def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, PUNCTUATION)
    return words.text, (words.hashes(words.start, words.end) >> U64(48)).astype(np.int64)


def rows_per_domain(sizes: list[int], max_rows: int) -> int:
    """The most rows to take of each domain so that all together are at most `max_rows`, but one of each at least."""
    left = max_rows
    for k, size in enumerate(sorted(sizes)):
        share = left // (len(sizes) - k)
        if size > share:
            return max(1, share)
        left -= size
    return max(sizes, default=1)


def learn_domains(labelled: DataFrame, max_rows: int = MAX_ROWS) -> tuple[list[str], np.ndarray]:
    """Domains and their log word chances (cells x domains) from `labelled` (doc_id, text, domain).

    Every domain with words takes part.  Fitted to at most `max_rows` rows (or
    one for each domain, if those are more), drawn by the hash of their id:
    small domains give all their rows and large ones equally many.  Rows without
    domain or words are left out.
    """
    labelled = labelled.where(F.col("domain").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    counted = labelled.groupBy("domain").agg(F.count(F.lit(1)).alias("size"))
    sizes = counted.collect()
    most = rows_per_domain([r["size"] for r in sizes], max_rows)
    # A hash thins out large domains first, to about twice the rows needed, so that no task orders a whole domain.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(1), "doc_id"), 24) / float(1 << 40)
    few = labelled.join(F.broadcast(labelled.sparkSession.createDataFrame(sizes, counted.schema)), "domain").where(chance * F.col("size") < 2 * most + 20)
    order = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = few.select("doc_id", "domain", F.row_number().over(order).alias("place")).where(
        F.col("place") <= most
    ).select("doc_id", "domain")

    def count(texts: list[bytes]) -> dict[str, object]:
        text, cell = _cells(texts)
        keys, n = np.unique(text * CELLS + cell, return_counts=True)
        per_text = np.bincount(keys // CELLS, minlength=len(texts))
        return {"cells": lists((keys % CELLS).astype(np.int32), per_text), "n": lists(n.astype(np.int32), per_text)}

    chosen = labelled.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = (
        map_texts(chosen, count, "cells array<int>, n array<int>", ("domain",))
        .select("domain", F.inline(F.arrays_zip("cells", "n"))).groupBy("domain", "cells").agg(F.sum("n").alias("n")).toPandas()
    )
    domains = sorted(counts["domain"].unique())
    table = np.full((CELLS, len(domains)), 0.1)
    table[counts["cells"], counts["domain"].map({d: i for i, d in enumerate(domains)})] += counts["n"]
    return domains, np.log(table / table.sum(axis=0))


def memberships(docs: DataFrame, logs: np.ndarray) -> DataFrame:
    """(doc_id, tokens, p): words of each text and its chances of belonging to each domain.

    A text counts as at most `SHARPNESS` independent words, since neighbouring
    words repeat each other's evidence.  Without words all domains are alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(logs.astype(np.float32))
    size = logs.shape[1]

    def judge(texts: list[bytes]) -> dict[str, object]:
        text, cell = _cells(texts)
        n = np.bincount(text, minlength=len(texts))
        z = np.stack([np.bincount(text, shared.value[cell, d], minlength=len(texts)) for d in range(size)], axis=1)
        z *= (np.minimum(n, SHARPNESS) / np.maximum(n, 1))[:, None]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return {"tokens": n, "p": lists((p / p.sum(axis=1, keepdims=True)).ravel(), np.full(len(texts), size))}

    return map_texts(docs, judge, "tokens bigint, p array<double>")


def target_totals(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The smallest token totals with shares `weights` for which no domain loses tokens."""
    return weights / weights.sum() * max(t / w for t, w in zip(totals, weights / weights.sum(), strict=True))


def fit_rates(members: DataFrame, weights: np.ndarray | None = None, tolerance: float = 1e-3, max_steps: int = 200) -> DataFrame:
    """`members` (tokens, p) with ``rate`` >= 0, so that the domains' expected tokens have shares `weights`.

    Without `weights`, shares are the present ones to the power `FLATTENING`,
    which lifts small domains.  Rates start at 1 and stay there when no domain
    has tokens.
    """
    members = stored(members.withColumn("rate", F.lit(1.0)), "rates")
    size = len((members.select("p").first() or [[]])[0])
    p = [F.get("p", d) for d in range(size)]
    if not size:
        return members
    sums = members.agg(*[F.sum(F.col("tokens") * x) for x in p], *[F.sum(F.col("tokens") * x * y) for x in p for y in p]).first()
    totals, products = np.array(sums[:size], float), np.array(sums[size:], float).reshape(size, size)
    if not totals.all():
        return members
    target = target_totals(totals, (totals / totals.sum()) ** FLATTENING if weights is None else np.asarray(weights, float))
    # In relative misses, and with each rate's step independent of its document's length.
    step = 1 / np.linalg.eigvalsh(products / np.outer(target, target)).max()
    rate: Column = F.col("rate")
    for k in range(1, max_steps + 1):
        now = members.agg(*[F.sum(rate * F.col("tokens") * x) for x in p]).first()
        miss = np.array(now, float) / target - 1
        if np.abs(miss).max() < tolerance:
            break
        pull = step * miss / target
        rate = F.greatest(F.lit(0.0), rate - sum((x * float(g) for x, g in zip(p, pull, strict=True)), F.lit(0.0)))
        if k % STEPS_PER_TABLE == 0:
            members, rate = stored(members.withColumn("rate", rate), "rates"), F.col("rate")
    return members.withColumn("rate", rate)


def copies(rate: Column, *ids: Column) -> Column:
    """A whole number of uses whose mean is `rate`: the fraction is settled by a hash of `ids`."""
    chance = F.pmod(F.xxhash64(*ids), F.lit(1_000_003)) / 1_000_003
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_rates(docs: DataFrame, domain: str = "lang") -> DataFrame:
    """(doc_id, tokens, p, rate, copies) for every document; column `domain` labels the rows to learn from.

    NULL texts have no tokens.  With no labelled row, every rate is 1.
    """
    domains, logs = learn_domains(docs.select("doc_id", "text", F.col(domain).alias("domain")))
    if not domains:
        return map_texts(docs, lambda t: {"tokens": np.zeros(len(t), int)}, "tokens bigint").select(
            "doc_id", "tokens", F.array().cast("array<double>").alias("p"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies")
        )
    return fit_rates(memberships(docs, logs)).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def mixed(docs: DataFrame, domain: str = "lang") -> DataFrame:
    """`docs` with every row repeated as often as its rate asks; rows that share a doc_id use their highest rate.

    No document is left out: one whose rate comes to no use at all is used once.
    """
    uses = mixing_rates(docs, domain).groupBy("doc_id").agg(F.max("copies").alias("_uses"))
    every = docs.join(uses, docs.doc_id.eqNullSafe(uses.doc_id), "left").drop(uses.doc_id)
    return every.withColumn("_use", F.explode(F.sequence(F.lit(1), F.greatest(F.col("_uses"), F.lit(1))))).select(docs.columns)


def domain_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use every document so that small languages get a larger share."""
    return mixing_rates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

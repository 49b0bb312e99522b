"""How document filters interact: what each filter removes in every order they could run in.

A filter looks different depending on what runs before it.  The audit needs
only one pass over the texts: every document is reduced to the letters of the
filters it fails, equal rows are counted, and each of these few cells is folded
across all orders of the filters.  The folded cells are then added up, element
by element.
"""

from __future__ import annotations

import string
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import SPACE, digest, non_empty, whole
from starmart.session import configure

COPY = "E"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text: Column) -> Column:
    """The letters of the filters that look at one text alone and that it fails, in order.

    A: under 50 words.  B: under 65 percent of the words are distinct.  C: over
    5 percent of the characters are A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array(non_empty(F.split(text, SPACE)))
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    by_words = F.get(F.transform(words, lambda w: F.concat(
        F.when(F.size(w) < 50, "A").otherwise(""),
        F.when(F.size(F.array_distinct(w)) * 100 < F.size(w) * 65, "B").otherwise(""),
    )), 0)
    return F.concat(
        by_words,
        F.when(capitals * 100 > F.length(text) * 5, "C").otherwise(""),
        F.when(text.rlike(r"[#$%&*|]"), "D").otherwise(""),
    )


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents of each source fail exactly these filters.

    `docs` has doc_id, text and source, `labels` has doc_id, quality and toxic.
    A document also fails `COPY` when one with a smaller doc_id has the same
    text, whatever its source.  Of rows that repeat a doc_id and its text, one
    counts as the first.  Rows without doc_id come after all others.  NULL text
    is empty, NULL source is the empty string, and of several labels for one
    doc_id the greatest counts.  Other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    text = whole()
    reduced = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), digest(text).alias("text_id"), failed_filters(text).alias("failed")
    )
    # Copies are counted before they meet, so a text that many documents share is a few rows for each source.
    alike = reduced.join(marks, "doc_id", "left").groupBy("text_id", "part", "failed", "quality", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")
    )
    holds_first = F.row_number().over(Window.partitionBy("text_id").orderBy("first", "part", "quality", "toxic")) == 1
    split = alike.withColumn("firsts", holds_first.cast("long")).select("part", "quality", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), F.col("firsts").alias("n")),
        F.struct(F.concat("failed", F.lit(COPY)).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")),
    )))
    return split.where("n > 0").groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))],
    )


def _steps(order: Column, n: int) -> Column:
    """What one cell adds to each step of `order`, as an array of structs."""
    failed, documents = F.col("failed"), F.col("documents")

    def step(state: Column, at: Column) -> Column:
        letter = F.substring(order, at, F.lit(1))
        fails, reached = failed.contains(letter), state["reached"]
        removed = fails & reached
        count = lambda condition, weight=documents: F.when(condition, weight).otherwise(F.lit(0).cast("long"))
        values = (
            count(reached & ~fails), count(removed), count(fails & ~reached), count(failed == letter),
            count(removed, F.col("good")), count(removed, F.col("toxic")),
        )
        done = F.struct(letter.alias("letter"), *[v.alias(name) for name, v in zip(MEASURES, values, strict=True)])
        return F.struct((reached & ~fails).alias("reached"), F.concat(state["steps"], F.array(done)).alias("steps"))

    fields = ", ".join(f"{name}: bigint" for name in MEASURES)
    start = F.struct(F.lit(True).alias("reached"), F.array().cast(f"array<struct<letter: string, {fields}>>").alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(n)), start, step, lambda state: state["steps"])


def filter_orders(cells: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the `filters` (one letter each) and step, from the cells of `failure_cells`.

    The document counts are those kept after the step, removed by it, failing
    it but removed before, failing it alone, and the good and toxic ones it
    removes.  ``shapley`` is the number its filter removes over all orders.  A
    part without documents has no rows; every other one has all of them.
    """
    n = len(filters)
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    folded = cells.select("part", F.flatten(F.transform(orders, lambda order: _steps(order, n))).alias("steps"))
    add = lambda a, b: F.struct(a["letter"].alias("letter"), *[(a[m] + b[m]).alias(m) for m in MEASURES])
    # A part has at most 2 ** n cells.
    every = F.collect_list("steps")
    merged = folded.groupBy("part").agg(every.alias("every")).select("part", F.aggregate(
        F.slice("every", F.lit(2), F.size("every")), F.get("every", 0), lambda total, more: F.zip_with(total, more, add)
    ).alias("steps"))
    removed = lambda letter: F.aggregate(
        "steps", F.lit(0).cast("long"), lambda total, s: total + F.when(s["letter"] == letter, s["removed"]).otherwise(0)
    )
    shares = F.transform(F.split(F.lit(" ".join(filters)), " "), removed)
    rows = merged.withColumn("shares", shares).select("part", "shares", F.posexplode("steps").alias("at", "s"))
    return rows.select(
        "part", F.get(orders, F.floor(F.col("at") / n).cast("int")).alias("filter_order"), (F.col("at") % n + 1).alias("step"),
        *[f"s.{m}" for m in MEASURES], F.get("shares", F.instr(F.lit(filters), F.col("s.letter")) - 1).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of the documents table, in every order."""
    configure(spark)
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_orders(failure_cells(docs, labels), "ABCDE")

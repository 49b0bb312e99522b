"""License scans by diagonal voting.

Every run of three words of a text is hashed and joined to the same hashes of
known license notices.  A hit votes for a diagonal: the word of the text where
the notice would begin.  A notice quoted word for word gathers all its votes on
one diagonal.  Inserted or missing words shift the rest of it to a neighbouring
one, so neighbouring diagonals are merged into a span.  Votes only propose spans:
a notice counts by how many of its words stand in their places along them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import ascii_lower, non_empty, whole
from starmart.session import configure

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
SHIFT = 3
SHARE = 0.6

# Phrases that name a license; each counts only word for word.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
# Sentences of the public license notices; a notice counts when enough of it is quoted.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction"
    ],
    "apache-2": ["you may not use this file except in compliance with the license you may obtain a copy of the license at"],
    "gpl-3": [
        "licensed under the gnu general public license version 3",
        "you should have received a copy of the gnu general public license along with this program",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}


def _gram(words: str, at: Column | str) -> list[Column]:
    return [F.get(words, F.col(at) + k if isinstance(at, str) else at + k) for k in range(GRAM)]


def templates(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """One row per three-word run of every template: its hash, words, place, and the template's label and size."""
    rows = [
        (number, label, exact, text.split())
        for number, (label, exact, text) in enumerate(
            (label, exact, text)
            for exact, group in ((True, phrases), (False, notices))
            for label, texts in group.items()
            for text in texts
        )
    ]
    frame = spark.createDataFrame(rows, "template int, label string, exact boolean, t array<string>")
    return frame.select(
        "template", "label", "exact", (F.size("t") - GRAM + 1).alias("grams"), "t",
        F.explode(F.sequence(F.lit(0), F.size("t") - GRAM)).alias("place"),
    ).select("template", "label", "exact", "grams", "place", "t", F.xxhash64(*_gram("t", "place")).alias("hash"), F.array(*_gram("t", "place")).alias("run"))


def find_licenses(
    docs: DataFrame, phrases: dict[str, list[str]] = PHRASES, notices: dict[str, list[str]] = NOTICES
) -> DataFrame:
    """Per row of `docs` (doc_id, text): phrases found word for word, labels and the best notice's share.

    Words are runs of letters and digits, A-Z in lower case.  Returns doc_id,
    n_words, n_base (places where a phrase stands), first_word and last_word
    (the first and last such place, counted in words from 0, else NULL),
    base_labels (of phrases) and labels (of phrases and notices), sorted and
    joined by commas, and score, the largest share of a template's words found in
    their places, 0 without any.  NULL
    or empty text has no words and no labels.  Rows that repeat a doc_id are
    judged one by one.  Templates have three words or more.
    """
    spark = configure(docs.sparkSession)
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", non_empty(F.split(ascii_lower(whole()), SEPARATORS)).alias("w")
    )
    # Place -1 stands for the text itself, so that texts without a hit stay.
    runs = words.select("row", "doc_id", F.size("w").alias("n_words"), "w", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("w") - GRAM, F.lit(-1)))).alias("at"))
    known = templates(spark, phrases, notices).withColumnRenamed("hash", "known")
    hits = (
        # The templates are the few sentences given, so their size has nothing to do with the corpus.
        runs.withColumn("hash", F.when(F.col("at") >= 0, F.xxhash64(*_gram("w", "at")))).join(F.broadcast(known), F.col("hash") == F.col("known"), "left")
        .where((F.col("at") < 0) | (F.col("run") == F.array(*_gram("w", "at"))))
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    # Places of the template whose word stands where this diagonal puts it.
    standing = F.filter(
        F.sequence(F.lit(0), F.size("t") - 1),
        lambda i: (F.col("diagonal") + i >= 0) & (F.get("w", F.greatest(F.col("diagonal") + i, F.lit(0))) == F.get("t", i)),
    )
    diagonals = hits.groupBy(
        "row", "doc_id", "n_words", "template", "label", "exact", "grams", "diagonal"
    ).agg(F.count(F.lit(1)).alias("votes"), F.min("at").alias("from"), F.size(F.first("t")).alias("size"), F.first(standing).alias("standing"))
    # Diagonals merge while they shift by a few words and the text between them is shorter than the notice.
    order = Window.partitionBy("row", "template").orderBy("from", "diagonal")
    breaks = F.coalesce(
        F.col("exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SHIFT) | (F.col("from") - F.lag("from").over(order) > F.col("grams") + SHIFT),
        F.lit(True),
    )
    spans = (
        diagonals.withColumn("span", F.sum(breaks.cast("int")).over(order))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "grams", "span")
        .agg(
            F.sum("votes").alias("votes"), F.min("diagonal").alias("start"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("standing")))) / F.first("size")).alias("share"),
        )
        .withColumn("share", F.when(F.col("template").isNotNull(), F.col("share")))
    )
    base = F.col("exact") & (F.col("votes") == F.col("grams"))
    found = base | (~F.col("exact") & (F.col("share") >= SHARE))
    joined = lambda rule: F.array_join(F.array_sort(F.collect_set(F.when(rule, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).withColumn("n_words", F.col("n_words").cast("long")).drop("row")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

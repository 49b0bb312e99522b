"""Document fingerprints from spot signatures.

A spot is a common word followed by content words: the signature is the common
word with the next two content words, whatever common words lie between them.
Spots lie in running prose, so menus and markup hardly matter, and an edit only
changes the spots around it.  A fingerprint is the set of a text's signatures.

Similar fingerprints are found by their rare signatures.  Fingerprints are
partitioned by size, since sets of very different size can't be similar, and
those that share enough rare signatures are compared whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.licenses import SEPARATORS
from starmart.llm.similar import groups_of_sets
from starmart.llm.stored import stored
from starmart.llm.text import ascii_lower, digest, non_empty, whole

# Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "de des du en est et la le les que un une dans pour "
    "das dem den der die ein eine im ist mit und von zu "
    "con del el es las los no para por se una y"
).split()

# Near copies have this percentage of their signatures in common: about one word in eleven may differ.
PERCENT = 60
CELL_BITS = 16


def spots(text: Column) -> Column:
    """The sorted set of signatures (32-bit numbers) of a text.

    A text without a spot has one signature for all its words, and a text
    without words (empty or NULL among them) has none.
    """
    common = lambda word: word.isin(*ANCHORS)
    words = non_empty(F.split(ascii_lower(whole(text)), SEPARATORS))

    def of(w: Column) -> Column:
        content = F.filter(F.sequence(F.lit(0), F.size(w)), lambda i: ~common(F.get(w, i)))
        chain = lambda c: F.transform(c, lambda i, k: F.when(
            common(F.get(w, i - 1)), F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, F.get(c, k + 1)))
        ))
        found = F.array_compact(_let(content, chain))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            _let(found, lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.xxhash64(w))))
        )

    return F.array_sort(F.array_distinct(F.transform(_let(words, of), lambda h: F.shiftrightunsigned(h, 32))))


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def encoded(signatures: Column) -> Column:
    """A fingerprint as text: its signatures in hexadecimal, separated by blanks."""
    return F.array_join(F.transform(signatures, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard index of two fingerprints, from 0 to 1; two empty ones are equal."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both / (F.size(a) + F.size(b) - both))


def fingerprint(docs: DataFrame) -> DataFrame:
    """`docs` with ``spots``, the fingerprint of column ``text``."""
    return docs.withColumn("spots", spots(F.col("text")))


def _levels(prints: DataFrame) -> bytes:
    """How common the signatures of each cell are, one byte for each leading `CELL_BITS` bits; 0 is rare."""
    cell = F.shiftright("spot", 32 - CELL_BITS).alias("cell")
    held = prints.select(F.explode("spots").alias("spot")).groupBy(cell).agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[held["cell"].to_numpy(np.int64)] = held["n"].to_numpy(np.int64)
    excess = np.maximum(counts - int(np.quantile(counts, 0.9)), 0)
    return np.ceil(4 * np.log2(excess + 1.0)).clip(0, 255).astype(np.uint8).tobytes()


def near_copies(prints: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, class_id) for every row of `prints` (doc_id, spots).

    Two documents link when the Jaccard index of their fingerprints is at least
    `percent` / 100; class_id is the least doc_id reachable by links.  An empty
    fingerprint links with nothing.  Rows that repeat a doc_id count as one
    document, and a row without doc_id has no class.
    """
    prints = stored(prints.select("doc_id", "spots"), "spots")
    levels, n = F.lit(_levels(prints)), F.size("spots")
    level = lambda s: F.substring(levels, (F.shiftright(s, 32 - CELL_BITS) + 1).cast("int"), F.lit(1))
    ordered = F.array_sort(F.transform("spots", lambda s: F.struct(level(s).alias("level"), s.alias("spot"))))
    least = F.ceil(n * percent / F.lit(100))
    first = F.slice("ordered", F.lit(1), (n - least + F.least(least, 2 + F.floor(n / 64))).cast("int"))
    keyed = prints.withColumn("ordered", ordered).withColumn("first", first).select(
        "doc_id", n.cast("long").alias("n"), digest(F.col("spots")).alias("digest"),
        F.size(F.filter("first", lambda s: s["level"] == F.lit(b"\0"))).cast("long").alias("rare"), F.col("first.spot").alias("prefix"),
    ).select("doc_id", "n", "digest.*", "rare", "prefix")
    whole_sets = prints.withColumnRenamed("spots", "shingles")
    groups = groups_of_sets(stored(keyed, "prefixes"), lambda ids: whole_sets.join(ids, "doc_id", "left_semi"), percent, by_size=True)
    return groups.select("doc_id", F.col("component_id").alias("class_id"))

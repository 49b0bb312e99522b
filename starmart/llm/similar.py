"""Similarity join on word n-grams: adaptive multi-match prefixes.

Every document is its set of distinct n-word shingles; two documents link when
the Jaccard index of their sets reaches a threshold.  Shingles have one global
order, rare ones first.  If documents x and y are similar enough to share at
least `a` shingles, then the first p(x) shingles of x and the first p(y) of y
have at least

    a + min(p(x) - n(x), p(y) - n(y))

in common, n being the set sizes.  The shortest usable prefix asks for one
common shingle.  A longer prefix asks for correspondingly more, which costs
index entries and saves comparisons, so each document picks its own length from
the estimated number of candidates.

1. All shingles are counted in a table of fixed size, which gives the order.
2. Documents with equal sets become one class, so exact copies cost one entry.
3. Prefix shingles that only one class holds are dropped, and then the classes
   that have too few left to be similar to any other.
4. Large groups of near copies are merged first.  For each shingle that many
   classes hold, a few of them serve as hubs and are compared with the others,
   which is linear in the group.  This repeats, with other hubs, until a round
   finds few links.
5. Classes that still lie in different components are compared wherever their
   common prefix shingles suffice.  This step alone finds every missing link.
   Shingles that stand together in the same classes are looked up together, so
   a shared passage or page costs a pair about one row, however long it is.

A large group also has members just too far from the rest to link.  They share
its common shingles with every other member, yet hold many rare ones.  Two
classes with no rare shingle in common can share at most what is not rare in
either, which rules out nearly all of these pairs before they are listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.stored import lists, map_texts, stored, temporary_tables
from starmart.llm.tokens import U64, mix, shingles
from starmart.operators.graph import connected_components

COUNTERS = 1 << 18
HUBS = 2
HEAVY = 64
FEW = 20


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle, summed in `COUNTERS` cells by hash (one megabyte, whatever the corpus)."""

    def count(texts: list[bytes]) -> dict[str, object]:
        _, h = shingles(texts, width)
        cells, n = np.unique((h >> U64(46)).astype(np.int32), return_counts=True)
        per_row = np.zeros(len(texts), np.int64)
        per_row[0] = len(cells)
        return {"cells": lists(cells, per_row), "n": lists(n.astype(np.int32), per_row)}

    counted = map_texts(docs, count, "cells array<int>, n array<int>", keep=())
    cells = (
        counted.where(F.size("cells") > 0)
        .select(F.inline(F.arrays_zip("cells", "n")))
        .groupBy("cells")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    out = np.zeros(COUNTERS, np.int64)
    out[cells["cells"].to_numpy(np.int64)] = cells["n"].to_numpy(np.int64)
    return out


def prefix_length(order: np.ndarray, percent: int) -> int:
    """How many of a document's shingles to index, given the estimated number of documents holding each, in order.

    The shortest prefix that can miss nothing is lengthened by some matches;
    the choice weighs index entries read against candidates left to compare.
    At most (entries / matches) documents can have that many matches.
    """
    n = len(order)
    least = -(-percent * n // 100)
    base = 2 + n // 64
    entries = np.cumsum(order + 1.0)
    options = [m for m in (base, 2 * base, 4 * base) if m <= least] or [least]
    cost = [entries[n - least + m - 1] * (1 + n / (8 * m)) for m in options]
    return n - least + options[int(np.argmin(cost))]


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n, a, b, rare, prefix): set size, 128-bit digest of the set, and the shingles to index.

    The first `rare` shingles of a prefix are those whose cell counts no more than nine tenths of all cells do.
    """
    counts = shingle_counts(docs, width)
    excess = np.maximum(counts - int(np.quantile(counts, 0.9)), 0)
    shared = docs.sparkSession.sparkContext.broadcast(excess)

    def prefix(texts: list[bytes]) -> dict[str, object]:
        text, h = shingles(texts, width)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        held = shared.value[(h >> U64(46)).astype(np.int64)]
        a, b = np.cumsum(np.r_[U64(0), mix(h)], dtype=U64), np.cumsum(np.r_[U64(0), mix(h ^ U64(0x5BD1E995))], dtype=U64)
        out, rare = [], []
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            # Hashes are sorted already, so a stable sort by count makes one order for all documents.
            order = np.argsort(held[lo:hi], kind="stable")
            order = order[: prefix_length(held[lo:hi][order], percent)] if hi > lo else order
            out.append(h[lo:hi][order])
            rare.append(np.count_nonzero(held[lo:hi][order] == 0))
        return {
            "n": np.diff(bounds),
            "a": (a[bounds[1:]] - a[bounds[:-1]]).view(np.int64),
            "b": (b[bounds[1:]] - b[bounds[:-1]]).view(np.int64),
            "rare": np.array(rare, np.int64),
            "prefix": lists(np.concatenate(out).view(np.int64), np.array([len(x) for x in out])),
        }

    return map_texts(docs, prefix, "n bigint, a bigint, b bigint, rare bigint, prefix array<bigint>")


def _with_partners(entries: DataFrame, percent: int) -> DataFrame:
    """`entries` of the classes that hold enough of these shingles to be similar to another class.

    Two similar classes have at least as many in common as `prefix_length` asks
    of the smaller one, and that is no smaller than `percent` of the larger one.
    """
    share = lambda n: F.ceil(n * percent / F.lit(100))
    least = F.least(2 + F.floor(share(F.col("n")) / 64), share(share(F.col("n"))))
    own = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return entries.withColumn("own", own).where(F.col("own") >= least).drop("own")


def _needed(percent: int) -> Column:
    """Common prefix shingles that similar documents x and y have at least."""
    overlap = F.ceil(F.lit(percent) * (F.col("nx") + F.col("ny")) / F.lit(100 + percent))
    return F.greatest(F.lit(1), overlap + F.least(F.col("px") - F.col("nx"), F.col("py") - F.col("ny")))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): the components of those `pairs` whose whole sets are similar enough."""
    x = sets.select(F.col("id").alias("x"), F.col("shingles").alias("sx"))
    y = sets.select(F.col("id").alias("y"), F.col("shingles").alias("sy"))
    both = F.size(F.array_intersect("sx", "sy"))
    return stored(
        pairs.select("x", "y", "cx", "cy").join(x, "x").join(y, "y")
        .where(both * (100 + percent) >= (F.size("sx") + F.size("sy")) * percent)
        .select(F.col("cx").alias("src"), F.col("cy").alias("dst")).distinct(),
        "links",
    )


def _open(entries: DataFrame) -> DataFrame:
    """`entries` without shingles whose classes all lie in one component."""
    mixed = entries.groupBy("token").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo <> hi").select("token")
    return entries.join(mixed, "token").select(entries.columns)


def _named(entries: DataFrame, names: DataFrame) -> DataFrame:
    """`entries` with the components that `names` (c, component) gives."""
    return entries.join(names, "c", "left").withColumn("c", F.coalesce("component", "c")).select(entries.columns)


def _follow_hubs(entries: DataFrame, links: DataFrame) -> DataFrame:
    """`entries` with every component under the name of the hub that most others link to, of those it links to.

    One step joins most of a group, and the rest is left to the next round.
    """
    hubs = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    every = links.join(hubs, "dst").select(F.col("src").alias("c"), "dst", "n").unionByName(hubs.select(F.col("dst").alias("c"), "dst", "n"))
    return _named(entries, every.groupBy("c").agg(F.max_by("dst", F.struct("n", "dst")).alias("component")))


def _often(entries: DataFrame, percent: int) -> DataFrame:
    """`entries` of the classes that hold enough of these shingles to be compared with a hub, and how many, as ``common``."""
    own = entries.groupBy("id", "n", "p").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") * 4 >= F.col("p") - F.col("n") + F.ceil(F.col("n") * percent / F.lit(100)))
    return entries.join(own.select("id", "common"), "id")


_SIDES = ("x", "y", "nx", "ny", "px", "py", "cx", "cy")


def _hub_pairs(entries: DataFrame, round_: int, percent: int) -> DataFrame:
    """Pairs of each shingle's classes with a few of them, chosen anew in each round.

    Copies with few changes hold most of their group's common shingles and are
    close to most of the group, so they come first.  Later rounds take classes
    that no hub has reached, in random order.
    """
    chance = [F.xxhash64("id", F.lit(round_ * HUBS + k)) for k in range(HUBS)]
    keys = [F.struct((F.col("c") != F.col("id") if round_ else -F.col("common")).alias("first"), c.alias("then")) for c in chance]
    hubs = entries.groupBy("token").agg(F.array(*[F.min(F.struct(h.alias("h"), "id", "c", "n", "p")) for h in keys]).alias("hubs"))
    hubs = hubs.select("token", F.explode("hubs").alias("hub"))
    return (
        entries.join(hubs, "token").where("c <> hub.c")
        .select(F.col("id").alias("x"), F.col("hub.id").alias("y"), F.col("n").alias("nx"), F.col("hub.n").alias("ny"),
                F.col("p").alias("px"), F.col("hub.p").alias("py"), F.col("c").alias("cx"), F.col("hub.c").alias("cy"))
        .groupBy(*_SIDES).count()
        # A hub need not be one for every common shingle, so fewer matches are enough here.
        .where(F.col("count") * 4 >= _needed(percent))
    )


def _with_rest(entries: DataFrame, percent: int) -> DataFrame:
    """`entries` with ``rest``, how many shingles of the whole set are not known to be rare, and ``close``.

    A shingle is rare when its cell counts few and at most `HEAVY` classes index it.
    A class is close when another of its size could be similar without a common rare shingle.
    If a prefix ends among the rare shingles, others may follow it, and the class counts as close.
    """
    # A class has as many entries as its prefix is long, and no more.
    spread = F.count_if(F.col("few") & ~F.col("light")).over(Window.partitionBy("id"))
    rest = F.col("n") - F.col("rare") + spread
    close = (F.col("rare") == F.col("p")) | (F.col("rest") * (100 + percent) >= F.col("n") * 2 * percent)
    return entries.withColumn("rest", rest).withColumn("close", close)


def _packed(entries: DataFrame) -> DataFrame:
    """`entries` with one row for all shingles of a class that have the same ``key``, in the array ``tokens``.

    Shingles of one passage, or of one group of near copies, mostly have the same classes.  The key of a
    rare shingle is the first two classes that hold it, in an order that is random but the same for all.
    Others take the one class that holds them, preferably one that holds little else, so a large group
    has a few keys and not one for each shingle.
    """
    sides = ["light", "id", "n", "p", "c", "rare", "rest", "close"]
    # At most `HEAVY` classes hold a rare shingle, so these lists are short.
    holders = F.collect_list(F.xxhash64("id")).over(Window.partitionBy("token"))
    light = entries.where("light").withColumn("key", F.xxhash64(F.slice(F.array_sort(holders), 1, 2)))
    often = entries.where("NOT light")
    central = F.struct((F.col("n") - F.col("rest")) / F.col("p"), F.xxhash64("id"))
    keys = often.groupBy("token").agg(F.xxhash64(F.min_by("id", central)).alias("key"))
    keyed = light.select("token", "key", *sides).unionByName(often.join(keys, "token").select("token", "key", *sides))
    return keyed.groupBy("key", *sides).agg(F.collect_list("token").alias("tokens"))


def _all_pairs(entries: DataFrame, percent: int, by_size: bool = False) -> DataFrame:
    """Every pair of classes in different components with enough common prefix shingles.

    Pairs without a common rare shingle are only listed if the rest of both sets
    allows a link.  Two classes that are not close never are such a pair.  With
    `by_size`, classes are also partitioned by the size of their sets, and each
    one meets only its own partition and the two beside it.
    """
    # Partitions are slightly wider than the sizes of similar sets can differ, so rounding loses none.
    band = F.floor(F.log("n") / (math.log(100 / percent) + 1e-6)) if by_size else F.lit(0)
    packed = stored(_packed(entries), "packed").withColumn("band", band)
    x, y = (
        packed.select("light", "key", "band", *[F.col(c).alias(f"{c}{s}") for c in ("n", "p", "c", "rare", "rest", "close", "tokens")], F.col("id").alias(s))
        for s in "xy"
    )
    y = y.where("light OR closey")
    if by_size:
        y = y.withColumn("band", F.explode(F.array(*[F.col("band") + k for k in (-1, 0, 1)])))
    alike = F.least("nx", "ny") * 100 >= F.greatest("nx", "ny") * percent
    once = (F.col("cx") != F.col("cy")) & (F.struct("closex", "cx") < F.struct("closey", "cy"))
    ends = (F.col("rarex") == F.col("px")) | (F.col("rarey") == F.col("py"))
    most = F.when(ends, F.greatest("restx", "resty")).otherwise(F.least("restx", "resty"))
    possible = most * (100 + percent) >= (F.col("nx") + F.col("ny")) * percent
    # Of a pair listed for its rare shingles alone, the others have not been counted.
    uncounted = F.least(F.col("restx") - F.col("nx") + F.col("px"), F.col("resty") - F.col("ny") + F.col("py"))
    return (
        x.join(y, (x.light == y.light) & (x.key == y.key) & (x.band == y.band) & once & alike & (x.light | possible) & F.arrays_overlap("tokensx", "tokensy"))
        .groupBy(*_SIDES, F.when(possible, 0).otherwise(uncounted).alias("uncounted"))
        .agg(F.sum(F.size(F.array_intersect("tokensx", "tokensy"))).alias("count"))
        .where(F.col("count") + F.col("uncounted") >= _needed(percent))
    )


def _names(keyed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, by_size: bool) -> DataFrame:
    """(a, b, component) for every class of equal sets; see `groups_of_sets`."""
    classes = stored(
        keyed.where("n > 0 AND doc_id IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n", "rare", "prefix")]),
        "classes",
    )
    sizes = classes.select("id", "n", F.size("prefix").cast("long").alias("p"), "rare")
    entries = classes.select("id", "rare", F.posexplode("prefix").alias("at", "token")).select("id", "token", F.expr("at < rare").alias("few"))
    repeated = stored(entries.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "repeated")
    entries = _with_partners(entries.join(repeated, "token").join(sizes, "id"), percent)
    entries = stored(entries.withColumn("c", F.col("id")).withColumn("light", F.expr(f"few AND held <= {HEAVY}")), "entries")

    def sets(ids: DataFrame) -> DataFrame:
        return stored(sets_of(ids.select(F.col("id").alias("doc_id")).distinct()).withColumnRenamed("doc_id", "id"), "sets")

    links = []
    heavy = stored(_often(entries.where(F.col("held") > HEAVY), percent), "heavy")
    if not heavy.isEmpty():
        heavy_sets = sets(heavy)
        found = [0]
        while len(found) == 1 or found[-1] * FEW > found[1]:
            near = _links(_hub_pairs(heavy, len(links), percent), heavy_sets, percent)
            found.append(near.count())
            if found[-1]:
                heavy = stored(_open(_follow_hubs(heavy, near)), "heavy")
                links.append(near)
    if links:
        # Every class is still its own component here, so its name comes with its id, in the same shuffle as what follows.
        merged = connected_components(reduce(DataFrame.unionByName, links)).withColumnRenamed("node", "id")
        entries = entries.join(merged, "id", "left").withColumn("c", F.coalesce("component", "id")).drop("component")
    entries = stored(_open(_with_rest(entries, percent)), "open")
    pairs = stored(_all_pairs(entries, percent, by_size), "pairs")
    links.append(_links(pairs, sets(pairs.select(F.explode(F.array("x", "y")).alias("id"))), percent))
    groups = connected_components(reduce(DataFrame.unionByName, links)).select(F.col("node").alias("id"), "component")
    names = classes.select("a", "b", "id").join(groups, "id", "left").select("a", "b", F.coalesce("component", "id").alias("component"))
    return stored(names, "names", lasting=True)


def groups_of_sets(keyed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, by_size: bool = False) -> DataFrame:
    """(doc_id, n, component_id) for every row of `keyed`, which has the columns of `prefixes` and is read several times.

    `sets_of` gives the whole sets (doc_id, shingles) of some documents (doc_id).
    """
    with temporary_tables(keyed.sparkSession):
        names = _names(keyed, sets_of, percent, by_size)
    return (
        keyed.select("doc_id", "n", "a", "b").join(names, ["a", "b"], "left")
        .select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Two documents link when 100 * common >= percent * union over their sets of
    distinct `width`-word shingles; component_id is the least doc_id reachable
    by links.  Words are split at ASCII white space, with A-Z in lower case.  A
    text of fewer words is one shingle; a text without words, or NULL, links
    with nothing.  Rows that repeat a doc_id count as one document.  A row
    without doc_id takes no part and has no component.  Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")

    def whole(texts: list[bytes]) -> dict[str, object]:
        text, h = shingles(texts, width)
        return {"shingles": lists(h.view(np.int64), np.bincount(text, minlength=len(texts)))}

    keyed = stored(prefixes(docs, width, percent), "prefixes")
    groups = groups_of_sets(keyed, lambda ids: map_texts(docs.join(ids, "doc_id", "left_semi"), whole, "shingles array<bigint>"), percent)
    return groups.withColumnRenamed("n", "n_shingles")


def ngram_jaccard_join(spark, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85)


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document, that of the least doc_id, for each group of similar ones; rows without doc_id stay."""
    groups = similar_groups(docs, width, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).unionByName(
        docs.where("doc_id IS NULL")
    )

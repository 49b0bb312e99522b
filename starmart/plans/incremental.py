"""The review star kept current from newly landed files alone.

Each run loads the files that no earlier run loaded and adds a part to every
table, so old facts are never rewritten:

* Dimension rows that are new get surrogate keys above all earlier ones.  A key,
  once given, stays.
* New reviews meet the whole business dimension.  Those without a match wait in
  a small snapshot of their own, with no key.
* New business rows meet the reviews loaded before.  Waiting reviews get their
  key.  A business that was listed already adds one more fact to each of its
  reviews; these are read from the facts that carry its smallest key, since
  every review has exactly one of them.

All parts of a run become visible together when its list of files is written.
A run that stopped before that leaves nothing behind that readers see, and the
next one loads the same files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import normalize
from starmart.operators.versioned import TableSet
from starmart.plans import star

FACT_COLUMNS = ["user_id", "business_sk", "date_id", "rating", "has_response", "has_picture", "review_text"]
BUCKETS = 16


def _unknown(rows: DataFrame, known: DataFrame | None, columns: list[str]) -> DataFrame:
    """`rows` whose `columns` stand in no row of `known`, NULLs being equal."""
    if known is None:
        return rows
    other = known.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return rows.join(other, same, "left_anti")


def _keyed_after(rows: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """`rows`, which have deterministic keys of their own, with these moved above all keys of `known`."""
    above = 0 if known is None else known.agg(F.max(key)).first()[0]
    return rows if above is None else rows.withColumn(key, F.col(key) + F.lit(above + 1))


def _bucket(gmap_id: str = "gmap_id") -> Column:
    return F.pmod(F.xxhash64(gmap_id), F.lit(BUCKETS)).cast("int").alias("bucket")


class ReviewStar:
    """The four star tables under `root`, and the runs that fill them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableSet(spark, root)

    def table(self, name: str) -> DataFrame | None:
        """dim_user, dim_business, dim_date or fact_review after the last finished run, or None before the first."""
        rows = self.store.all(name)
        if name != "fact_review" or rows is None:
            return rows
        waiting = self.store.latest("waiting").withColumn("business_sk", F.lit(None).cast("long"))
        return rows.select(FACT_COLUMNS).unionByName(waiting.select(FACT_COLUMNS))

    def load(self, lines: DataFrame) -> bool:
        """Loads the files of `lines` that are new; False when there are none, and then nothing changes."""
        ledger = self.store.ledger()
        files = lines.select("path").distinct()
        files = files if ledger is None else files.join(ledger, "path", "left_anti")
        files = self.store.write(files, "files")
        if files.isEmpty():
            return False
        parsed = self.store.write(normalize.parsed_lines(lines.join(files, "path", "left_semi")), "lines")
        reviews = parsed.where(F.col("review").isNotNull()).select("review.*")
        self._add_dimension("dim_user", star.build_dim_user(reviews), "user_sk", ["user_id", "reviewer_name"])
        times = star.build_dim_date(reviews)
        self.store.write(_unknown(times, self.store.all("dim_date"), ["date_id"]), "dim_date")
        listed = star.build_dim_business(parsed.where(F.col("business").isNotNull()).select("business.*"))
        earlier = self.store.all("dim_business")
        added = self._add_dimension("dim_business", listed, "business_sk", [c for c in listed.columns if c != "business_sk"])
        self._add_facts(reviews, earlier, added)
        self.store.commit(files)
        return True

    def _add_dimension(self, name: str, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
        known = self.store.all(name)
        return self.store.write(_keyed_after(_unknown(rows, known, columns), known, key), name)

    def _add_facts(self, reviews: DataFrame, earlier: DataFrame | None, added: DataFrame) -> None:
        keys = lambda dim: dim.select(F.col("business_gmap_id").alias("gmap_id"), "business_sk").where(F.col("gmap_id").isNotNull())
        new_keys = keys(added)
        all_keys = new_keys if earlier is None else new_keys.unionByName(keys(earlier))
        rows = reviews.select("gmap_id", "user_id", F.col("review_time").alias("date_id"), "rating", "has_response", "has_picture", F.col("text").alias("review_text"))
        met = rows.join(all_keys, "gmap_id", "left")
        # A review without a business id can never get a key, so it need not wait.
        facts = met.where(F.col("business_sk").isNotNull() | F.col("gmap_id").isNull())
        waiting = rows.where(F.col("gmap_id").isNotNull()).join(all_keys, "gmap_id", "left_anti")
        if earlier is not None:
            waited = self.store.latest("waiting")
            facts = facts.unionByName(waited.join(new_keys, "gmap_id"))
            waiting = waiting.unionByName(waited.join(new_keys, "gmap_id", "left_anti"))
            facts = facts.unionByName(self._again(keys(earlier), new_keys))
        # Sorted files let a later run skip the parts that hold none of the buckets it needs.
        self.store.write(facts.select(*FACT_COLUMNS, _bucket()).sortWithinPartitions("bucket"), "fact_review")
        self.store.write(waiting, "waiting")

    def _again(self, earlier: DataFrame, new_keys: DataFrame) -> DataFrame:
        """The reviews of businesses listed before, once more for each of their new dimension rows."""
        both = earlier.groupBy("gmap_id").agg(F.min("business_sk").alias("known_sk")).join(new_keys, "gmap_id")
        buckets = [r.bucket for r in both.select(_bucket()).distinct().collect()]
        facts = self.store.all("fact_review").where(F.col("bucket").isin(buckets)).withColumnRenamed("business_sk", "known_sk")
        return facts.join(both, "known_sk").drop("known_sk", "bucket")

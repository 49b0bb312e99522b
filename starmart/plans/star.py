"""The review star schema: user, business and date dimensions around a review fact.

Dimensions are distinct rows of the normalised inputs, NULLs comparing equal.
They are not unique on their natural key: a reviewer with two names gets two
user rows, and a business listed with another address or state gets two
business rows, so the fact lookup multiplies such reviews (one row per matching
business row, or one row with a NULL key when nothing matches).

The full refresh parses every line once into a staging table, builds the four
tables from it, and reads the business keys back before the fact join, so the
fact keys always agree with the written dimension.  No table changes before all
input has been read.  Every table is overwritten; because keys depend only on
the data, a rerun after a stop leaves the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar
from starmart.functions.files import ROUTED_SUFFIX
from starmart.operators import normalize
from starmart.operators.keys import with_surrogate_key
from starmart.sources.landing import landed_rows, many_small_files, with_line_numbers
from starmart.sources.sinks import ParquetTables, Tables

BUSINESS_ATTRIBUTES = [
    "gmap_id", "business_name", "description", "address", "url", "longitude",
    "latitude", "category", "price", "hours", "state",
]
STAR_TABLES = ("dim_user", "dim_date", "dim_business", "fact_review")


def build_dim_user(reviews: DataFrame) -> DataFrame:
    """One row per distinct (user_id, name), NULLs equal, with a surrogate key."""
    users = reviews.select("user_id", F.col("name").alias("reviewer_name")).distinct()
    return with_surrogate_key(users, "user_sk").select("user_sk", "user_id", "reviewer_name")


def build_dim_business(businesses: DataFrame) -> DataFrame:
    """Distinct business attribute sets (rating and review count left out) with a surrogate key last."""
    attrs = businesses.select(*BUSINESS_ATTRIBUTES).distinct()
    keyed = with_surrogate_key(attrs, "business_sk")
    return keyed.select(
        F.col("gmap_id").alias("business_gmap_id"),
        *[c for c in BUSINESS_ATTRIBUTES if c != "gmap_id"],
        "business_sk",
    )


def build_dim_date(reviews: DataFrame) -> DataFrame:
    """One row per distinct review millisecond with UTC calendar parts; a NULL time gives one all-NULL row."""
    times = reviews.select(F.col("review_time").alias("date_id")).distinct()
    ts = calendar.ms_to_timestamp(F.col("date_id"))
    return times.select(
        "date_id",
        ts.alias("full_timestamp"),
        F.to_date(ts).alias("review_date"),
        F.weekofyear(ts).alias("week_of_year"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day_of_month"),
        calendar.weekday_name(ts).alias("day_of_week_name"),
        F.hour(ts).alias("hour"),
    )


def lookup_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, sk: str) -> DataFrame:
    """Left equi-join swapping `fact_key` for the dimension's `sk`; several matches multiply the row.

    Skewed keys (one business can hold a large share of reviews) are split by
    adaptive execution's skew-join handling; a small dimension is broadcast by
    the planner from its measured size.
    """
    d = dim.select(F.col(dim_key).alias("_dim_key"), F.col(sk))
    return fact.join(d, fact[fact_key] == d["_dim_key"], "left").drop("_dim_key", fact_key)


def build_fact_review(reviews: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Review facts with the business surrogate key, multiplied by business fan-out."""
    base = reviews.select("gmap_id", "user_id", "review_time", "text", "rating", "has_response", "has_picture")
    joined = lookup_key(base, dim_business, "gmap_id", "business_gmap_id", "business_sk")
    return joined.select(
        "user_id", "business_sk", F.col("review_time").alias("date_id"), "rating",
        "has_response", "has_picture", F.col("text").alias("review_text"),
    )


def load_review_star(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    tables: tuple[str, ...] = STAR_TABLES,
    sink: Tables | None = None,
) -> dict[str, DataFrame]:
    """Full refresh from landed lines to the four star tables, each overwritten; returns them as read back.

    The tables go to `sink`, without one to Parquet folders under `out_dir`.
    There the load also keeps its staging table, ``_staging/lines`` (one parse of
    the input), and the quarantine, ``rejected_lines``.  Tables are written in the
    order user, date, business, fact.
    """
    sink = sink or ParquetTables(out_dir)
    work = ParquetTables(out_dir)
    work.write(normalize.parsed_lines(lines), "_staging/lines")
    parsed = work.read(spark, "_staging/lines")
    reviews = parsed.where(F.col("review").isNotNull()).select("path", "line_no", "review.*")
    businesses = parsed.where(F.col("business").isNotNull()).select("path", "line_no", "business.*")
    rejects = parsed.where(F.col("rejected").isNotNull())
    work.write(normalize.rejected_of(with_line_numbers(rejects, parsed) if "block" in parsed.columns else rejects), "rejected_lines")

    builders = {
        "dim_user": lambda: build_dim_user(reviews),
        "dim_date": lambda: build_dim_date(reviews),
        "dim_business": lambda: build_dim_business(businesses),
        "fact_review": lambda: build_fact_review(
            reviews, sink.read(spark, "dim_business") if "dim_business" in tables else build_dim_business(businesses)
        ),
    }
    written: dict[str, DataFrame] = {}
    for table in STAR_TABLES:
        if table in tables:
            sink.write(builders[table](), table)
            written[table] = sink.read(spark, table)
    return written


def load_landing_folder(spark: SparkSession, folder: str, work_dir: str, sink: Tables | None = None) -> dict[str, DataFrame]:
    """Full refresh of the star from the gzipped JSON Lines files at any depth of `folder`; see `load_review_star`.

    Files are routed by name and each is read once.  A corrupt one fails the load before any table changes.
    """
    with many_small_files(spark):
        return load_review_star(spark, landed_rows(spark, folder, f"*{ROUTED_SUFFIX}"), work_dir, sink=sink)


def star_integrity_audit(
    dim_user: DataFrame, dim_business: DataFrame, dim_date: DataFrame, fact: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Counts of integrity problems of a star; every check always has a row."""

    def repeated(df: DataFrame, key: str) -> DataFrame:
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))

    def missing(df: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
        keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        return df.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti").agg(
            F.count(F.lit(1)).alias("v")
        )

    def named(df: DataFrame, check: str) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), F.col("v").cast("bigint").alias("v"))

    parts = [
        named(repeated(dim_user, "user_id"), "user_id_repeated"),
        named(repeated(dim_business, "business_gmap_id"), "gmap_id_repeated"),
        named(fact.agg(F.count_if(F.col("business_sk").isNull()).alias("v")), "fact_null_business"),
        named(fact.agg(F.count(F.lit(1)).alias("v")), "fact_fanout_extra"),
        named(reviews.agg((-F.count(F.lit(1))).alias("v")), "fact_fanout_extra"),
        named(missing(fact, "user_id", dim_user, "user_id"), "fact_user_missing"),
        named(missing(fact, "date_id", dim_date, "date_id"), "fact_date_missing"),
        named(repeated(dim_user, "user_sk"), "sk_repeated"),
        named(repeated(dim_business, "business_sk"), "sk_repeated"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check_name").agg(F.sum("v").cast("bigint").alias("violations"))

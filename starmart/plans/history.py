"""Tables kept current drop by drop: upserts, attribute history and incremental appends.

A *drop* is a set of newly landed files.  Every merge here is order-aware (it
compares arrival keys ``(landed_at, path, line_no)``), so a batch of several
drops merges like the same drops applied one by one, in any order, and the
ledger of merged files makes re-applying a file a no-op.

Merges are expressed as a union of the current table with the drop's rows
followed by one aggregation or window per key; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.versioned import BatchLog, VersionedTable

ARRIVAL = ("landed_at", "path", "line_no")


def _arrival():
    return F.struct(*[F.col(c) for c in ARRIVAL])


# ---------------------------------------------------------------- upserts


BUSINESS_VALUE_COLUMNS = [
    "business_name", "address", "url", "state", "description", "longitude", "latitude",
    "category", "avg_rating", "num_of_reviews", "price", "hours",
]


def merge_businesses(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """One row per gmap_id holding the attributes of its last row by arrival, with first_seen and updated_at.

    The state table keeps the arrival key of each business's current row in
    ``_key`` so later merges can compare it with new rows.
    """
    new = rows.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(
        F.max_by(F.struct(*BUSINESS_VALUE_COLUMNS), _arrival()).alias("_v"),
        F.max(_arrival()).alias("_key"),
        F.min("landed_at").alias("first_seen"),
    )
    if current is not None:
        new = new.unionByName(
            current.select("gmap_id", F.struct(*BUSINESS_VALUE_COLUMNS).alias("_v"), "_key", "first_seen")
        )
    merged = new.groupBy("gmap_id").agg(
        F.max_by("_v", "_key").alias("_v"), F.max("_key").alias("_key"), F.min("first_seen").alias("first_seen")
    )
    return merged.select(
        "gmap_id", *[F.col(f"_v.{c}").alias(c) for c in BUSINESS_VALUE_COLUMNS],
        "first_seen", F.col("_key.landed_at").alias("updated_at"), "_key",
    )


def merge_users(current: DataFrame | None, reviews: DataFrame) -> DataFrame:
    """One row per user_id: latest non-NULL name by arrival, first and last landing, review rows."""
    r = reviews.where(F.col("user_id").isNotNull())
    name_key = F.when(F.col("name").isNotNull(), _arrival())
    new = r.groupBy("user_id").agg(
        F.max_by("name", name_key).alias("latest_name"),
        F.max(name_key).alias("_name_key"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("reviews"),
    )
    if current is not None:
        new = new.unionByName(current.select(*new.columns))
    return new.groupBy("user_id").agg(
        F.max_by("latest_name", "_name_key").alias("latest_name"),
        F.max("_name_key").alias("_name_key"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("reviews").alias("reviews"),
    )


PATH_LEDGER = StructType([StructField("path", StringType())])


def apply_drops(
    spark: SparkSession, store: VersionedTable, rows: DataFrame, merge
) -> tuple[DataFrame, int | None]:
    """Merges the files of `rows` not yet in the store's ledger and commits a new version.

    The ledger holds one row per file, so a file that lands after others of its
    day is merged like any other, and none counts twice.  Returns (current
    table, committed version or None when nothing was new).
    """
    state = store.read()
    current, ledger = (state if state else (None, spark.createDataFrame([], PATH_LEDGER)))
    fresh = rows.join(ledger, "path", "left_anti")
    new_files = fresh.select("path").distinct()
    if new_files.isEmpty():
        return current, None
    v = store.commit(merge(current, fresh), ledger.unionByName(new_files))
    table, _ = store.read()
    return table, v


# ---------------------------------------------------------------- attribute history


TRACKED = ["business_name", "address", "price", "hours", "category", "state"]
HISTORY_COLUMNS = ["gmap_id", "version", *TRACKED, "valid_from", "valid_to", "is_current"]


def _changed(a: dict, b: dict):
    """True when any tracked value differs between two column sets (NULLs equal)."""
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~a[c].eqNullSafe(b[c])
    return cond


def merge_history(history: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Versioned history (SCD type 2) of the tracked attributes per gmap_id.

    Change points are found in two levels, so a business with a very large
    number of lines is spread over its files: first within each file, keeping
    its first line and the lines that differ from the one before; then per
    business over those few rows.  A stored version takes part with one sighting
    for every file that repeated it, kept in ``_seen``, so a file that landed
    earlier than others still opens a version at its own place.
    """
    new = rows.where(F.col("gmap_id").isNotNull()).withColumn("at", _arrival())
    in_file = Window.partitionBy("gmap_id", "path").orderBy("line_no")
    first = F.row_number().over(in_file) == 1
    differs = _changed({c: F.col(c) for c in TRACKED}, {c: F.lag(c).over(in_file) for c in TRACKED})
    seen = new.withColumn("_kept", first | differs).where("_kept").select("gmap_id", *TRACKED, "at")
    untouched = None
    if history is not None:
        ids = seen.select("gmap_id").distinct()
        untouched = history.join(ids, "gmap_id", "left_anti")
        known = history.join(ids, "gmap_id", "left_semi")
        seen = seen.unionByName(
            known.select("gmap_id", *TRACKED, F.explode("_seen").alias("at"))
        )
    order = Window.partitionBy("gmap_id").orderBy("at")
    opens = (F.row_number().over(order) == 1) | _changed({c: F.col(c) for c in TRACKED}, {c: F.lag(c).over(order) for c in TRACKED})
    versions = (
        seen.withColumn("_opens", opens.cast("int")).withColumn("version", F.sum("_opens").over(order).cast("int"))
        .groupBy("gmap_id", "version")
        .agg(F.min_by(F.struct(*TRACKED), "at").alias("v"), F.min("at.landed_at").alias("valid_from"), F.collect_list("at").alias("_seen"))
    )
    by_version = Window.partitionBy("gmap_id").orderBy("version")
    out = versions.select("gmap_id", "version", "v.*", "valid_from", "_seen")
    out = out.withColumn("valid_to", F.lead("valid_from").over(by_version)).withColumn("is_current", F.lead("version").over(by_version).isNull())
    out = out.select(*HISTORY_COLUMNS, "_seen")
    return out if untouched is None else out.unionByName(untouched.select(out.columns))


# ---------------------------------------------------------------- the business at the time of a review


VERSION_COLUMNS = ["version", "business_name", "price", "category", "state"]
SLICE_MS = 30 * 86_400_000


def reviews_as_of(reviews: DataFrame, versions: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """`reviews` with the version of their business that was listed when they were written, one row for each review.

    Reviews and versions of a business are put in one order of time, and every
    review takes over the last version before it.  So no review is ever joined
    with several versions.  Time is cut into slices, each beginning with the
    version that was valid then, so that the reviews of one very busy business
    spread over as many tasks as it has slices.  Slices end with the newest
    version, whatever the times of reviews.  A review keeps NULLs when it has no
    business id or time, or is older than the first version.
    """
    # A version counts from the first whole millisecond at or after its start, since reviews are timed in milliseconds.
    starts = versions.withColumn("_at", F.ceil(F.unix_micros("valid_from") / F.lit(1000)).cast("long"))
    starts = starts.withColumn("_until", F.lead("_at").over(Window.partitionBy("gmap_id").orderBy("version")))
    first, last = starts.agg(F.min("_at"), F.max("_at")).first()
    slice_of = lambda ms: F.floor((F.least(F.greatest(ms, F.lit(first or 0)), F.lit(last or 0)) - F.lit(first or 0)) / F.lit(slice_ms))
    ends = F.coalesce(F.col("_until"), F.lit(last))
    carried = starts.where(F.col("_until").isNull() | (F.col("_until") > F.col("_at"))).select(
        "gmap_id", F.col("_at"), F.struct(*VERSION_COLUMNS).alias("_v"), F.explode(F.sequence(slice_of(F.col("_at")), slice_of(ends))).alias("_slice")
    )
    own = ["path", "line_no", "gmap_id", "review_time", "rating"]
    dated = F.col("gmap_id").isNotNull() & F.col("review_time").isNotNull()
    timed = reviews.where(dated).select(*own, F.col("review_time").alias("_at"), slice_of(F.col("review_time")).alias("_slice"))
    # At the same moment the version comes first.
    order = Window.partitionBy("gmap_id", "_slice").orderBy("_at", F.col("_v").isNull(), "_v.version")
    together = timed.unionByName(carried, allowMissingColumns=True)
    found = together.withColumn("_found", F.last("_v", ignorenulls=True).over(order)).where(F.col("path").isNotNull())
    undated = reviews.where(~dated).select(*own)
    return found.select(*own, "_found.*").unionByName(undated, allowMissingColumns=True)


# ---------------------------------------------------------------- incremental append

def append_new_files(spark: SparkSession, log: BatchLog, lines: DataFrame, normalize_fn) -> int | None:
    """Appends the normalised rows of files not loaded before; returns the batch number or None.

    `normalize_fn(lines)` turns landed lines into rows (it routes, so stray
    files give no rows); every unseen path is recorded in the ledger, even one
    whose lines were all rejected, so it is never read again.
    """
    seen = log.ledger(PATH_LEDGER)
    unseen = lines.select("path").distinct().join(seen, "path", "left_anti")
    if unseen.isEmpty():
        return None
    fresh_lines = lines.join(unseen, "path", "left_semi")
    return log.append(normalize_fn(fresh_lines), unseen)

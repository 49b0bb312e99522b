"""Review analytics over the normalised reviews and businesses.

Inputs are the outputs of :mod:`starmart.operators.normalize` (with
``context=True`` where the landing time, file state or raw line is needed).
Aggregations are partial-then-final, so hot businesses and reviewers are
combined before any shuffle.  Where reviews meet businesses, reviews are first
reduced to one row per business id, so a business holding a large share of the
reviews adds one row to the join, not millions.  Spark counts
distinct values in two levels, first making the pairs of key and value distinct,
which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar, text
from starmart.functions import variant as V
from starmart.operators import normalize
from starmart.session import shared_dir

DAY_MS = 86_400_000


def _rate(flag: str):
    return F.avg(F.col(flag).cast("double"))


def business_review_stats(reviews: DataFrame) -> DataFrame:
    """Per business id: volume, rated volume, mean rating, response and picture rates, first and last time."""
    return reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        _rate("has_response").alias("response_rate"),
        _rate("has_picture").alias("picture_rate"),
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
    )


def state_review_stats(reviews: DataFrame) -> DataFrame:
    """Per state of the review file: reviews, distinct reviewers and businesses, mean rating."""
    return reviews.groupBy(F.col("file_state").alias("state")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("gmap_id").alias("businesses"),
        F.avg("rating").alias("avg_rating"),
    )


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar month of review time: reviews, mean rating, share with visible text."""
    ts = calendar.ms_instant(F.col("review_time"))
    return reviews.where(F.col("review_time").isNotNull()).groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg(text.has_visible_text(F.col("text")).cast("double")).alias("with_text_share"),
    )


def weekday_hour_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per UTC weekday name and hour of day."""
    ts = calendar.ms_instant(F.col("review_time"))
    return reviews.where(F.col("review_time").isNotNull()).groupBy(
        calendar.weekday_name(ts).alias("day_of_week_name"), F.hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("reviews"))


def top_businesses_per_state(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The `n` most reviewed business ids per state, ties by id; the per-state limit is pushed below the shuffle."""
    counts = reviews.where(F.col("gmap_id").isNotNull()).groupBy(
        F.col("file_state").alias("state"), "gmap_id"
    ).agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("state").orderBy(F.col("reviews").desc(), F.col("gmap_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "state", "rank", "gmap_id", "reviews"
    )


def _per_business_reviews(reviews: DataFrame) -> DataFrame:
    """One row per non-NULL gmap_id: review rows, rated rows and the rating sum."""
    return reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.count("rating").alias("_rated"),
        F.sum("rating").alias("_rating_sum"),
    )


def _group_reviews_by_attribute(attr: DataFrame, key: str, reviews: DataFrame) -> DataFrame:
    """Per attribute value: distinct business ids, their review rows and mean rating."""
    per_business = _per_business_reviews(reviews)
    joined = attr.join(per_business, "gmap_id", "left")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("_rating_sum") / F.sum("_rated")).alias("avg_rating"),
    )


def category_review_stats(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category listed by any business row: businesses, their reviews and mean rating."""
    cats = businesses.where(F.col("gmap_id").isNotNull() & F.col("category").isNotNull()).select(
        "gmap_id", F.explode(F.split("category", ", ")).alias("category")
    ).distinct()
    return _group_reviews_by_attribute(cats, "category", reviews).select("category", "businesses", "reviews", "avg_rating")


def price_level_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per price level (NULL included) carried by any row of a business: businesses, reviews, mean rating."""
    levels = businesses.where(F.col("gmap_id").isNotNull()).select("gmap_id", "price").distinct()
    return _group_reviews_by_attribute(levels, "price", reviews).select("price", "businesses", "reviews", "avg_rating")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, businesses, names, first and last time, mean rating."""
    return reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("gmap_id").alias("businesses"),
        F.count_distinct("name").alias("names"),
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
        F.avg("rating").alias("avg_rating"),
    )


def reviewers_with_many_names(reviews: DataFrame) -> DataFrame:
    """Reviewer ids seen under two or more distinct names, names sorted by code point."""
    pairs = reviews.where(F.col("user_id").isNotNull() & F.col("name").isNotNull()).select("user_id", "name").distinct()
    return (
        pairs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("name")).alias("names"))
        .where(F.col("name_count") >= 2)
        .select("user_id", "name_count", "names")
    )


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per rating value, NULL as its own bucket, with each bucket's share."""
    h = reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    return h.select("rating", "reviews", (F.col("reviews") / F.sum("reviews").over(Window.partitionBy())).alias("share"))


def business_hours_long(businesses: DataFrame) -> DataFrame:
    """Opening hours as one row per distinct (business id, state, day, hours text)."""
    b = businesses.where(F.col("gmap_id").isNotNull() & F.col("hours").isNotNull())
    return b.select("gmap_id", "state", F.explode("hours").alias("h")).select(
        "gmap_id", "state", F.get("h", 0).alias("day"), F.get("h", 1).alias("hours")
    ).distinct()


def geo_cell_density(businesses: DataFrame) -> DataFrame:
    """Distinct business ids per one-degree latitude/longitude cell of the business dimension's rows.

    Coordinates too large for a whole number lie in no cell and are left out.
    """
    b = businesses.where(F.col("gmap_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = b.select(
        F.floor("latitude").try_cast("int").alias("lat_cell"), F.floor("longitude").try_cast("int").alias("lon_cell"), "gmap_id"
    ).where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()).distinct()
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("businesses"))


def _arrival_key():
    return F.struct("landed_at", "path", "line_no")


def listed_vs_observed_rating(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed rating of a business's latest metadata line against the mean of its loaded review ratings."""
    listed = businesses.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(
        F.max_by("avg_rating", _arrival_key()).alias("listed_rating")
    )
    observed = reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(
        F.avg("rating").alias("observed_rating"), F.count("rating").alias("observed_count")
    )
    return listed.join(observed, "gmap_id").select(
        "gmap_id", "listed_rating", "observed_rating", "observed_count",
        (F.col("observed_rating") - F.col("listed_rating")).alias("difference"),
    )


def review_word_frequencies(reviews: DataFrame) -> DataFrame:
    """Per lower-cased word: total occurrences and reviews containing it.

    Copies of a review count as one review.  The words of a review are sorted
    within its row, and the first of equal ones is marked, so (review, word)
    pairs are never grouped and a task holds little more than the vocabulary.
    """
    per_review = reviews.where(F.col("text").isNotNull()).groupBy("path", "line_no").agg(F.collect_list("text").alias("texts"))
    ordered = F.sort_array(F.flatten(F.transform("texts", text.words)))
    mark = lambda words: F.transform(words, lambda w, i: F.struct(w.alias("word"), ((i == 0) | (F.get(words, i - 1) != w)).alias("first")))
    # As the argument of a function, the sorted words are computed once and not again for each word.
    return per_review.select(F.inline(F.flatten(F.transform(F.array(ordered), mark)))).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("reviews")
    )


def review_keyword_search(reviews: DataFrame, word: str = "rude") -> DataFrame:
    """Reviews whose text has `word` as a whole word, ignoring case."""
    return reviews.where(text.contains_word(F.col("text"), word)).select(
        "path", "line_no", "gmap_id", "user_id", "rating", "text"
    )


def rolling_business_rating(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per business and UTC review day: reviews and mean rating over the trailing `days` calendar days.

    Reviews are reduced to one row per (business, day) before the window, so a
    hot business's window partition holds one row per day.
    """
    r = reviews.where(F.col("gmap_id").isNotNull() & F.col("review_time").isNotNull() & F.col("rating").isNotNull())
    daily = r.groupBy("gmap_id", F.to_date(calendar.ms_instant(F.col("review_time"))).alias("review_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    w = Window.partitionBy("gmap_id").orderBy(F.unix_date("review_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "gmap_id", "review_date",
        F.sum("_n").over(w).alias("window_reviews"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias(f"avg_rating_{days}d"),
    )


def first_and_latest_review(reviews: DataFrame) -> DataFrame:
    """Per business: time and reviewer of its first and of its most recent review."""
    r = reviews.where(F.col("gmap_id").isNotNull() & F.col("review_time").isNotNull())
    key = F.struct("review_time", "path", "line_no")
    agg = r.groupBy("gmap_id").agg(
        F.min_by(F.struct("review_time", "user_id"), key).alias("f"),
        F.max_by(F.struct("review_time", "user_id"), key).alias("l"),
    )
    return agg.select(
        "gmap_id",
        F.col("f.review_time").alias("first_time"), F.col("f.user_id").alias("first_user_id"),
        F.col("l.review_time").alias("latest_time"), F.col("l.user_id").alias("latest_user_id"),
    )


def repeat_reviewers(reviews: DataFrame) -> DataFrame:
    """(reviewer, business) pairs with two or more distinct review times."""
    r = reviews.where(F.col("user_id").isNotNull() & F.col("gmap_id").isNotNull() & F.col("review_time").isNotNull())
    per_time = r.groupBy("user_id", "gmap_id", "review_time").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_time.groupBy("user_id", "gmap_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_reviews"),
            F.sum("_n").alias("rows"),
            F.min("review_time").alias("first_time"),
            F.max("review_time").alias("last_time"),
        )
        .where(F.col("distinct_reviews") >= 2)
    )


def owner_response_latency(lines: DataFrame) -> DataFrame:
    """Per state: answered reviews and the mean and maximum hours from review to owner response."""
    parsed = normalize.routed(lines, normalize.REVIEW, normalize.REVIEW_KEYS).where(F.col("_obj").isNotNull())
    obj = F.col("_obj")
    fields = normalize.review_fields(obj)
    resp = obj["resp"]
    resp_time = V.integer_or_null(V.field(resp, "time"))
    r = parsed.select(
        F.col("file_state").alias("state"),
        fields["review_time"].alias("review_time"),
        fields["has_response"].alias("has_response"),
        resp_time.alias("resp_time"),
    ).where(F.col("has_response") & F.col("resp_time").isNotNull() & F.col("review_time").isNotNull())
    latency = (F.col("resp_time") - F.col("review_time")) / F.lit(3_600_000.0)
    return r.groupBy("state").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(latency).alias("avg_latency_hours"),
        F.max(latency).alias("max_latency_hours"),
    )


def landing_lag_stats(reviews: DataFrame, late_after_ms: int = 30 * DAY_MS) -> DataFrame:
    """Per UTC landing day: reviews landed, those landed over 30 days after they were written, and the largest lag."""
    r = reviews.where(F.col("review_time").isNotNull())
    lag = calendar.epoch_ms(F.col("landed_at")) - F.col("review_time")
    return r.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(lag > late_after_ms).alias("late_reviews"),
        (F.max(lag) / F.lit(float(DAY_MS))).alias("max_lag_days"),
    )


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose business id is NULL or unknown to the metadata, grouped by that id."""
    per_id = reviews.groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
    )
    known = businesses.where(F.col("gmap_id").isNotNull()).select("gmap_id").distinct()
    return per_id.join(known, "gmap_id", "left_anti")


def review_fanout(dim_business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business ids with several dimension rows, their reviews and the fact rows the fan-out adds."""
    dims = dim_business.where(F.col("business_gmap_id").isNotNull()).groupBy(
        F.col("business_gmap_id").alias("gmap_id")
    ).agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.sort_array(F.collect_set("state")).alias("states"),
    ).where(F.col("dim_rows") >= 2)
    per_id = reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(F.count(F.lit(1)).alias("reviews"))
    out = dims.join(per_id, "gmap_id", "left").withColumn("reviews", F.coalesce("reviews", F.lit(0).cast("bigint")))
    return out.select(
        "gmap_id", "dim_rows", "reviews",
        (F.col("reviews") * (F.col("dim_rows") - 1)).alias("extra_fact_rows"), "states",
    )


def duplicate_review_lines(reviews: DataFrame) -> DataFrame:
    """Good review lines sent more than once byte for byte: copies, files and the first landing.

    Lines are compared by a 128-bit digest, first within each file, so only the text of repeated lines is fetched.
    """
    keyed = reviews.withColumns({"_a": F.xxhash64("line"), "_b": F.xxhash64(F.lit(1), "line")})
    first = F.struct("landed_at", "path", "line_no", "gmap_id", "user_id")
    per_file = keyed.groupBy("_a", "_b", "path").agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias("f"))
    repeated = per_file.groupBy("_a", "_b").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files"), F.min("f").alias("f")
    ).where(F.col("copies") >= 2)
    place = repeated.select("*", "f.path", "f.line_no")
    # A line number may repeat within a file, so one text is kept for each digest.
    texts = keyed.select("_a", "_b", "path", "line_no", "line")
    return place.join(texts, ["_a", "_b", "path", "line_no"]).dropDuplicates(["_a", "_b"]).select(
        "line", "copies", "files",
        F.col("path").alias("first_path"), F.col("line_no").alias("first_line_no"),
        F.col("f.gmap_id").alias("gmap_id"), F.col("f.user_id").alias("user_id"),
    )


CONFLICT_ATTRIBUTES = [
    "address", "business_name", "category", "description", "hours", "latitude", "longitude", "price", "state", "url",
]


def business_attribute_conflicts(businesses: DataFrame) -> DataFrame:
    """Per business id, the attributes that take several values (NULL is a value) across its metadata lines."""
    b = businesses.where(F.col("gmap_id").isNotNull())
    versions = b.groupBy("gmap_id", *CONFLICT_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n"))
    agg = versions.groupBy("gmap_id").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("n_versions"),
        *[F.count_distinct(F.struct(F.col(a).alias("v"))).alias(f"_d_{a}") for a in CONFLICT_ATTRIBUTES],
    )
    conflicting = F.filter(
        F.array(*[F.when(F.col(f"_d_{a}") > 1, F.lit(a)) for a in CONFLICT_ATTRIBUTES]), lambda x: x.isNotNull()
    )
    return agg.select("gmap_id", F.col("lines").cast("bigint").alias("lines"), conflicting.alias("conflicting"), "n_versions").where(
        F.size("conflicting") > 0
    )


def approx_distinct_reviewers_by_state(reviews: DataFrame) -> DataFrame:
    """Per state: estimated distinct reviewers (HyperLogLog++, 1% standard error) and exact review rows."""
    r = reviews.withColumnRenamed("file_state", "state")
    return r.groupBy("state").agg(
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("reviews"),
    )


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: texts and approximate 50th, 90th and 99th percentile of text length in code points."""
    r = reviews.where(F.col("text").isNotNull() & (F.col("text") != "")).select(
        F.col("file_state").alias("state"), F.length("text").alias("n")
    )
    q = r.groupBy("state").agg(
        F.count(F.lit(1)).alias("texts"), F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select("state", "texts", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_reviewers(reviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Reviewers holding at least `min_share` of the review rows, found with mergeable summaries."""
    from starmart.operators.sketches import heavy_hitters

    return heavy_hitters(reviews, "user_id", min_share).select("user_id", "approx_reviews", "share")


def stratified_review_sample(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each review kept with probability `fraction`, independently (so separately within every state)."""
    from starmart.operators.sketches import bernoulli_sample

    kept = bernoulli_sample(reviews, fraction, seed, ["path", "line_no"])
    return kept.select(
        F.col("file_state").alias("state"), "path", "line_no", "user_id", "gmap_id", "rating", "review_time", "text"
    )


def _node(prefix: str, col: str):
    return F.concat(F.lit(prefix), F.col(col))


def review_graph_edges(reviews: DataFrame) -> DataFrame:
    """Distinct reviewer-business edges ('u:' + user_id, 'b:' + gmap_id)."""
    r = reviews.where(F.col("user_id").isNotNull() & F.col("gmap_id").isNotNull())
    return r.select(_node("u:", "user_id").alias("src"), _node("b:", "gmap_id").alias("dst")).distinct()


def reviewer_business_components(reviews: DataFrame) -> DataFrame:
    """Connected components of the reviewer-business graph: node, least label in its component, component size."""
    from starmart.operators.graph import connected_components

    cc = connected_components(review_graph_edges(reviews))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component").select("node", F.col("component").alias("component_id"), "component_size")


def reviewer_business_pagerank(reviews: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of reviewers and businesses on the undirected review graph."""
    from starmart.operators.graph import pagerank

    return pagerank(review_graph_edges(reviews)).select("node", "degree", "rank")


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.8, min_words: int = 20) -> DataFrame:
    """Pairs of reviews with different texts whose 3-word shingle sets have Jaccard index >= threshold."""
    from starmart.operators.similarity import similar_text_pairs

    shared_dir(reviews.sparkSession)
    long = reviews.where(F.size(text.words(F.col("text"))) >= min_words).select("path", "line_no", "text").checkpoint(eager=True)
    pairs = similar_text_pairs(long.select("text").distinct(), threshold)
    a = long.select(F.col("text").alias("text_a"), F.col("path").alias("pa"), F.col("line_no").alias("la"))
    b = long.select(F.col("text").alias("text_b"), F.col("path").alias("pb"), F.col("line_no").alias("lb"))
    joined = pairs.join(a, "text_a").join(b, "text_b")
    a_first = F.struct("pa", "la") < F.struct("pb", "lb")
    return joined.select(
        F.when(a_first, F.col("pa")).otherwise(F.col("pb")).alias("path_a"),
        F.when(a_first, F.col("la")).otherwise(F.col("lb")).alias("line_no_a"),
        F.when(a_first, F.col("pb")).otherwise(F.col("pa")).alias("path_b"),
        F.when(a_first, F.col("lb")).otherwise(F.col("la")).alias("line_no_b"),
        "similarity",
    )


def review_rating_model(reviews: DataFrame) -> DataFrame:
    """Predicted stars, with the model's confidence, for reviews that carry no rating."""
    from starmart.operators.learning import score_unrated, train_rating_model

    shared_dir(reviews.sparkSession)
    # Parsed once: training reads the rated reviews several times, scoring the others.
    reviews = reviews.select("path", "line_no", "gmap_id", "user_id", "text", "rating", "has_response", "has_picture").checkpoint(eager=True)
    model, _ = train_rating_model(reviews)
    return score_unrated(model, reviews)


def business_recommendations(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Ten businesses per reviewer that they have not reviewed, from ALS on the rating matrix."""
    from starmart.operators.learning import recommend_businesses

    return recommend_businesses(reviews, k=k)


def business_geo_clusters(businesses: DataFrame, k: int = 10) -> DataFrame:
    """Businesses grouped into `k` geographic clusters with each cluster's centre and size."""
    from starmart.operators.learning import geo_clusters

    return geo_clusters(businesses, k=k)

"""One function per report: ``job(spark, tables_dir) -> DataFrame``.

`tables_dir` is a folder of Parquet tables named after their content
(``raw_lines``, ``index_pages``, ``shop_users``, ``products``, ``shop_orders``,
``pages``).  Each job sets the session's UTC and JSON settings, reads only the
tables it needs and returns a lazy DataFrame; nothing is collected.  Jobs that
write tables (the star load, upserts, histories, streams) write under a new
folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import normalize
from starmart.operators.versioned import BatchLog, VersionedTable
from starmart.plans import catalog, checks, history, lines, neighbours, reviewers, reviews, sales, shop_load, signals, star
from starmart.plans.incremental import ReviewStar
from starmart.session import configure, run_dir, shared_dir
from starmart.sources.sinks import ParquetTables
from starmart.sources.tables import read_table, spread_for_parsing


def _raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "raw_lines")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_parsing(_raw_lines(spark, tables_dir))


def _reviews(spark: SparkSession, tables_dir: str, context: bool = False) -> DataFrame:
    return normalize.normalize_reviews(_lines(spark, tables_dir), context=context)


def _businesses(spark: SparkSession, tables_dir: str, context: bool = False) -> DataFrame:
    return normalize.normalize_businesses(_lines(spark, tables_dir), context=context)


def _all_reviews(spark: SparkSession, tables_dir: str, context: bool = False) -> DataFrame:
    """Reviews from both landing feeds, that of the map pages and that of the app."""
    both = _raw_lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, "app_lines"))
    return normalize.normalize_reviews(spread_for_parsing(both), context=context)


def _shop(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_orders(_shop(spark, tables_dir, "shop_orders"), _shop(spark, tables_dir, "products"))


# ---------------------------------------------------------------- sales


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and money spent per order timestamp and product, sorted; written as the report table."""
    report = sales.sales_report(_shop(spark, tables_dir, "shop_orders"), _shop(spark, tables_dir, "products"))
    out = run_dir(spark, "report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy("order_date", "product_id")


def daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales report at UTC day grain."""
    return sales.sales_report(_shop(spark, tables_dir, "shop_orders"), _shop(spark, tables_dir, "products"), grain="day")


def priced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with product name, unit price and exact line amount."""
    return _priced(spark, tables_dir)


def product_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time orders, units and revenue per product."""
    return sales.product_sales_totals(_priced(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest all-time revenue."""
    return sales.top_products_by_revenue(sales.product_sales_totals(_priced(spark, tables_dir)))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer account: orders, units, money spent, first and last order, name and email."""
    return sales.customer_spend_summary(_priced(spark, tables_dir), _shop(spark, tables_dir, "shop_users"))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per calendar month."""
    return sales.monthly_revenue(_priced(spark, tables_dir))


def dropped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the sales report leaves out, with the reason."""
    return sales.dropped_orders(_shop(spark, tables_dir, "shop_orders"), _shop(spark, tables_dir, "products"))


def stock_vs_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's stock against units ordered."""
    return sales.stock_vs_demand(_shop(spark, tables_dir, "shop_orders"), _shop(spark, tables_dir, "products"))


def rolling_7day_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and order day, revenue over the trailing seven calendar days."""
    return sales.rolling_product_revenue(_priced(spark, tables_dir), days=7)


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by product and day with per-product subtotals and a grand total."""
    return sales.revenue_rollup(_priced(spark, tables_dir))


def new_vs_returning_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, first-time and returning buyers."""
    return sales.new_vs_returning_buyers(_shop(spark, tables_dir, "shop_orders"))


def shop_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the shop tables that break the declared rules, per rule."""
    return checks.shop_constraint_audit(
        _shop(spark, tables_dir, "shop_users"), _shop(spark, tables_dir, "products"), _shop(spark, tables_dir, "shop_orders")
    )


def shop_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the load of the shop tables refuses, with every rule they break; the others are written."""
    out = run_dir(spark, "shop-tables")
    return shop_load.load_shop_tables(
        *[_shop(spark, tables_dir, t) for t in ("shop_users", "products", "shop_orders")], ParquetTables(f"{out}/staging"), ParquetTables(f"{out}/tables")
    )


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email addresses shared by several accounts, ignoring case and surrounding blanks."""
    return checks.duplicate_emails(_shop(spark, tables_dir, "shop_users"))


# ---------------------------------------------------------------- landing and normalisation


def normalized_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows of every good review line."""
    return _reviews(spark, tables_dir)


def normalized_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business rows of every good metadata line."""
    return _businesses(spark, tables_dir)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed lines that are not exactly one JSON object."""
    return normalize.rejected_lines(_lines(spark, tables_dir))


def rejected_line_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per entity and reason (blank, syntax error, trailing text, non-object)."""
    return normalize.rejected_line_reasons(_lines(spark, tables_dir))


def file_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file classified by name: review input, business input, both or ignored."""
    return normalize.file_routing(_raw_lines(spark, tables_dir))


def parse_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed file and entity: lines, good lines, rejected lines."""
    return normalize.parse_accounting(_lines(spark, tables_dir))


# ---------------------------------------------------------------- star


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer dimension."""
    return star.build_dim_user(_reviews(spark, tables_dir))


def dim_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business dimension."""
    return star.build_dim_business(_businesses(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension of the observed review times."""
    return star.build_dim_date(_reviews(spark, tables_dir))


def fact_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review facts keyed to the business dimension."""
    return star.build_fact_review(_reviews(spark, tables_dir), star.build_dim_business(_businesses(spark, tables_dir)))


def review_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the four star tables; returns the written fact table."""
    written = star.load_review_star(spark, _lines(spark, tables_dir), run_dir(spark, "review-star"))
    return written["fact_review"]


# ---------------------------------------------------------------- review analytics


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business id: volume, mean rating, response and picture rates, first and last review."""
    return reviews.business_review_stats(_reviews(spark, tables_dir))


def state_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state of the review file: reviews, reviewers, businesses, mean rating."""
    return reviews.state_review_stats(_reviews(spark, tables_dir, context=True))


def monthly_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month of review time: reviews, mean rating, share with text."""
    return reviews.monthly_review_trend(_reviews(spark, tables_dir))


def weekday_hour_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC weekday and hour."""
    return reviews.weekday_hour_review_counts(_reviews(spark, tables_dir))


def top_businesses_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed business ids in each state."""
    return reviews.top_businesses_per_state(_reviews(spark, tables_dir, context=True))


def category_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business category: businesses, reviews, mean rating."""
    return reviews.category_review_stats(_businesses(spark, tables_dir), _reviews(spark, tables_dir))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, businesses, names, time span, mean rating."""
    return reviews.reviewer_activity(_reviews(spark, tables_dir))


def reviewers_with_many_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer ids that appear under more than one name."""
    return reviews.reviewers_with_many_names(_reviews(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of review ratings with a NULL bucket."""
    return reviews.rating_histogram(_reviews(spark, tables_dir))


def business_hours_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening hours flattened to business, weekday and hours text."""
    return reviews.business_hours_long(_businesses(spark, tables_dir))


def price_level_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review rating and volume per business price level."""
    return reviews.price_level_ratings(_businesses(spark, tables_dir), _reviews(spark, tables_dir))


def geo_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses per one-degree latitude/longitude cell."""
    return reviews.geo_cell_density(_businesses(spark, tables_dir))


def listed_vs_observed_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed business rating against the mean of loaded review ratings."""
    return reviews.listed_vs_observed_rating(_businesses(spark, tables_dir, context=True), _reviews(spark, tables_dir))


def review_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-folded word counts over all review texts."""
    return reviews.review_word_frequencies(_reviews(spark, tables_dir))


def review_keyword_search(spark: SparkSession, tables_dir: str, word: str = "rude") -> DataFrame:
    """Reviews containing a given whole word, ignoring case."""
    return reviews.review_keyword_search(_reviews(spark, tables_dir), word)


def rolling_30d_business_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and day, mean rating over the trailing thirty days."""
    return reviews.rolling_business_rating(_reviews(spark, tables_dir), days=30)


def first_and_latest_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's first and most recent review."""
    return reviews.first_and_latest_review(_reviews(spark, tables_dir))


def repeat_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer and business pairs with several genuinely different reviews."""
    return reviews.repeat_reviewers(_reviews(spark, tables_dir))


def owner_response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner responses and hours to respond, per state."""
    return reviews.owner_response_latency(_lines(spark, tables_dir))


def landing_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: review lines landed and how many were late."""
    return reviews.landing_lag_stats(_reviews(spark, tables_dir, context=True))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose business is missing from the metadata, per unknown id."""
    return reviews.orphan_reviews(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def review_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids with several dimension rows and the fact rows that adds."""
    return reviews.review_fanout(star.build_dim_business(_businesses(spark, tables_dir)), _reviews(spark, tables_dir))


def duplicate_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines sent more than once and where the copies landed."""
    return reviews.duplicate_review_lines(_reviews(spark, tables_dir, context=True))


def business_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business id, the attributes whose values differ across metadata lines."""
    return reviews.business_attribute_conflicts(_businesses(spark, tables_dir))


def star_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity problems of the review star built from the landed lines."""
    out = run_dir(spark, "star-audit")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    # Every check reads some of these tables, so lines are parsed and joined once and not for each check.
    r = written(_reviews(spark, tables_dir), "reviews")
    dim_b = written(star.build_dim_business(_businesses(spark, tables_dir)).select("business_gmap_id", "business_sk"), "businesses")
    dim_u = written(star.build_dim_user(r).select("user_sk", "user_id"), "users")
    fact = written(star.build_fact_review(r, dim_b).select("user_id", "business_sk", "date_id"), "facts")
    return star.star_integrity_audit(dim_u, dim_b, star.build_dim_date(r), fact, r)


# ---------------------------------------------------------------- neighbours and signals


def nearest_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest businesses in the same line of trade, for each business."""
    return neighbours.nearest_competitors(history.merge_businesses(None, _businesses(spark, tables_dir, context=True)))


def frequently_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products whose buyers overlap most with those of each product."""
    return neighbours.frequently_bought_together(_shop(spark, tables_dir, "shop_orders"), _shop(spark, tables_dir, "products"))


def co_reviewing_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of reviewers who meet at three or more businesses within a day."""
    return reviewers.co_reviewing_pairs(_all_reviews(spark, tables_dir))


def business_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per business, written in order of its id so that a page is found in few row groups."""
    pages = reviewers.business_pages(business_dim_upsert(spark, tables_dir), _all_reviews(spark, tables_dir, context=True))
    out = run_dir(spark, "business-pages")
    pages.repartitionByRange("gmap_id").sortWithinPartitions("gmap_id").write.parquet(out)
    return spark.read.parquet(out)


def reviewer_session_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings in which a reviewer reviews five different businesses or more."""
    return signals.review_bursts(_all_reviews(spark, tables_dir))


def business_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the listed rating from drop to drop, beside the reviews written in between."""
    return signals.business_rating_drift(_businesses(spark, tables_dir, context=True), _reviews(spark, tables_dir))


def category_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words per business category that most set bad reviews apart from good ones."""
    return signals.category_complaint_words(_businesses(spark, tables_dir), _all_reviews(spark, tables_dir))


def landed_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of the landed records, with the time they were first and last seen."""
    return signals.landed_schema_profile(_lines(spark, tables_dir))


# ---------------------------------------------------------------- link catalog


def _index_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "index_pages")


def index_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of the second table of each index page."""
    return catalog.index_table_rows(_index_pages(spark, tables_dir))


def link_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review and metadata download links of the target states; fails when there are none."""
    return catalog.link_manifest(_index_pages(spark, tables_dir))


def latest_state_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's links from the most recently fetched page that lists it."""
    return catalog.latest_state_links(_index_pages(spark, tables_dir))


def page_anchor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hyperlink of the raw web pages with its file name."""
    configure(spark)
    return catalog.page_anchor_links(read_table(spark, tables_dir, "pages"))


def manifest_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed download files against landed files."""
    return catalog.manifest_file_coverage(_index_pages(spark, tables_dir), _raw_lines(spark, tables_dir))


def manifest_scoped_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily refresh: manifest of the target states, then the star load from the files it lists."""
    manifest = catalog.link_manifest(_index_pages(spark, tables_dir))
    scoped = catalog.lines_in_manifest(_lines(spark, tables_dir), manifest)
    written = star.load_review_star(spark, scoped, run_dir(spark, "review-star-scoped"))
    return written["fact_review"]


# ---------------------------------------------------------------- lines


def lines_containing(spark: SparkSession, tables_dir: str, needle: str = "Thanks") -> DataFrame:
    """Landed lines containing a literal substring."""
    return lines.lines_containing(_raw_lines(spark, tables_dir), needle).select("path", "line_no", "line")


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines containing 'a' and lines containing 'b'."""
    return lines.line_counts(_raw_lines(spark, tables_dir))


def line_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, lines with 'a', lines with 'b'."""
    return lines.line_counts_by_file(_raw_lines(spark, tables_dir))


# ---------------------------------------------------------------- incremental tables


def _landing_cutoffs(lines: DataFrame, runs: int) -> list:
    """`runs` landing-time cutoffs splitting the landing span evenly; the last one covers everything."""
    span = lines.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if span.lo is None:
        return []
    step = (span.hi - span.lo) / runs
    return [span.lo + step * (i + 1) for i in range(runs - 1)] + [span.hi]


def _apply_in_runs(spark: SparkSession, store, rows: DataFrame, merge, runs: int):
    """Applies `rows` in `runs` successive runs by landing time, then the last run again."""
    shared_dir(spark)
    rows = rows.checkpoint(eager=True)
    cutoffs = _landing_cutoffs(rows, runs)
    table = None
    for cut in cutoffs + cutoffs[-1:]:
        current, _ = history.apply_drops(spark, store, rows.where(F.col("landed_at") <= F.lit(cut)), merge)
        table = current if current is not None else table
    return table


def user_dim_upsert(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Reviewer table merged drop by drop: latest name, first and last landing, review rows."""
    store = VersionedTable(spark, run_dir(spark, "user-dim"))
    table = _apply_in_runs(spark, store, _reviews(spark, tables_dir, context=True), history.merge_users, runs)
    return table.select("user_id", "latest_name", "first_seen", "last_seen", "reviews")


def business_dim_upsert(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Business table with one current row per id, merged drop by drop."""
    store = VersionedTable(spark, run_dir(spark, "business-dim"))
    table = _apply_in_runs(spark, store, _businesses(spark, tables_dir, context=True), history.merge_businesses, runs)
    return table.select(
        "gmap_id", "business_name", "address", "url", "state", "description", "longitude", "latitude",
        "category", "avg_rating", "num_of_reviews", "price", "hours", "first_seen", "updated_at",
    )


def business_history_scd2(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Versioned history of business attributes, merged drop by drop."""
    store = VersionedTable(spark, run_dir(spark, "business-history"))
    return _apply_in_runs(spark, store, _businesses(spark, tables_dir, context=True), history.merge_history, runs).select(
        history.HISTORY_COLUMNS
    )


def incremental_review_append(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Daily append of newly landed review files, never loading a file twice."""
    lines_df = _lines(spark, tables_dir)
    log = BatchLog(spark, run_dir(spark, "review-append"))
    cutoffs = _landing_cutoffs(lines_df, runs)
    for cut in cutoffs + cutoffs[-1:]:
        history.append_new_files(spark, log, lines_df.where(F.col("landed_at") <= F.lit(cut)), normalize.normalize_reviews)
    schema = normalize.normalize_reviews(lines_df).schema
    return log.data(schema)


def incremental_star_load(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Review star kept current from new files alone, in several runs; returns the fact table after the last one."""
    landed = _lines(spark, tables_dir)
    tables = ReviewStar(spark, run_dir(spark, "review-star-current"))
    for cut in _landing_cutoffs(landed, runs):
        tables.load(landed.where(F.col("landed_at") <= F.lit(cut)))
    return tables.table("fact_review")


def review_business_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with its business as listed when the review was written."""
    versions = history.merge_history(None, _businesses(spark, tables_dir, context=True)).select(history.HISTORY_COLUMNS)
    out = run_dir(spark, "business-versions")
    versions.write.parquet(out)
    return history.reviews_as_of(_reviews(spark, tables_dir), spark.read.parquet(out))


def review_star_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star load stopped after two of its four writes, then run again; row counts of the final tables."""
    out = run_dir(spark, "review-star-rerun")
    lines_df = _lines(spark, tables_dir)
    star.load_review_star(spark, lines_df, out, tables=("dim_user", "dim_date"))
    written = star.load_review_star(spark, lines_df, out)
    counts = [
        written[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in star.STAR_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------- summaries and samples


def approx_distinct_reviewers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per state."""
    return reviews.approx_distinct_reviewers_by_state(_reviews(spark, tables_dir, context=True))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per state."""
    return reviews.approx_review_length_quantiles(_reviews(spark, tables_dir, context=True))


def heavy_hitter_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers writing a disproportionate share of reviews."""
    return reviews.heavy_hitter_reviewers(_reviews(spark, tables_dir))


def stratified_review_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of reviews within each state."""
    return reviews.stratified_review_sample(_reviews(spark, tables_dir, context=True), seed=seed)


# ---------------------------------------------------------------- graphs and similarity


def reviewer_business_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the reviewer-business graph."""
    return reviews.reviewer_business_components(_reviews(spark, tables_dir))


def reviewer_business_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of reviewers and businesses on the review graph."""
    return reviews.reviewer_business_pagerank(_reviews(spark, tables_dir))


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of reviews with nearly but not exactly the same text."""
    return reviews.near_duplicate_reviews(_reviews(spark, tables_dir))


# ---------------------------------------------------------------- models


def review_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating model trained on rated reviews; scores the unrated ones."""
    return reviews.review_rating_model(_reviews(spark, tables_dir))


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unreviewed businesses recommended to each reviewer."""
    return reviews.business_recommendations(_reviews(spark, tables_dir))


def business_geo_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geographic clusters of businesses."""
    return reviews.business_geo_clusters(_businesses(spark, tables_dir))

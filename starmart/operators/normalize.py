"""Route landed lines to their entity, parse them strictly and type their fields.

Input is a table of landed lines ``(path, line_no, landed_at, line)``.  A file
feeds reviews when its name ends with ``.json.gz`` and contains ``review-``, and
business metadata when it contains ``meta-``; a name with both markers feeds
both.  Each routed line is parsed once into a VARIANT; good lines become typed
rows, the others are set aside as rejects with their file and line number.
All of it is column expressions, so a scan, the parse and the typing run in one
whole-stage pipeline per task with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import files
from starmart.functions import variant as V

REVIEW = "review"
BUSINESS = "business"

REVIEW_COLUMNS = [
    "path", "line_no", "user_id", "name", "gmap_id", "text", "rating",
    "review_time", "has_response", "has_picture",
]
BUSINESS_COLUMNS = [
    "path", "line_no", "business_name", "address", "url", "gmap_id", "state",
    "description", "longitude", "latitude", "category", "avg_rating",
    "num_of_reviews", "price", "hours",
]
REVIEW_KEYS = ["user_id", "name", "gmap_id", "text", "rating", "time", "resp", "pics"]
BUSINESS_KEYS = [
    "name", "address", "url", "gmap_id", "description", "longitude", "latitude", "category",
    "avg_rating", "num_of_reviews", "price", "hours",
]
CONTEXT_COLUMNS = ["landed_at", "file_name", "file_state", "line"]


def with_routing(lines: DataFrame) -> DataFrame:
    """Adds file_name, is_review, is_business and the state token (NULL for unrouted files)."""
    name = files.file_name(F.col("path"))
    return (
        lines.withColumn("file_name", name)
        .withColumn("is_review", files.is_review_file(F.col("file_name")))
        .withColumn("is_business", files.is_business_file(F.col("file_name")))
        .withColumn(
            "file_state",
            F.when(F.col("is_review") | F.col("is_business"), files.state_token(F.col("file_name"))),
        )
    )


def _computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds `expr` as column `name` through a one-element generator.

    A filter on the column cannot be pushed below a generator, so Catalyst
    does not copy the parse into a filter at the scan (ahead of any
    redistribution, and once per use); the other columns pass through the
    generator, so column pruning still reaches the scan.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _with_object(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds `_obj`, the object that each line holds, as `variant.object_of` gives it."""
    lines.sparkSession.conf.set(V.DUPLICATE_KEYS_CONF, "true")
    parsed = lines.withColumn("_parsed", V.wrapped(F.col("line")))
    return _computed_once(parsed, "_obj", V.object_of(F.col("_parsed"), F.col("line"), keys)).drop("_parsed")


def routed(lines: DataFrame, entity: str, keys: Sequence[str] = ()) -> DataFrame:
    """Lines of the files routed to `entity` ('review' or 'business'), with the parsed object, or its `keys`, in `_obj`."""
    flag = "is_review" if entity == REVIEW else "is_business"
    return _with_object(with_routing(lines).where(F.col(flag)), keys)


def review_fields(obj: Column) -> dict[str, Column]:
    """Typed review columns from the struct of `REVIEW_KEYS`."""
    resp = obj["resp"]
    return {
        "user_id": V.string_or_null(obj["user_id"]),
        "name": V.string_or_null(obj["name"]),
        "gmap_id": V.string_or_null(obj["gmap_id"]),
        "text": V.string_or_null(obj["text"]),
        "rating": V.number_or_null(obj["rating"]),
        "review_time": V.integer_or_null(obj["time"], allow_string=True),
        "has_response": F.schema_of_variant(resp).startswith("OBJECT") & V.truthy(V.field(resp, "text")),
        "has_picture": V.truthy(obj["pics"]),
    }


def business_fields(obj: Column, state: Column) -> dict[str, Column]:
    """Typed business columns from the struct of `BUSINESS_KEYS`; `state` comes from the file name."""
    return {
        "business_name": V.string_or_null(obj["name"]),
        "address": V.string_or_null(obj["address"]),
        "url": V.string_or_null(obj["url"]),
        "gmap_id": V.string_or_null(obj["gmap_id"]),
        "state": state,
        "description": V.string_or_null(obj["description"]),
        "longitude": V.number_or_null(obj["longitude"]),
        "latitude": V.number_or_null(obj["latitude"]),
        "category": V.joined_strings_or_null(obj["category"]),
        "avg_rating": V.number_or_null(obj["avg_rating"]),
        "num_of_reviews": V.integer_or_null(obj["num_of_reviews"]),
        "price": V.string_or_null(obj["price"]),
        "hours": V.nested_strings_or_null(obj["hours"]),
    }


def normalize_reviews(lines: DataFrame, context: bool = False) -> DataFrame:
    """One typed row per good review line, repeats kept.

    With ``context=True`` the landing columns (landed_at, file_name, file_state,
    raw line) are kept for reports that need arrival order or the state token.
    """
    parsed = routed(lines, REVIEW, REVIEW_KEYS).where(F.col("_obj").isNotNull())
    cols = [F.col("path"), F.col("line_no")]
    cols += [c.alias(n) for n, c in review_fields(F.col("_obj")).items()]
    if context:
        cols += [F.col(c) for c in CONTEXT_COLUMNS]
    return parsed.select(*cols)


def normalize_businesses(lines: DataFrame, context: bool = False) -> DataFrame:
    """One typed row per good metadata line, repeats kept; state is the file's token."""
    parsed = routed(lines, BUSINESS, BUSINESS_KEYS).where(F.col("_obj").isNotNull())
    cols = [F.col("path"), F.col("line_no")]
    cols += [c.alias(n) for n, c in business_fields(F.col("_obj"), F.col("file_state")).items()]
    if context:
        cols += [F.col(c) for c in CONTEXT_COLUMNS]
    return parsed.select(*cols)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each routed line once, parsed once: its review and its business as structs, or the line itself when it is no object.

    ``review`` and ``business`` are NULL where the line's file doesn't feed them,
    ``rejected`` is NULL for good lines.  All other columns of the landed line stay.
    Written to a table, this serves a load that needs both entities and the rejects.
    """
    routed_lines = with_routing(lines).where(F.col("is_review") | F.col("is_business"))
    parsed = _with_object(routed_lines, list(dict.fromkeys(REVIEW_KEYS + BUSINESS_KEYS)))
    good = F.col("_obj").isNotNull()
    struct = lambda fields: F.struct(*[c.alias(n) for n, c in fields.items()])
    return parsed.select(
        *[c for c in lines.columns if c != "line"], "is_review", "is_business",
        F.when(good & F.col("is_review"), struct(review_fields(F.col("_obj")))).alias("review"),
        F.when(good & F.col("is_business"), struct(business_fields(F.col("_obj"), F.col("file_state")))).alias("business"),
        F.when(~good, F.col("line")).alias("rejected"),
    )


def rejected_of(parsed: DataFrame) -> DataFrame:
    """The rejects of `parsed_lines`, once per entity that their file feeds, as `rejected_lines` gives them."""
    entities = F.array_compact(F.array(F.when(F.col("is_review"), F.lit(REVIEW)), F.when(F.col("is_business"), F.lit(BUSINESS))))
    rejected = parsed.where(F.col("rejected").isNotNull())
    return rejected.select("path", "line_no", F.explode(entities).alias("entity"), F.col("rejected").alias("line"))


def _entity_lines(lines: DataFrame) -> DataFrame:
    """Each routed line once per entity it feeds, with `good` telling whether it parsed."""
    lines.sparkSession.conf.set(V.DUPLICATE_KEYS_CONF, "true")
    r = with_routing(lines).where(F.col("is_review") | F.col("is_business"))
    entities = F.filter(
        F.array(F.when(F.col("is_review"), F.lit(REVIEW)), F.when(F.col("is_business"), F.lit(BUSINESS))),
        lambda e: e.isNotNull(),
    )
    r = r.withColumn("_parsed", V.wrapped(F.col("line")))
    parsed = _computed_once(r, "good", V.is_object(F.col("_parsed"), F.col("line"))).drop("_parsed")
    return parsed.withColumn("entity", F.explode(entities))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Routed lines that are not exactly one JSON object, once per entity, with the raw text unchanged."""
    return _entity_lines(lines).where(~F.col("good")).select("path", "line_no", "entity", "line")


def parse_accounting(lines: DataFrame) -> DataFrame:
    """Per routed file and entity: lines read, parsed and rejected (good + rejected = lines)."""
    return (
        _entity_lines(lines)
        .groupBy("path", "entity")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("good")).alias("good_lines"),
            F.count_if(~F.col("good")).alias("rejected_lines"),
        )
    )


def file_routing(lines: DataFrame) -> DataFrame:
    """One row per landed path: its file name, routing flags, state token, line count and landing time."""
    per_path = lines.groupBy("path").agg(F.count(F.lit(1)).alias("line_count"), F.min("landed_at").alias("landed_at"))
    return with_routing(per_path).select(
        "path", "file_name", "is_review", "is_business", F.col("file_state").alias("state"), "line_count", "landed_at"
    )


def reject_reason(line: Column) -> Column:
    """Why a line is not exactly one JSON object: blank, not_object, trailing_text or syntax_error."""
    first_value = F.try_parse_json(line)
    return (
        F.when(F.regexp_replace(line, r"[ \t\r\n]", "") == "", F.lit("blank"))
        .when(first_value.isNull(), F.lit("syntax_error"))
        .when(~F.schema_of_variant(first_value).startswith("OBJECT"), F.lit("not_object"))
        .otherwise(F.lit("trailing_text"))
    )


def rejected_line_reasons(lines: DataFrame) -> DataFrame:
    """Per entity and reason: rejected lines and the files holding them, to watch the quarantine."""
    rejected = _entity_lines(lines).where(~F.col("good"))
    return rejected.groupBy("entity", reject_reason(F.col("line")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("path").alias("files")
    )

"""Single odd values must not stop a job, and late or repeated arrivals must not change a stream's result."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.functions import calendar
from starmart.operators import normalize
from starmart.plans import reviews, star
from starmart.streaming import dedup, hourly

T0 = dt.datetime(2024, 1, 10)
MS = 1_704_844_800_000
DAY = 86_400_000
# Line objects made up for these tests.
REVIEW = {"user_id": "1", "name": "A", "gmap_id": "0x1:0x1", "rating": 5, "text": "ok"}


def _lines(spark, entity, *objects):
    rows = [(f"landing/dt=2024-01-10/src-000/{entity}-Ohio.json.gz", i, T0, json.dumps(o)) for i, o in enumerate(objects, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, landed_at timestamp, line string")


def test_time_in_nanoseconds_has_no_calendar_parts(spark):
    table = normalize.normalize_reviews(_lines(spark, "review", REVIEW | {"time": MS}, REVIEW | {"time": MS * 1_000_000}))
    times = {r.review_time: r.t for r in table.select("review_time", calendar.ms_to_timestamp(F.col("review_time")).alias("t")).collect()}
    assert times == {MS: T0, MS * 1_000_000: None}
    assert star.build_dim_date(table).count() == 2


@pytest.mark.parametrize("given, typed", [("4.5", 4.5), (" 4 ", 4.0), ("1e1", 10.0), ("4d", None), ("0x1p3", None), ("NaN", None), ("", None), ("0", 0.0)])
def test_numeric_strings_are_decimal(spark, given, typed):
    assert normalize.normalize_reviews(_lines(spark, "review", REVIEW | {"rating": given})).first().rating == typed


@pytest.mark.parametrize("given, typed", [([["Mon", "9-5"]], [["Mon", "9-5"]]), ([["Mon", 5]], None), (["Mon"], None), ([], []), ("Mon", None)])
def test_hours_are_lists_of_lists_of_strings(spark, given, typed):
    assert normalize.normalize_businesses(_lines(spark, "meta", {"gmap_id": "b", "hours": given})).first().hours == typed


def test_huge_latitude_lies_in_no_cell(spark):
    rows = spark.createDataFrame([("a", 1e300, 1.0), ("b", 40.5, -80.5)], "gmap_id string, latitude double, longitude double")
    assert [tuple(r) for r in reviews.geo_cell_density(rows).collect()] == [(40, -81, 1)]


def _batch(spark, *rows):
    like = normalize.normalize_reviews(_lines(spark, "review", REVIEW), context=True)
    table = spark.createDataFrame(rows, "landed_at timestamp, review_time long, path string, line_no long")
    filled = {"user_id": F.lit("u"), "gmap_id": F.lit("b")}
    return table.select(*[
        (F.col(f.name) if f.name in table.columns else filled.get(f.name, F.lit(None)).cast(f.dataType)).alias(f.name) for f in like.schema
    ])


def test_copies_many_days_apart_are_removed(spark, tmp_path):
    for n, days in enumerate((0, 9, 400)):
        dedup.dedup_batch(_batch(spark, (T0 + dt.timedelta(days=days), MS, f"p{n}", 1)), n, str(tmp_path))
    assert dedup.read_dedup(spark, str(tmp_path)).count() == 1


def test_one_landing_instant_in_two_batches_has_one_watermark(spark, tmp_path):
    later = T0 + dt.timedelta(hours=1)
    batches = ([(T0, MS, "a", 1)], [(later, MS + 9 * DAY, "b", 1)], [(later, MS, "c", 1), (later, MS * 1_000_000, "c", 2)], [(later + dt.timedelta(hours=1), MS, "d", 1)])
    for n, rows in enumerate(batches):
        hourly.count_batch(_batch(spark, *rows), n, str(tmp_path))
    assert {r.window_start: r.reviews for r in hourly.read_hourly_counts(spark, str(tmp_path)).collect()} == {T0: 2, T0 + dt.timedelta(days=9): 1}

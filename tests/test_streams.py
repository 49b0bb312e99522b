"""Streams whose first batches bring nothing, or stop half-way, on reviews made up for these tests."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from starmart.operators import normalize
from starmart.session import configure
from starmart.streaming import alerts, dedup, hourly

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _reviews(spark, *rows):
    configure(spark)
    like = normalize.normalize_reviews(spark.createDataFrame([], "path string, line_no long, landed_at timestamp, line string"), context=True)
    columns = [*dedup.ROW_COLUMNS, "landed_at"]
    full = [{**dict.fromkeys(columns), "has_response": False, "has_picture": False, "path": "p", "landed_at": DAY, **row} for row in rows]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in full], like.select(columns).schema)


KNOWN = {"user_id": "u", "gmap_id": "g", "review_time": 1_704_067_200_000}


@pytest.mark.parametrize("first", [[], [{"line_no": 1, "user_id": "u"}]], ids=["no reviews", "no keys"])
def test_streams_go_on_after_a_batch_without_keys_or_times(spark, tmp_path, first):
    batches = [first, [{"line_no": 2, **KNOWN}, {"line_no": 3, **KNOWN}], [{"line_no": 4, **KNOWN}]]
    for n, rows in enumerate(batches):
        dedup.dedup_batch(_reviews(spark, *rows), n, f"{tmp_path}/dedup")
        hourly.count_batch(_reviews(spark, *rows), n, f"{tmp_path}/hourly")
    assert sorted(r.line_no for r in dedup.read_dedup(spark, f"{tmp_path}/dedup").collect()) == [r["line_no"] for r in first] + [2]
    assert [r.reviews for r in hourly.read_hourly_counts(spark, f"{tmp_path}/hourly").collect()] == [3]


def test_streams_repeat_a_batch_that_stopped_while_its_first_state_was_written(spark, tmp_path):
    for state in ("dedup/keys", "hourly/max"):
        (tmp_path / state / "batch=0" / "_temporary" / "0").mkdir(parents=True)
    dedup.dedup_batch(_reviews(spark, {"line_no": 1, **KNOWN}), 0, f"{tmp_path}/dedup")
    hourly.count_batch(_reviews(spark, {"line_no": 1, **KNOWN}), 0, f"{tmp_path}/hourly")
    assert dedup.read_dedup(spark, f"{tmp_path}/dedup").count() == 1
    assert hourly.read_hourly_counts(spark, f"{tmp_path}/hourly").first().reviews == 1


@pytest.mark.parametrize("cuts", [[], [3, 4, 11], [7]], ids=str)
def test_alerts_are_the_same_however_files_are_batched(spark, tmp_path, cuts):
    pick = random.Random(6)
    files = [(DAY + timedelta(days=n // 2), f"file {n % 2} of {n // 2}") for n in range(14)]
    rows = [
        {"landed_at": landed, "path": path, "line_no": n, "user_id": pick.choice([None, "u", "v", "w"]), "gmap_id": pick.choice([None, "g", "g", "h"]),
         "review_time": pick.randrange(12), "rating": pick.choice([None, 1.0, 1.0, 2.0, 2.0, 2.5])}
        for landed, path in files for n in range(pick.randrange(9))
    ]
    want, copies, run = set(), set(), Counter()
    for r in rows:
        key = (r["user_id"], r["gmap_id"], r["review_time"])
        if key in copies or r["gmap_id"] is None or r["rating"] is None:
            copies |= {key} if None not in key else set()
            continue
        copies |= {key} if None not in key else set()
        run[r["gmap_id"]] = run[r["gmap_id"]] + 1 if r["rating"] <= 2 else 0
        if run[r["gmap_id"]] == 3:
            want.add((r["gmap_id"], r["path"], r["line_no"], r["landed_at"].replace(tzinfo=None)))
    for n, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, 14], strict=True)):
        batch = _reviews(spark, *[r for r in rows if (r["landed_at"], r["path"]) in files[lo:hi]])
        for _ in range(1 + n % 2):
            alerts.alert_batch(batch, n, f"{tmp_path}/alerts")
    assert "text" not in spark.read.parquet(f"{tmp_path}/alerts/dedup/rows").columns
    got = [(r.gmap_id, r.path, r.line_no, r.alerted_at) for r in alerts.read_alerts(spark, f"{tmp_path}/alerts").collect()]
    assert sorted(got) == sorted(want) and want

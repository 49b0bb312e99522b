"""The star loaded run by run against one full load, and reviews with the business of their time."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import normalize
from starmart.plans import history, star
from starmart.plans.incremental import ReviewStar
from starmart.session import configure
from tests.conftest import data_dir

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)
LINES = "path string, line_no long, landed_at timestamp, line string"


def _files():
    """Made-up files: businesses listed late, twice, or never, and reviews without id or sent again."""
    pick = random.Random(2)
    files = {}
    for day in range(6):
        reviews = [
            {"user_id": pick.choice(["u1", "u2", None]), "name": pick.choice(["Ann", "Bo", None]), "gmap_id": pick.choice(["g1", "g2", "g3", "g4", None]),
             "time": pick.choice([1, 2_000, None]), "rating": pick.randint(1, 5), "text": pick.choice(["fine", "", None])}
            for _ in range(9)
        ]
        listed = [{"gmap_id": g, "name": pick.choice(["Old", "New"]), "hours": [["Monday", "8-5"]]} for g in ("g1", "g2", "g3", None)[: day // 2 + 1] for _ in range(2)]
        for name, rows in (("review-Iowa", reviews), ("meta-Iowa", listed)):
            path = f"landing/dt={day}/{name}.json.gz"
            files[path] = [(path, i, DAY + timedelta(days=day), json.dumps(r)) for i, r in enumerate(rows, 1)] + [(path, 99, DAY, "{")]
    return files


def _facts(fact, dim):
    """Facts with the business row in place of its key, which may differ from load to load."""
    rows = dim.select("business_sk", F.to_json(F.struct(*[c for c in dim.columns if c != "business_sk"])).alias("business"))
    return sorted(map(str, fact.join(rows, "business_sk", "left").drop("business_sk").select("business", *[c for c in fact.columns if c != "business_sk"]).collect()))


def test_any_split_into_runs_gives_the_full_load(spark, tmp_path):
    configure(spark)
    files = _files()
    order = list(files)
    random.Random(4).shuffle(order)
    runs = [order[:4], order[:7], order[4:7], order]
    tables, keys = ReviewStar(spark, str(tmp_path / "star")), {}
    table = lambda paths: spark.createDataFrame([r for p in paths for r in files[p]], LINES)
    for k, paths in enumerate(runs):
        if k == 1:
            # This run stops just before its files are recorded, and is then repeated.
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(tables.store, "commit", lambda ledger: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError, match="stopped"):
                    tables.load(table(paths))
        assert tables.load(table(paths)) is (k != 2)
        seen = {p for run in runs[: k + 1] for p in run}
        whole = star.load_review_star(spark, table(seen), str(tmp_path / f"full-{k}"))
        assert _facts(tables.table("fact_review"), tables.table("dim_business")) == _facts(whole["fact_review"], whole["dim_business"])
        for name, key in (("dim_user", "user_sk"), ("dim_business", "business_sk"), ("dim_date", None)):
            rows = {str(r.asDict() | {key: None}): r[key] if key else None for r in tables.table(name).collect()}
            assert sorted(rows) == sorted(str(r.asDict() | {key: None}) for r in whole[name].collect())
            assert len(set(rows.values())) == (len(rows) if key else 1)
            assert keys.get(name, {}).items() <= rows.items()
            keys[name] = rows


@pytest.mark.parametrize("slice_ms", [86_400_000, 10**13])
def test_reviews_get_the_version_of_their_time(spark, slice_ms):
    configure(spark)
    pick = random.Random(8)
    start = int(DAY.timestamp() * 1000)
    versions, rows = [], []
    for g in ("a", "b", "c"):
        times = sorted(pick.choices(range(0, 400), k=5))
        for v, t in enumerate(times, 1):
            # Some versions start between two milliseconds, and some have no length.
            begin = DAY + timedelta(hours=t, microseconds=500 * (v % 2))
            versions.append((g, v, f"{g}{v}", None, "$", None, "Cafe", "Iowa", begin))
    for i in range(400):
        near = pick.choice(versions)[8]
        ms = pick.choice([start + pick.randint(-10**9, 3 * 10**9), int(near.timestamp() * 1000) + pick.randint(-1, 1), 1_700_000_000_000_000_000, -(10**17), None])
        rows.append((f"p{i // 40}", i, pick.choice(["a", "b", "c", "never", None]), ms, 4.0))
    columns = ", ".join(f"{c} string" for c in ("business_name", "address", "price", "hours", "category", "state"))
    table = spark.createDataFrame(versions, f"gmap_id string, version int, {columns}, valid_from timestamp")
    reviews = spark.createDataFrame(rows, "path string, line_no long, gmap_id string, review_time long, rating double")
    want = []
    for path, line, g, ms, rating in rows:
        fits = [v for v in versions if ms is not None and v[0] == g and (v[8] - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1) <= ms * 1000]
        v = max(fits, key=lambda v: v[1], default=None)
        want.append((path, line, g, ms, rating, *((v[1], v[2], v[4], v[6], v[7]) if v else (None,) * 5)))
    got = [tuple(r) for r in history.reviews_as_of(reviews, table, slice_ms).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert history.reviews_as_of(reviews, table.limit(0)).where("version IS NOT NULL").count() == 0


def test_every_landed_review_has_one_row(spark):
    d = data_dir("sf0.001")
    got = jobs.review_business_as_of(spark, d)
    reviews = normalize.normalize_reviews(spark.read.parquet(f"{d}/raw_lines.parquet"))
    assert got.count() == reviews.count() == got.select("path", "line_no").distinct().count()
    assert got.where("version IS NOT NULL").count() > 0

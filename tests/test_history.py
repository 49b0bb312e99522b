import datetime as dt
from collections import Counter, defaultdict

from starmart import jobs
from starmart.operators import normalize
from starmart.operators.versioned import VersionedTable
from starmart.plans import history
from tests import reference as R
from tests.conftest import data_dir

D = "sf0.01"


def _context_rows(spark, entity):
    lines = spark.read.parquet(f"{data_dir(D)}/raw_lines.parquet")
    fn = normalize.normalize_reviews if entity == "review" else normalize.normalize_businesses
    return [r.asDict() for r in fn(lines, context=True).collect()]


def _arrival(r):
    return (r["landed_at"], r["path"], r["line_no"])


def test_user_dim_upsert_equals_one_pass(spark):
    rows = [r for r in _context_rows(spark, "review") if r["user_id"] is not None]
    want = {}
    for r in sorted(rows, key=_arrival):
        u = want.setdefault(r["user_id"], {"latest_name": None, "first": r["landed_at"], "last": r["landed_at"], "n": 0})
        if r["name"] is not None:
            u["latest_name"] = r["name"]
        u["first"] = min(u["first"], r["landed_at"])
        u["last"] = max(u["last"], r["landed_at"])
        u["n"] += 1
    got = {r.user_id: (r.latest_name, r.first_seen, r.last_seen, r.reviews) for r in jobs.user_dim_upsert(spark, data_dir(D)).collect()}
    assert got == {k: (v["latest_name"], v["first"], v["last"], v["n"]) for k, v in want.items()}


def test_business_dim_upsert_equals_one_pass(spark):
    rows = [r for r in _context_rows(spark, "business") if r["gmap_id"] is not None]
    want = {}
    for r in sorted(rows, key=_arrival):
        first = want[r["gmap_id"]]["first_seen"] if r["gmap_id"] in want else r["landed_at"]
        want[r["gmap_id"]] = {**{c: r[c] for c in history.BUSINESS_VALUE_COLUMNS}, "first_seen": first, "updated_at": r["landed_at"]}
    got = {r.gmap_id: r.asDict() for r in jobs.business_dim_upsert(spark, data_dir(D)).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            assert R.canon(got[k][c]) == R.canon(v), (k, c)


def test_history_equals_sequential_versions(spark):
    rows = [r for r in _context_rows(spark, "business") if r["gmap_id"] is not None]
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["gmap_id"]].append(r)
    want = set()
    for gid, rs in by_id.items():
        rs.sort(key=_arrival)
        versions = []
        for r in rs:
            vals = tuple(R.canon(r[c]) for c in history.TRACKED)
            if not versions or versions[-1][0] != vals:
                versions.append((vals, r["landed_at"]))
        for i, (vals, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want.add((gid, i + 1, *vals, start, end, end is None))
    got = {
        (r.gmap_id, r.version, *[R.canon(r[c]) for c in history.TRACKED], r.valid_from, r.valid_to, r.is_current)
        for r in jobs.business_history_scd2(spark, data_dir(D)).collect()
    }
    assert got == want


def test_incremental_append_equals_normalized(spark):
    got = Counter(tuple(R.canon(x) for x in r) for r in jobs.incremental_review_append(spark, data_dir(D)).collect())
    want = Counter(tuple(R.canon(x) for x in r) for r in jobs.normalized_reviews(spark, data_dir(D)).collect())
    assert got == want


def test_star_rerun_counts_match_clean_run(spark):
    counts = {r.table_name: r.row_count for r in jobs.review_star_rerun(spark, data_dir(D)).collect()}
    d = data_dir(D)
    assert counts == {
        "dim_user": jobs.dim_user(spark, d).count(),
        "dim_business": jobs.dim_business(spark, d).count(),
        "dim_date": jobs.dim_date(spark, d).count(),
        "fact_review": jobs.fact_review(spark, d).count(),
    }


HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def _apply_twice(spark, folder, schema, merge, *runs):
    """The table after each run is applied, with the last run applied once more."""
    store = VersionedTable(spark, str(folder))
    for rows in [*runs, runs[-1]]:
        table, _ = history.apply_drops(spark, store, spark.createDataFrame(rows, schema), merge)
    return table


def test_user_file_landing_later_the_same_day_counts_once(spark, tmp_path):
    schema = "path string, line_no long, landed_at timestamp, user_id string, name string"
    table = _apply_twice(
        spark, tmp_path, schema, history.merge_users,
        [("p1", 1, T0, "u1", "Ann")], [("p1", 1, T0, "u1", "Ann"), ("p2", 1, T0 + 6 * HOUR, "u1", "Anne")],
    )
    assert [(r.latest_name, r.reviews) for r in table.collect()] == [("Anne", 2)]


def _business(path, landed_at, name):
    row = dict.fromkeys(history.BUSINESS_VALUE_COLUMNS)
    return {**row, "gmap_id": "b", "business_name": name, "path": path, "line_no": 1, "landed_at": landed_at}


def _business_table(spark, folder, merge, *runs):
    like = normalize.normalize_businesses(spark.read.parquet(f"{data_dir('sf0.001')}/raw_lines.parquet"), context=True)
    names = like.columns
    rows = [[tuple(_business(*r).get(c) for c in names) for r in run] for run in runs]
    return _apply_twice(spark, folder, like.schema, merge, *rows)


def test_business_file_landing_later_the_same_day_counts(spark, tmp_path):
    table = _business_table(spark, tmp_path, history.merge_businesses, [("p1", T0, "Old")], [("p2", T0 + 6 * HOUR, "New")])
    assert [r.business_name for r in table.collect()] == ["New"]


def test_history_takes_files_in_any_order(spark, tmp_path):
    table = _business_table(
        spark, tmp_path, history.merge_history,
        [("p2", T0 + 6 * HOUR, "B"), ("p4", T0 + 9 * HOUR, "B")], [("p1", T0, "A")], [("p3", T0 + 8 * HOUR, "C")],
    )
    got = [(r.version, r.business_name, r.valid_from, r.valid_to, r.is_current) for r in table.orderBy("version").collect()]
    assert got == [
        (1, "A", T0, T0 + 6 * HOUR, False), (2, "B", T0 + 6 * HOUR, T0 + 8 * HOUR, False),
        (3, "C", T0 + 8 * HOUR, T0 + 9 * HOUR, False), (4, "B", T0 + 9 * HOUR, None, True),
    ]


def test_history_splits_a_version_that_a_late_file_interrupts(spark, tmp_path):
    table = _business_table(
        spark, tmp_path, history.merge_history,
        [("p1", T0, "A"), ("p3", T0 + 3 * HOUR, "A")], [("p5", T0 + 10 * HOUR, "A")], [("p2", T0 + 2 * HOUR, "B")],
    )
    assert [(r.business_name, r.valid_from) for r in table.orderBy("version").collect()] == [("A", T0), ("B", T0 + 2 * HOUR), ("A", T0 + 3 * HOUR)]

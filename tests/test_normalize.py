from collections import Counter

import pytest

from starmart import jobs
from tests import reference as R
from tests.conftest import data_dir


def _raw(spark, folder):
    return [(r.path, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/raw_lines.parquet").collect()]


def _rows(df):
    cols = df.columns
    return Counter(tuple(R.canon(r[c]) for c in cols) for r in df.collect())


def _expected(rows, cols):
    return Counter(tuple(R.canon(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews_match_brute_force(spark, folder):
    d = data_dir(folder)
    got = jobs.normalized_reviews(spark, d)
    good, _ = R.normalize(_raw(spark, d), "review")
    assert _rows(got) == _expected(good, got.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_businesses_match_brute_force(spark, folder):
    d = data_dir(folder)
    got = jobs.normalized_businesses(spark, d)
    good, _ = R.normalize(_raw(spark, d), "business")
    assert _rows(got) == _expected(good, got.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_accounting_add_up(spark, folder):
    d = data_dir(folder)
    raw = _raw(spark, d)
    rejected = jobs.rejected_lines(spark, d)
    got = Counter((r.path, r.line_no, r.entity) for r in rejected.collect())
    want = Counter()
    for entity in ("review", "business"):
        _, bad = R.normalize(raw, entity)
        want.update((p, n, entity) for p, n in bad)
    assert got == want
    acc = {(r.path, r.entity): r for r in jobs.parse_accounting(spark, d).collect()}
    for (path, entity), r in acc.items():
        assert r.good_lines + r.rejected_lines == r.lines
    routed = Counter()
    for p, _, _ in raw:
        name = R.file_name(p)
        if R.is_review(name):
            routed[(p, "review")] += 1
        if R.is_business(name):
            routed[(p, "business")] += 1
    assert {k: v.lines for k, v in acc.items()} == dict(routed)


def test_reject_reasons(spark):
    from starmart.operators import normalize

    # Made-up malformed lines, one per reason.
    rows = [
        ("x/review-A.json.gz", 1, "   "),
        ("x/review-A.json.gz", 2, '{"a":'),
        ("x/review-A.json.gz", 3, "[1]"),
        ("x/review-A.json.gz", 4, '{"a":1} junk'),
        ("x/review-A.json.gz", 5, '{"a":NaN}'),
        ("x/review-A.json.gz", 6, '{"a":1}'),
        ("x/notes.txt", 1, "junk"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {(r.entity, r.reason): (r.lines, r.files) for r in normalize.rejected_line_reasons(df).collect()}
    assert got == {
        ("review", "blank"): (1, 1),
        ("review", "syntax_error"): (2, 1),
        ("review", "not_object"): (1, 1),
        ("review", "trailing_text"): (1, 1),
    }

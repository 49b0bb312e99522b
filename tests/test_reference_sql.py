import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from starmart import jobs
from starmart.plans.reference_sql import reference_sql
from tests.conftest import data_dir

TABLES = ["raw_lines", "index_pages", "shop_users", "products", "shop_orders"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck():
    def run(folder, sql):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()

    return run


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, name, folder):
    d = data_dir(folder)
    cols, want = duck(d, reference_sql()[name])
    df = getattr(jobs, name)(spark, d)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    if name.endswith("sales_report"):
        assert got == want
    else:
        assert Counter(got) == Counter(want)

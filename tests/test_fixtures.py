"""Small hand-built inputs with expected results worked out by hand."""

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import normalize
from starmart.plans import lines as L
from starmart.plans import sales, star
from starmart.session import configure
from starmart.sources import jdbc, landing, sinks

# Made-up business and review lines for the tests, including malformed ones.
META_ALASKA = [
    '{"gmap_id":"g1","name":"Harbor Cafe","latitude":61.2,"longitude":-149.9,"category":["Cafe","Bakery"],"avg_rating":4.5,"num_of_reviews":10,"price":"$$","hours":[["Monday","8AM-5PM"]],"state":"Open"}',
    '{"gmap_id":"g1","name":"Harbor Cafe","latitude":61.2,"longitude":-149.9,"category":["Cafe","Bakery"],"avg_rating":4.0,"num_of_reviews":11,"price":"$$","hours":[["Monday","8AM-5PM"]]}',
    '{"gmap_id":"g2","name":"Zero Point","latitude":0,"longitude":0.0,"category":[],"avg_rating":0,"num_of_reviews":0}',
    '{"gmap_id":"g3","name":"Border Fuel","latitude":"0","longitude":"-110.5"}',
    '{"gmap_id":"g4",',
]
META_NEW_MEXICO = ['{"gmap_id":"g3","name":"Border Fuel","latitude":"0","longitude":"-110.5"}']
REVIEW_ALASKA = [
    '{"user_id":"u1","name":"Ana","gmap_id":"g1","time":1609459200123,"rating":5,"text":"Great","pics":[{"url":["p"]}],"resp":{"text":"Thanks"}}',
    '{"user_id":"u1","name":"Ana","gmap_id":"g1","time":1609459200123,"rating":5,"text":"Great","pics":[{"url":["p"]}],"resp":{"text":"Thanks"}}',
    '{"user_id":"u1","name":"Ana B","gmap_id":"g2","time":1609459200999,"rating":0,"pics":[],"resp":{"text":""}}',
    '{"user_id":"u2","name":"Kai","gmap_id":"g3","time":1577664000000,"rating":"4","resp":"thanks"}',
    '{"user_id":"u3","name":"Lee","gmap_id":"g9","time":1582979696789,"rating":3,"pics":null,"resp":null}',
    "",
    "{}",
]


@pytest.fixture(scope="module")
def landed(spark):
    configure(spark)
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, rows in (
        ("meta-Alaska.json.gz", META_ALASKA),
        ("meta-New_Mexico.json.gz", META_NEW_MEXICO),
        ("review-Alaska.json.gz", REVIEW_ALASKA),
        ("notes.json.gz", ['{"gmap_id":"x"}']),
    ):
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    with open(os.path.join(folder, "meta-Alaska.json"), "w") as f:
        f.write('{"gmap_id":"ignored"}\n')
    return landing.read_landed_lines(spark, folder)


def test_gzip_landing_reader_numbers_lines(landed):
    rows = {(r.path.rsplit("/", 1)[-1], r.line_no): r.line for r in landed.collect()}
    assert rows[("review-Alaska.json.gz", 6)] == ""
    assert rows[("review-Alaska.json.gz", 7)] == "{}"
    assert rows[("meta-Alaska.json.gz", 5)] == '{"gmap_id":"g4",'
    assert len([k for k in rows if k[0] == "review-Alaska.json.gz"]) == 7


def test_business_golden_rows(landed):
    b = normalize.normalize_businesses(landed)
    assert b.count() == 5
    assert normalize.rejected_lines(landed).where("entity = 'business'").count() == 1
    dim = star.build_dim_business(b)
    got = sorted((r.business_gmap_id, r.state, r.latitude, r.longitude, r.category) for r in dim.collect())
    assert got == [
        ("g1", "Alaska", 61.2, -149.9, "Cafe, Bakery"),
        ("g2", "Alaska", None, None, None),
        ("g3", "Alaska", 0.0, -110.5, None),
        ("g3", "New_Mexico", 0.0, -110.5, None),
    ]
    assert dim.columns[-1] == "business_sk"
    assert dim.select("business_sk").distinct().count() == 4


def test_review_star_golden_tables(landed):
    r = normalize.normalize_reviews(landed)
    assert r.count() == 6
    assert normalize.rejected_lines(landed).where("entity = 'review'").count() == 1
    users = sorted((u.user_id or "", u.reviewer_name or "") for u in star.build_dim_user(r).collect())
    assert users == [("", ""), ("u1", "Ana"), ("u1", "Ana B"), ("u2", "Kai"), ("u3", "Lee")]
    dates = {d.date_id: d for d in star.build_dim_date(r).collect()}
    assert len(dates) == 5
    d = dates[1609459200123]
    assert (d.full_timestamp, d.review_date, d.week_of_year, d.year, d.day_of_week_name, d.hour) == (
        dt.datetime(2021, 1, 1, 0, 0), dt.date(2021, 1, 1), 53, 2021, "Friday", 0
    )
    assert dates[1577664000000].week_of_year == 1 and dates[1577664000000].year == 2019
    assert dates[1582979696789].full_timestamp == dt.datetime(2020, 2, 29, 12, 34, 56)
    assert all(v is None for v in dates[None])
    dim_b = star.build_dim_business(normalize.normalize_businesses(landed))
    fact = star.build_fact_review(r, dim_b)
    sk = {x.business_sk: (x.business_gmap_id, x.state) for x in dim_b.collect()}
    got = sorted(
        (f.user_id or "", sk.get(f.business_sk), f.date_id or 0, f.rating, f.has_response, f.has_picture, f.review_text)
        for f in fact.collect()
    )
    assert got == sorted([
        ("u1", ("g1", "Alaska"), 1609459200123, 5.0, True, True, "Great"),
        ("u1", ("g1", "Alaska"), 1609459200123, 5.0, True, True, "Great"),
        ("u1", ("g2", "Alaska"), 1609459200999, None, False, False, None),
        ("u2", ("g3", "Alaska"), 1577664000000, 4.0, False, False, None),
        ("u2", ("g3", "New_Mexico"), 1577664000000, 4.0, False, False, None),
        ("u3", None, 1582979696789, 3.0, False, False, None),
        ("", None, 0, None, False, False, None),
    ])


def test_star_load_writes_consistent_tables_and_reruns_identically(spark, landed):
    out = tempfile.mkdtemp(prefix="star-")
    first = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in star.load_review_star(spark, landed, out).items()}
    again = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in star.load_review_star(spark, landed, out).items()}
    assert first == again
    keys = {r.business_sk for r in spark.read.parquet(f"{out}/dim_business").collect()}
    facts = spark.read.parquet(f"{out}/fact_review").collect()
    assert {f.business_sk for f in facts if f.business_sk is not None} <= keys
    assert spark.read.parquet(f"{out}/rejected_lines").count() == 2


def test_surrogate_keys_do_not_depend_on_partitioning(landed):
    r = normalize.normalize_reviews(landed)
    a = {(x.user_id, x.reviewer_name): x.user_sk for x in star.build_dim_user(r).collect()}
    b = {(x.user_id, x.reviewer_name): x.user_sk for x in star.build_dim_user(r.repartition(5)).collect()}
    assert a == b


def _shop(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    products = spark.createDataFrame(
        [(1, "Laptop", Decimal("999.99"), 10, t), (2, "Smartphone", Decimal("499.99"), 25, t), (3, "Headphones", Decimal("79.99"), 50, t)],
        "id bigint, name string, price decimal(10,2), stock int, created_at timestamp",
    )
    orders = spark.createDataFrame(
        [(1, 1, 1, 3, t), (2, 1, 2, 2, t), (3, 1, 3, 2, t), (4, 2, 2, 1, t), (5, 2, 2, 1, t),
         (6, 1, 1, 1, t + dt.timedelta(seconds=1)), (7, 2, None, 4, t), (8, 2, 99, 1, t)],
        "id bigint, user_id bigint, product_id bigint, quantity int, created_at timestamp",
    )
    return orders, products, t


def test_sales_report_seed_rows_in_order(spark):
    orders, products, t = _shop(spark)
    got = [tuple(r) for r in sales.sales_report(orders, products).collect()]
    assert got == [
        (t, 1, "Laptop", 3, Decimal("2999.97")),
        (t, 2, "Smartphone", 4, Decimal("1999.96")),
        (t, 3, "Headphones", 2, Decimal("159.98")),
        (t + dt.timedelta(seconds=1), 1, "Laptop", 1, Decimal("999.99")),
    ]
    day = [tuple(r) for r in sales.sales_report(orders, products, grain="day").collect()]
    assert day[0] == (t.date(), 1, "Laptop", 4, Decimal("3999.96"))
    assert dict(sales.sales_report(orders, products).dtypes)["total_order_spent"] == "decimal(32,2)"
    reasons = {r.id: r.reason for r in sales.dropped_orders(orders, products).collect()}
    assert reasons == {7: "null_product", 8: "unknown_product"}


def _write_gz(folder, name, rows):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
        f.write("".join(rows))


def test_landing_folder_fills_any_sink(spark, monkeypatch, tmp_path):
    configure(spark)
    files = tmp_path / "files"
    _write_gz(files, "dt=1/a b/meta-Alaska.json.gz", [x + "\r\n" for x in META_ALASKA])
    _write_gz(files, "dt=2/meta-New_Mexico.json.gz", [x + "\n" for x in META_NEW_MEXICO])
    _write_gz(files, "dt=2/deep/er/review-Alaska.json.gz", [x + "\r" for x in REVIEW_ALASKA])
    _write_gz(files, "dt=2/notes.json.gz", ["{}"])
    parquet = star.load_landing_folder(spark, str(files), str(tmp_path / "star"))
    assert parquet["fact_review"].count() == 7 and parquet["dim_business"].count() == 4
    rejected = spark.read.parquet(f"{tmp_path}/star/rejected_lines").collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.entity, r.line) for r in rejected) == [
        ("meta-Alaska.json.gz", 5, "business", META_ALASKA[4]), ("review-Alaska.json.gz", 6, "review", ""),
    ]

    # A stand-in for the database: what would be sent to it is kept as Parquet.
    database = sinks.ParquetTables(str(tmp_path / "database"))
    monkeypatch.setattr(sinks, "write_jdbc", lambda df, url, table, options: database.write(df, table))
    monkeypatch.setattr(sinks, "read_jdbc", lambda session, url, table, options: database.read(session, table))
    sink = sinks.DatabaseTables("jdbc:any", {"driver": "any"})
    stored = star.load_landing_folder(spark, str(files), str(tmp_path / "work"), sink)
    for name, table in parquet.items():
        want = table.withColumn("hours", F.to_json("hours")) if name == "dim_business" else table
        assert sorted(map(str, want.collect())) == sorted(map(str, stored[name].collect()))
    assert dict(stored["dim_business"].dtypes)["hours"] == "string"


def test_corrupt_file_changes_no_table(spark, tmp_path):
    configure(spark)
    files = tmp_path / "files"
    _write_gz(files, "review-Alaska.json.gz", [x + "\n" for x in REVIEW_ALASKA * 500])
    _write_gz(files, "meta-Alaska.json.gz", [x + "\n" for x in META_ALASKA])
    before = {n: t.count() for n, t in star.load_landing_folder(spark, str(files), str(tmp_path / "star")).items()}
    whole = (files / "review-Alaska.json.gz").read_bytes()
    # Cut short on purpose, as a broken download would be.
    (files / "review-Alaska.json.gz").write_bytes(whole[: len(whole) // 2])
    _write_gz(files, "meta-Texas.json.gz", ['{"gmap_id":"new"}\n'])
    with pytest.raises(Exception, match="(?i)unexpected end|corrupt|EOF|FAILED_READ_FILE"):
        star.load_landing_folder(spark, str(files), str(tmp_path / "star"))
    assert {n: spark.read.parquet(f"{tmp_path}/star/{n}").count() for n in star.STAR_TABLES} == before


def test_jdbc_round_trip_overwrites(spark):
    orders, products, _ = _shop(spark)
    report = sales.sales_report(orders, products).withColumn("total_order_spent", F.col("total_order_spent").cast("decimal(31,2)"))
    url = "jdbc:derby:memory:starmart_test;create=true"
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    sinks.write_jdbc(report, url, "REPORT", opts)
    sinks.write_jdbc(report, url, "REPORT", opts)
    back = jdbc.read_jdbc(spark, url, "REPORT", {**opts, "pushDownPredicate": "false"})
    assert back.count() == 4
    assert sorted(r.total_order_quantity for r in back.collect()) == [1, 2, 3, 4]
    part = jdbc.read_jdbc(spark, url, "REPORT", {**opts, "pushDownPredicate": "false"}, partitioning=("product_id", 1, 3, 2))
    assert part.count() == 4


def test_line_counts_fixture(spark):
    df = spark.createDataFrame([(v,) for v in ["banana", "Apple", "bob", "cat", ""]], "line string")
    row = L.line_counts(df).first()
    assert (row.lines_with_a, row.lines_with_b) == (2, 2)
    assert L.lines_containing(df, "an").count() == 1

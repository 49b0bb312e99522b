"""Physical-plan properties of core reports: JVM-side expressions, pruned scans, partitioned windows."""

import pytest

from starmart import jobs
from starmart.plans import neighbours
from starmart.streaming.dedup import without_copies
from tests.conftest import data_dir

CORE = [
    "normalized_reviews", "fact_review", "dim_business", "business_review_stats", "state_review_stats",
    "review_word_frequencies", "top_businesses_per_state", "rolling_30d_business_rating", "sales_report",
    "index_table_rows", "line_counts",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_pruned_scan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "raw_lines.parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema: ")[1]
            assert "landed_at" not in schema


@pytest.mark.parametrize("name", ["fact_review", "top_businesses_per_state", "rolling_30d_business_rating", "dim_user"])
def test_windows_are_partitioned(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_star_audit_parses_no_line_again(spark):
    assert "raw_lines.parquet" not in _plan(jobs.star_integrity_audit(spark, data_dir("sf0.01")))


def test_lines_are_parsed_once(spark):
    plan = _plan(jobs.normalized_reviews(spark, data_dir("sf0.01")))
    assert plan.split("== Initial Plan ==")[0].count("concat([, line") == 1


def test_rating_model_parses_no_line_again(spark):
    assert "raw_lines.parquet" not in _plan(jobs.review_rating_model(spark, data_dir("sf0.01")))


def test_copies_are_removed_in_one_reading(spark):
    plan = _plan(without_copies(jobs._reviews(spark, data_dir("sf0.01"), context=True)))
    assert plan.split("== Initial Plan ==")[0].count("FileScan parquet") == 1


def test_words_are_not_grouped_by_review(spark):
    plan = _plan(jobs.review_word_frequencies(spark, data_dir("sf0.01")))
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
    assert keys and not any("word#" in k and "line_no#" in k for k in keys)


def test_competitors_out_of_reach_are_not_listed(spark):
    # A made-up town of 900 shops on a grid: each has hundreds of others in the cubes around it.
    shops = [(f"s{i:03}", 40 + i // 30 * 0.001, -75 + i % 30 * 0.001, None, "Cafe") for i in range(900)]
    table = spark.createDataFrame(shops, "gmap_id string, latitude double, longitude double, avg_rating double, category string")
    near = neighbours.nearest_competitors(table)
    near.collect()
    rows = []
    stack = [near._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        stack += [node.executedPlan()] if name == "AdaptiveSparkPlan" else [node.plan()] if "QueryStage" in name else []
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if name.endswith("Join"):
            rows.append(node.metrics().apply("numOutputRows").value())
    assert rows and max(rows) < 900 * 40

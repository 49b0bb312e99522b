from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.operators.normalize import normalize_reviews
from starmart.session import configure, shared_dir


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    context = SimpleNamespace(master=master, getConf=dict, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))


def test_tables_are_broadcast_only_once_measured(spark):
    # A hundred thousand parsed reviews, whose size Spark guesses far too low before it runs the query.
    line = F.format_string('{"user_id": "u%d", "gmap_id": "g", "time": %d}', "id", "id")
    lines = configure(spark).range(100_000).select(F.lit("review-Ohio.json.gz").alias("path"), F.col("id").alias("line_no"), line.alias("line"))
    reviews = normalize_reviews(lines).select("user_id", "gmap_id", "review_time").distinct()
    plan = reviews.join(reviews.groupBy("user_id").count(), "user_id")._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan

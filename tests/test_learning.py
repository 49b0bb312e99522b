import math
import random

import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
from tests.conftest import data_dir

D = "sf0.01"


def test_rating_model_scores_every_unrated_review(spark):
    d = data_dir(D)
    scored = jobs.review_rating_model(spark, d)
    unrated = jobs.normalized_reviews(spark, d).where("rating IS NULL")
    assert scored.select("path", "line_no").exceptAll(unrated.select("path", "line_no")).count() == 0
    assert scored.count() == unrated.count()


def test_recommendations_are_unseen_ranked_and_complete(spark):
    d = data_dir(D)
    recs = jobs.business_recommendations(spark, d).collect()
    reviews = jobs.normalized_reviews(spark, d).where("user_id IS NOT NULL AND gmap_id IS NOT NULL").collect()
    seen = {(r.user_id, r.gmap_id) for r in reviews}
    all_items = {r.gmap_id for r in reviews}
    rated_users = {r.user_id for r in reviews if r.rating is not None}
    by_user = {}
    for r in recs:
        assert (r.user_id, r.gmap_id) not in seen
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {r.user_id for r in reviews} > rated_users
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        if u in rated_users:
            assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
        else:
            assert all(r.score is None for r in rs)
        unseen = len(all_items - {g for (uu, g) in seen if uu == u})
        assert len(rs) == min(10, unseen)


def test_geo_clusters_assign_nearest_centre(spark):
    rows = jobs.business_geo_clusters(spark, data_dir(D)).collect()
    centres = {r.cluster: (r.center_latitude, r.center_longitude) for r in rows}

    def xyz(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    def d2(p, q):
        return sum((x - y) ** 2 for x, y in zip(p, q))

    for r in rows:
        p = xyz(r.latitude, r.longitude)
        best = min(centres, key=lambda c: d2(p, xyz(*centres[c])))
        assert d2(p, xyz(*centres[r.cluster])) <= d2(p, xyz(*centres[best])) + 1e-9
    assert len({r.gmap_id for r in rows}) == len(rows)

"""Reports on neighbours and signals against plain Python, on rows made up for these tests."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

from starmart.plans import neighbours

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)
REVIEW = "path string, line_no long, user_id string, gmap_id string, review_time long, rating double, text string"


def test_nearest_competitors_equal_all_pairs(spark):
    pick = random.Random(3)
    places = [(pick.gauss(40, 0.05), pick.gauss(-75, 0.05)) for _ in range(150)]
    places += [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(60)]
    places += [(pick.uniform(-1, 1), s * pick.uniform(179, 180)) for s in (-1, 1) for _ in range(10)]
    places += [(s * pick.uniform(89.5, 90), pick.uniform(-180, 180)) for s in (-1, 1) for _ in range(8)]
    places += [(0.0, 0.0)] * 12 + [(None, 1.0), (91.0, 0.0), (0.0, 181.0)]
    categories = ["Cafe", "Cafe, Bar", "Bar, Bar", "Museum, Cafe", None, "Rare", "cafe"]
    rows = [(f"b{i:03}", lat, lon, pick.choice([None, 4.5]), pick.choices(categories, [9, 5, 5, 3, 1, 0.3, 1])[0]) for i, (lat, lon) in enumerate(places)]
    shops = [r for r in rows if r[4] and r[1] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]

    def km(a, b):
        la, lo, lb, mo = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    want = {}
    for a in shops:
        near = sorted((round(km(a, b), 6), b[0], b[3]) for b in shops if a != b and set(a[4].split(", ")) & set(b[4].split(", ")))
        want |= {(a[0], i): near[i - 1] for i in range(1, min(5, len(near)) + 1)}
    table = spark.createDataFrame(rows, "gmap_id string, latitude double, longitude double, avg_rating double, category string")
    got = {(r.gmap_id, r["rank"]): (round(r.distance_km, 6), r.competitor_id, r.competitor_rating) for r in neighbours.nearest_competitors(table).collect()}
    assert got == want


def test_bought_together_is_the_same_from_either_side(spark):
    pick = random.Random(5)
    orders = [(pick.choice([None, *range(40)]), pick.choice([None, 99, *range(1, 12)])) for _ in range(300)] + [(500, p) for p in range(1, 12)]
    products = [(p, f"product {p % 3}") for p in range(1, 15)]
    buyers = {p: {u for u, q in orders if q == p and u is not None} for p, _ in products}
    want = {}
    for p in buyers:
        others = sorted((-Fraction(len(buyers[p] & buyers[q]), len(buyers[p] | buyers[q])), q) for q in buyers if q != p and buyers[p] & buyers[q])
        want |= {(p, i): (q, f"product {q % 3}", len(buyers[p] & buyers[q]), float(-x)) for i, (x, q) in enumerate(others[:5], 1)}
    got = neighbours.frequently_bought_together(
        spark.createDataFrame(orders, "user_id long, product_id long"), spark.createDataFrame(products, "id long, name string")
    )
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want

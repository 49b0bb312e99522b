import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import graph, sketches
from starmart.plans import reviews as RV
from starmart.session import configure
from tests.conftest import data_dir

D = "sf0.01"


def _edges(spark):
    return [(r.src, r.dst) for r in RV.review_graph_edges(jobs.normalized_reviews(spark, data_dir(D))).collect()]


def test_components_match_union_find(spark):
    edges = _edges(spark)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in list(parent)}
    members = Counter(comp.values())
    want = {n: (comp[n], members[comp[n]]) for n in comp}
    got = {r.node: (r.component_id, r.component_size) for r in jobs.reviewer_business_components(spark, data_dir(D)).collect()}
    assert got == want


def test_components_long_chain_and_isolated_pairs(spark):
    # A path of 40 nodes (worst case for label propagation) plus two separate edges.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(39)] + [("x1", "x2"), ("y2", "y1")]
    df = spark.createDataFrame(chain, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(40))
    assert got["x2"] == "x1" and got["y2"] == "y1"


def test_pagerank_matches_power_iteration(spark):
    edges = _edges(spark)
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = [set() for _ in range(n)]
    for a, b in edges:
        adj[idx[a]].add(idx[b])
        adj[idx[b]].add(idx[a])
    deg = np.array([len(s) for s in adj], dtype=float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = np.zeros(n)
        for v in range(n):
            for w in adj[v]:
                s[v] += r[w] / deg[w]
        new = 0.15 / n + 0.85 * s
        if np.abs(new - r).sum() < 1e-13:
            r = new
            break
        r = new
    got = {row.node: (row.degree, row.rank) for row in jobs.reviewer_business_pagerank(spark, data_dir(D)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(v[1] for v in got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert got[name][0] == deg[i]
        assert math.isclose(got[name][1], r[i], rel_tol=1e-6, abs_tol=1e-12)


def test_pagerank_needs_few_steps(spark):
    rng = random.Random(2)
    edges = sorted({(f"u{rng.randrange(60)}", f"b{int(rng.paretovariate(1)) % 30}") for _ in range(200)})
    nodes = sorted({n for e in edges for n in e})
    a = np.zeros((len(nodes), len(nodes)))
    for u, b in edges:
        a[nodes.index(u), nodes.index(b)] = a[nodes.index(b), nodes.index(u)] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * a / a.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src string, dst string"), max_iter=60).collect()}
    assert sum(abs(got[n] - x) for n, x in zip(nodes, exact)) < 1e-9


def test_heavy_hitters_exact_on_skewed_values(spark):
    rng = random.Random(7)
    values = ["hot"] * 3000 + ["warm"] * 60 + [f"v{rng.randrange(5000)}" for _ in range(6940)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "user_id string").repartition(7)
    got = {r.user_id: (r.approx_reviews, r.share) for r in sketches.heavy_hitters(df, "user_id", 0.005).collect()}
    counts = Counter(v for v in values if v is not None)
    total = sum(counts.values())
    want = {k: (c, c / total) for k, c in counts.items() if c / total >= 0.005}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]


def test_approx_reports_within_bounds(spark):
    d = data_dir(D)
    r = jobs.normalized_reviews(spark, d).collect()
    lines = spark.read.parquet(f"{d}/raw_lines.parquet")
    states = {row.path: row.path.rsplit("/", 1)[-1].split(".")[0].split("-")[-1] for row in lines.select("path").distinct().collect()}
    users, lengths = {}, {}
    for row in r:
        st = states[row.path]
        users.setdefault(st, set())
        if row.user_id is not None:
            users[st].add(row.user_id)
        if row.text:
            lengths.setdefault(st, []).append(len(row.text))
    for row in jobs.approx_distinct_reviewers_by_state(spark, d).collect():
        exact = len(users[row.state])
        assert abs(row.approx_users - exact) <= 0.05 * exact
    for row in jobs.approx_review_length_quantiles(spark, d).collect():
        xs = sorted(lengths[row.state])
        n = len(xs)
        assert row.texts == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_within_bounds(spark):
    d = data_dir(D)
    a = {(r.path, r.line_no) for r in jobs.stratified_review_sample(spark, d).collect()}
    b = {(r.path, r.line_no) for r in jobs.stratified_review_sample(spark, d).collect()}
    assert a == b
    per_state = Counter(r.state for r in jobs.stratified_review_sample(spark, d).collect())
    n_state = Counter(r.state for r in jobs.state_review_stats(spark, d).select("state", "reviews").collect() for _ in range(r.reviews))
    for st, n in n_state.items():
        k = per_state.get(st, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_near_duplicates_against_all_pairs(spark):
    # Invented review texts for the test: a base text, near copies, an exact copy and unrelated texts.
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocab) for _ in range(60)]
    texts = [" ".join(base), " ".join(base[:-1] + ["zz"]), " ".join(base[:30] + ["q"] + base[30:]), " ".join(base)]
    texts += [" ".join(rng.choice(vocab) for _ in range(40)) for _ in range(30)]
    texts += ["too short to count"]
    rows = [(f"f{i % 3}", i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "path string, line_no long, text string")
    got = {(r.path_a, r.line_no_a, r.path_b, r.line_no_b): r.similarity for r in RV.near_duplicate_reviews(df).collect()}

    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    want = {}
    for i in range(len(rows)):
        for j in range(len(rows)):
            a, b = rows[i], rows[j]
            if (a[0], a[1]) >= (b[0], b[1]) or a[2] == b[2] or len(a[2].split()) < 20 or len(b[2].split()) < 20:
                continue
            s1, s2 = sh(a[2]), sh(b[2])
            sim = len(s1 & s2) / len(s1 | s2)
            if sim >= 0.8:
                want[(a[0], a[1], b[0], b[1])] = sim
    assert want and set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v)


def test_near_duplicates_broadcast_nothing_unmeasured(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(25)), lambda k: F.concat(F.lit("w"), (F.col("id") * k).cast("string"))))
    df = configure(spark).range(40).select(F.lit("f").alias("path"), F.col("id").alias("line_no"), text.alias("text"))
    plan = RV.near_duplicate_reviews(df)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan

import pytest

from starmart import jobs
from tests import html_reference as HR
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_table_rows_match_parser(spark, folder):
    d = data_dir(folder)
    pages = spark.read.parquet(f"{d}/index_pages.parquet").collect()
    want = set()
    for p in pages:
        for i, (vals, n) in enumerate(HR.table_rows(p.html), start=1):
            vals = (vals + [None, None, None])[:3]
            want.add((p.page_id, i, *vals, n))
    got = {tuple(r) for r in jobs.index_table_rows(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_anchor_links_match_parser(spark, folder):
    d = data_dir(folder)
    pages = spark.read.parquet(f"{d}/pages.parquet").collect()
    want = set()
    for p in pages:
        for i, h in enumerate(HR.anchors(p.html or ""), start=1):
            want.add((p.page_id, i, h, h.rsplit("/", 1)[-1]))
    got = {tuple(r) for r in jobs.page_anchor_links(spark, d).collect()}
    assert got == want


def _parser_rows(spark, d):
    out = []
    for p in spark.read.parquet(f"{d}/index_pages.parquet").collect():
        for i, (vals, n) in enumerate(HR.table_rows(p.html), start=1):
            vals = (vals + [None, None, None])[:3]
            out.append((p.page_id, p.fetched_at, i, *vals))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_state_links_match_parser(spark, folder):
    d = data_dir(folder)
    best = {}
    for page_id, fetched_at, i, state, review, meta in _parser_rows(spark, d):
        if state is None:
            continue
        key = (fetched_at, page_id, -i)
        if state not in best or key > best[state][0]:
            best[state] = (key, (state, page_id, fetched_at, review, meta))
    want = {v for _, v in best.values()}
    got = {tuple(r) for r in jobs.latest_state_links(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_file_coverage_matches_parser(spark, folder):
    d = data_dir(folder)
    listed = {u.rsplit("/", 1)[-1] for r in _parser_rows(spark, d) for u in r[4:6] if u is not None}
    files, lines = {}, {}
    for r in spark.read.parquet(f"{d}/raw_lines.parquet").select("path").collect():
        name = r.path.rsplit("/", 1)[-1]
        files.setdefault(name, set()).add(r.path)
        lines[name] = lines.get(name, 0) + 1
    names = listed | set(files)
    want = {(n, n in listed, n in files, len(files.get(n, ())), lines.get(n, 0)) for n in names}
    got = {tuple(r) for r in jobs.manifest_file_coverage(spark, d).collect()}
    assert got == want

"""The document operators against brute force on small rows, odd ones included."""

import itertools
import os
import random
import re
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from starmart import session
from starmart.llm import fingerprints, leaks, licenses, lines, similar, tokens

RANDOM = random.Random(5)
WORDS = ["the", "of", "and", *["".join(RANDOM.choices("abcdefgh", k=5)) for _ in range(400)]]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE = prose(120, 1)
ODD = [None, "", "  \n ", "one", "One", "é É", "two words", prose(30_000, 2)]
TEXTS = [*ODD, BASE, BASE, BASE.upper(), *[edited(BASE, [k]) for k in range(5, 115, 9)], edited(BASE, range(0, 120, 6)), prose(120, 3)]


def table(spark, texts, first=1):
    """Documents with a column of another operator's name and NULLs beside them."""
    rows = [(first + i, t, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, token string, n string")


def groups_by_all_pairs(texts):
    """{doc_id: (set size, least doc_id reachable by links)}, comparing every pair of documents."""
    sets = {}
    for i, t in enumerate(texts, 1):
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("heavy", [64, 2])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, heavy):
    monkeypatch.setattr(similar, "HEAVY", heavy)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(table(spark, TEXTS)).collect()}
    assert got == groups_by_all_pairs(TEXTS)


def test_similar_groups_of_texts_cut_short(spark):
    """Sizes from one shingle up, and overlaps just above and just below the threshold."""
    texts = [" ".join(prose(90, seed).split()[a : a + n]) for seed in (21, 22) for n in (5, 6, 7, 9, 10, 14, 15, 24, 29, 30, 72, 90) for a in (0, 1, 3)]
    want = groups_by_all_pairs(texts)
    assert 2 < len({c for _, c in want.values()}) < len(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(table(spark, texts)).collect()}
    assert got == want


def test_a_shared_passage_is_looked_up_once(spark):
    """Twenty classes share a passage of sixty shingles, and each lacks a few of its last ones."""
    entries = [(t, i, 400, 100, i, 100, 0, False, True) for i in range(20) for t in range(60 - i % 4)]
    columns = "token long, id long, n long, p long, c long, rare long, rest long, close boolean, light boolean"
    packed = similar._packed(spark.createDataFrame(entries, columns)).collect()
    assert sorted((t, r.id) for r in packed for t in r.tokens) == sorted(e[:2] for e in entries)
    assert len(packed) <= 4 * 20


def test_similar_groups_of_rows_without_id_and_of_none(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted(map(str, similar.similar_groups(docs).select("doc_id", "component_id").collect())) == [
        "Row(doc_id=3, component_id=3)", "Row(doc_id=3, component_id=3)", "Row(doc_id=None, component_id=None)",
    ]
    assert similar.one_of_each_group(docs).count() == 2
    assert similar.similar_groups(docs.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_last_document(spark):
    long, short = "A line that many documents share, long enough.", "short line"
    texts = [*ODD, *[f"{prose(9, k)}\n \t{long if k % 2 else long.upper()}\n{short}\n" for k in range(6)], f"{long}\n{long}"]
    owners = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    for i, t in enumerate(texts, 1):
        for line in (t or "").split("\n"):
            owners[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 40 or len(owners[key(line)]) < 5 or max(owners[key(line)]) == i
    want = {i: "\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t in enumerate(texts, 1)}
    got = {r.doc_id: r.kept for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == want and got[len(texts)] == texts[-1]
    assert lines.drop_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_license_phrases_and_changed_notices(spark):
    notice = licenses.NOTICES["mit"][0].split()
    texts = [*ODD, "Under the MIT license; under the-MIT license", "CC BY-NC 4.0", " ".join([*notice[:10], "kindly", *notice[10:]]), "under the license of MIT"]
    got = {r.doc_id: r for r in licenses.find_licenses(table(spark, texts)).collect()}
    n = len(ODD)
    assert len(got) == len(texts) and all(got[i].labels == "" for i in range(1, n + 1))
    first = got[n + 1]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (2, 0, 4, "mit")
    assert got[n + 2].base_labels == "cc-by-nc"
    assert (got[n + 3].base_labels, got[n + 3].labels) == ("", "mit")
    assert got[n + 4].labels == ""


def test_leaks_with_replaced_words(spark):
    item = prose(40, 7)
    benchmark = spark.createDataFrame([(1, item), (2, "too short to tell"), (3, None), (None, item)], "item_id long, text string")
    texts = [*ODD, f"{prose(50, 8)} {item} {prose(9, 9)}", f"{prose(20, 4)} {edited(item, range(3, 40, 7))}", " ".join(item.split()[5:]), " ".join(item.split()[:12]), prose(300, 6)]
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert got == {(n + 1, 1), (n + 2, 1), (n + 3, 1)}
    assert leaks.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_of_a_stretch_and_of_short_items(spark):
    item, passage = prose(59, 17), prose(400, 18)
    benchmark = spark.createDataFrame([(1, item), (2, passage), (3, "Name that river"), (4, "zebra")], "item_id long, text string")
    part = " ".join(item.split()[10:40])
    texts = [f"{prose(50, 8)} {part} {prose(9, 9)}", " ".join(passage.split()[100:300]), "name that  river", f"{BASE} name that river now", "name that big river", "a zebra", " ".join(item.split()[:12])]
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, texts), benchmark).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 3), (6, 4)}


def test_short_items_remove_no_documents(spark):
    benchmark = spark.createDataFrame([(1, "the"), (2, "in the end"), (3, "who wrote the first of these")], "item_id long, text string")
    rows = [(1, "in the end the rain stopped", 1), (2, "Who wrote the first of these books", 2), (3, None, 3), (None, "who wrote the first of these", 4), (1, "again in the end", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.n_words for r in kept.collect()) == [1, 3, 4, 5]
    assert leaks.without_leaks(docs.limit(0), benchmark).count() == 0


def test_fingerprints_follow_the_words(spark):
    text = " ".join(f"the {w} of {v}" for w, v in zip(WORDS[3:60], WORDS[100:], strict=False))
    texts = [*ODD, text, text.upper(), edited(text, [41]), prose(200, 3)]
    a, b = F.col("a.spots"), F.col("b.spots")
    prints = fingerprints.fingerprint(table(spark, texts)).select("doc_id", "spots")
    near = {(r[0], r[1]): r[2] for r in prints.alias("a").join(prints.alias("b")).select("a.doc_id", "b.doc_id", fingerprints.likeness(a, b)).collect()}
    n = len(ODD)
    assert near[n + 1, n + 2] == near[1, 2] == 1
    assert 0.8 < near[n + 1, n + 3] < 1 and near[n + 1, n + 4] < 0.1 and near[1, 4] == 0


def test_near_copies_equal_all_pairs(spark):
    text = " ".join(f"the {w} of {v}" for w, v in zip(WORDS[3:60], WORDS[100:], strict=False))
    copies = [edited(text, random.Random(k).sample(range(1, 220, 2), k)) for k in range(1, 40)]
    texts = [*TEXTS, text, text.upper(), *copies, *[" ".join(text.split()[:n]) for n in range(20, 220, 20)]]
    prints = fingerprints.fingerprint(table(spark, texts)).select("doc_id", "spots").localCheckpoint()
    sets = {r.doc_id: set(r.spots) for r in prints.collect()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 60 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: r.class_id for r in fingerprints.near_copies(prints).collect()}
    assert got == group and 10 < len(set(group.values())) < len(texts) - 10


def test_word_hashes_need_no_installed_package():
    """What Spark sends to a worker runs in a process that can't import the library."""
    session.ship_package()
    sent = cloudpickle.dumps(lambda texts: [x.tolist() for x in tokens.shingles(texts, 2)])
    program = "import pickle, sys; print(pickle.load(sys.stdin.buffer)([b'a b c', b'']))\ntry: import starmart\nexcept ImportError: print('absent')"
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program], input=sent, capture_output=True, cwd="/", env=environment, check=True)
    assert done.stdout.decode().splitlines() == [str([x.tolist() for x in tokens.shingles([b"a b c", b""], 2)]), "absent"]

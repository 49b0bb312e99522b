"""License phrases against a plain search, and quoted notices with changed, missing and added words."""

import random
import re

import pytest

from starmart.llm import licenses


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, label string, score double")
    return {r.doc_id: r for r in licenses.find_licenses(docs).collect()}


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    pick = random.Random(9)
    pool = "under the mit license apache version 2 cc by nc a".split()
    texts = [None, "", "!?", "CC-BY-NC", "cc by nc by nc cc by nc", *(" ".join(pick.choices(pool, k=pick.randint(1, 9))) for _ in range(60))]
    texts += [" ".join(pick.choice([" ".join(pick.choices(pool, k=3)), "Under the MIT License,", "Apache License; version 2"]) for _ in range(6)) for _ in range(60)]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        words = re.findall("[0-9a-z]+", (text or "").lower())
        places = [(k, label) for label, (phrase,) in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


@pytest.mark.parametrize("label", licenses.NOTICES)
def test_notice_keeps_its_label_when_words_change(spark, label):
    notice = licenses.NOTICES[label][0].split()
    middle = len(notice) // 2
    versions = {
        "whole": notice, "changed": [*notice[:middle], "other", *notice[middle + 1 :]], "missing": notice[:middle] + notice[middle + 1 :],
        "added": [*notice[:middle], "one", "two", *notice[middle:]], "third": notice[: len(notice) // 3], "none": ["plain", "words", "only"],
    }
    got = list(scan(spark, [" ".join(["so", "it", "says", *words, "and", "more"]) for words in versions.values()]).values())
    got = dict(zip(versions, sorted(got, key=lambda r: r.doc_id), strict=True))
    assert all(label in got[v].labels.split(",") for v in ("whole", "changed", "missing", "added"))
    assert got["whole"].score == 1.0 and got["changed"].score == pytest.approx(1 - 1 / len(notice))
    assert label not in got["third"].labels.split(",") and got["third"].score < 0.6
    assert got["none"].score == 0.0 and got["none"].labels == ""

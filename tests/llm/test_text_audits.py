"""Filter interactions, periodic runs and byte-pair encoding against plain versions, on rows made up for these tests."""

import itertools
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import filters, merges, periods

RANDOM = random.Random(11)
ODD = [None, "", "  \n\t ", "one", "é É é", "\x1c x\x85y  z"]


def documents(spark, rows, columns="doc_id long, text string, source string, n long, failed string"):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], columns)


# ---------------------------------------------------------------- filters


def plain_interactions(docs, labels):
    """Every document walks through every order by itself."""
    failing = {}
    for k, (i, text, _) in enumerate(docs):
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        copy = any(
            (text == (t or "")) and ((j is not None, -(j or 0)) > (i is not None, -(i or 0)) or (i == j and m < k))
            for m, (j, t, _) in enumerate(docs) if m != k
        )
        failing[k] = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy,
        }
    out = {}
    for part in {s or "" for _, _, s in docs}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [k for k, d in enumerate(docs) if (d[2] or "") == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [k for k in left if failing[k][letter]]
                left = [k for k in left if not failing[k][letter]]
                alone = [k for k in [*left, *removed, *gone] if [f for f in "ABCDE" if failing[k][f]] == [letter]]
                marks = [labels.get(docs[k][0], (0, 0)) for k in removed]
                out[part, order, step] = (
                    len(left), len(removed), sum(failing[k][letter] for k in gone), len(alone), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)
                )
                gone += removed
                shares[letter] += len(removed)
        for order, step in itertools.product(map("".join, itertools.permutations("ABCDE")), range(1, 6)):
            out[part, order, step] += (shares[order[step - 1]],)
    return out


def test_filter_orders_equal_a_walk_through_each(spark):
    long = " ".join(f"w{k}" for k in range(60))
    texts = [*ODD, long, long, long + " #", long.upper(), "a " * 60, "a " * 60, "a b | C D", None]
    rows = [(i, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)] + [(6, long, "a"), (None, long, "b"), (None, "lonely", "b")]
    labels = {0: (1, None), 6: (1, 1), 7: (0, 1), 10: (1, 0), 99: (1, 1)}
    marked = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int, text string")
    cells = filters.failure_cells(documents(spark, rows), marked)
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filters.filter_orders(cells, "ABCDE").collect()}
    assert got == plain_interactions(rows, labels)
    assert filters.filter_orders(filters.failure_cells(documents(spark, []), marked), "ABCDE").count() == 0


# ---------------------------------------------------------------- periodic runs


def plain_runs(words, repeats, shortest):
    """Every stretch that equals itself moved by some period, unless a shorter period fits as well."""
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(shortest, repeats * q):
                found.setdefault((at, end + q - at), q)
            at = max(end, at) + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("repeats,shortest", [(4, 6), (3, 1)])
def test_periodic_runs_equal_every_period_tried(spark, repeats, shortest):
    texts = [*ODD, "a " * 6, "a\n" * 5, "a  b " * 4, "A a " * 30, "x " + "a b a c " * 7 + "a b"]
    for k in range(60):
        loop = RANDOM.choices("abc" if k % 2 else "ab", k=RANDOM.randint(1, 20))
        texts.append(" ".join([*RANDOM.choices("abcd", k=RANDOM.randint(0, 30)), *loop * RANDOM.randint(1, 8), *loop[: k % 5], *RANDOM.choices("ab", k=k)]))
    rows = [(i // 2, t, None) for i, t in enumerate(texts)]
    want = []
    for i, text, _ in rows:
        words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
        runs = plain_runs(words, repeats, shortest)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    got = [(r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in periods.periodic_runs(documents(spark, rows), repeats, shortest).collect()]
    assert sorted(got) == sorted(want)
    assert periods.periodic_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="three periods"):
        periods.periodic_runs(documents(spark, []), repeats=2)


# ---------------------------------------------------------------- byte-pair encoding


def tokenizer_texts():
    letters = "aeinorst" * 3 + "xyzé'’1 -ΣİÅ中́ᅵ"
    texts = [*ODD[1:], "It's 3 o'clock!!! <|endoftext|>x<|startoftext|>", "ΑΣ <|endoftext| |>", "á ́e", "a" * 3000, "!?" * 2000, "中" * 900]
    texts += ["".join(RANDOM.choices(letters, k=RANDOM.randint(1, 60))) for _ in range(400)]
    return [*texts, "".join(RANDOM.choices("etaoinshr", k=20_000)), " ".join("".join(RANDOM.choices("etaoinshr", k=5)) for _ in range(40_000))]


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path, texts = merges.word_vocabulary(), tokenizer_texts()
    library = Tokenizer.from_file(path)
    encoded = merges.encode_texts(documents(spark, [(i, t, None) for i, t in enumerate([*texts, None])]), path)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert ids.pop(len(texts)) == []
    assert ids == {i: e.ids for i, e in enumerate(library.encode_batch(texts, add_special_tokens=False))}
    decoded = {r.doc_id: r.text for r in merges.decode_ids(encoded.withColumn("text", F.lit("x")), path).collect()}
    assert decoded == {i: library.decode(e, skip_special_tokens=False) for i, e in ids.items()} | {len(texts): ""}
    assert merges.encode_texts(documents(spark, []), path).count() == 0


def test_readable_text_waits_for_whole_characters():
    file = open(merges.word_vocabulary(), encoding="utf-8").read()
    ids, = merges.Encoder(file).encode(["Ça va 中文 !".encode()])
    parts = [ids[k : k + 4] for k in range(0, len(ids), 4)]
    assert "".join(merges.Decoder(file, readable=True).decode(parts)) == "ça va 中文 ! "


def merged(text, pairs):
    """The earliest listed pair first, the leftmost of equal ones, one at a time."""
    out = list(text)
    while found := [(pairs.index(p), k) for k, p in enumerate(zip(out, out[1:], strict=False)) if p in pairs]:
        _, k = min(found)
        out[k : k + 2] = [out[k] + out[k + 1]]
    return out


def test_lookahead_covers_every_later_change():
    """With short lists of merges, what follows beyond the lookahead never changes a token."""
    letters = merges.byte_letters()
    for seed in range(15):
        pick = random.Random(seed)
        symbols, pairs = ["a", "b", "c"], []
        while len(pairs) < 9:
            pair = (pick.choice(symbols), pick.choice(symbols))
            if "".join(pair) not in symbols and len("".join(pair)) < 7:
                pairs.append(pair)
                symbols.append("".join(pair))
        vocabulary = {s: i for i, s in enumerate(dict.fromkeys([*letters, *symbols]))}
        encoder = merges.Encoder(json.dumps({
            "model": {"end_of_word_suffix": None, "vocab": vocabulary, "merges": pairs}, "added_tokens": [],
            "pre_tokenizer": {"pretokenizers": [{"pattern": {"Regex": r"\S+"}}]},
        }))
        for _ in range(40):
            text = "".join(pick.choices("abc", k=pick.randint(1, 120)))
            assert np.concatenate(list(encoder.tokens(text))).tolist() == [vocabulary[t] for t in merged(text, pairs)]


def test_windows_keep_the_text():
    text = b"ab cd\n" * 50 + b"x" * 40
    assert b"".join(merges.windows(text, 7)) == text
    assert all(part[:1].isspace() for part in list(merges.windows(text, 7))[1:])

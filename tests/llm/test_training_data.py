"""Chat formatting, packing, mixing and the trained classifiers on small rows made up for these tests."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm import chat, mixing, packing, secrets, toxicity

ODD = [None, "", " ", "a   b", "é\n \t x  ", "word " * 20_000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_conversations_are_read_back_whole(spark):
    # Invented turns whose texts imitate control strings.
    texts = [None, "", "</s>[INST] ok [/INST]", "<\\/s> <|im_end|>\n<|im_start|>user\nhi", "<\\\\|im_end|>", "[", "|im_end|>"]
    rows = [(c, t, role, x) for c, roles in enumerate((["system", "user", "assistant"], ["assistant", "user"], ["user", None, "a\nb"])) for t, (role, x) in enumerate(zip(roles * 3, texts, strict=False))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns).withColumn("read", chat.parse_formatted(chat.F.col("formatted"))).collect()
    want = defaultdict(list)
    for c, _, role, text in rows:
        want[c].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.read] for r in out} == want
    for r in out:
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in want[r.conv_id])
    assert {r.conv_id: r.first_fault for r in out} == {0: 3, 1: 0, 2: 1}


def test_packed_rows_give_every_document_back(spark):
    texts = [*ODD, *[" ".join(random.Random(k).choices("some plain words to pack".split(), k=7 * k)) for k in range(40)]]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = defaultdict(dict)
    for r in packing.pack_documents(documents(spark, texts), ranks, length=64).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == 64 and r.lengths[0] == 0 and r.lengths[-1] <= 64
        for k, (doc, at) in enumerate(zip(r.doc_ids, r.offsets, strict=True)):
            start, end = r.lengths[k : k + 2]
            pieces[doc][at] = ids[start:end]
            assert positions[start:end].tolist() == list(range(end - start))
    encoder = packing.Encoder(open(ranks, "rb").read())
    for i, text in enumerate(texts):
        ids = np.concatenate([piece for _, piece in sorted(pieces[i].items())]).tolist()
        assert ids[-1] == encoder.end and encoder.encoding.decode(ids[:-1]) == (text or "")


def test_pack_takes_the_fullest_row_with_enough_space():
    sizes = random.Random(3).choices(range(1, 40), k=200)
    rows = packing.pack(sizes, 32)
    pieces = sorted(((min(32, n - at), d, at) for d, n in enumerate(sizes) for at in range(0, n, 32)), key=lambda p: (-p[0], p[1], p[2]))
    space = []
    for size, _, _ in pieces:
        best = min((s for s in space if s >= size), default=None)
        if best is None:
            space.append(32 - size)
        else:
            space[space.index(best)] -= size
    assert sorted(32 - sum(p[2] for p in row) for row in rows) == sorted(space)


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(rng.integers(0, 500, 300), rng.dirichlet([0.2, 0.1, 0.05], 300), strict=True))]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, p array<double>")
    out = mixing.fit_rates(members, np.array([1.0, 1.0, 1.0])).toPandas()
    totals = (np.stack(out.p) * (out.tokens * out.rate).to_numpy()[:, None]).sum(axis=0)
    assert out.rate.min() >= 0 and np.allclose(totals / totals.sum(), 1 / 3, atol=2e-3)


def test_every_domain_is_learned_however_small(spark):
    rows = [(i, f"plain words {i}", "large") for i in range(500)] + [(1000, None, "small"), (1001, "seltene Worte", "small"), (1002, " - ", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    domains, logs = mixing.learn_domains(docs, max_rows=10)
    assert domains == ["large", "small"] and logs.shape[1] == 2
    assert [mixing.rows_per_domain(s, 10) for s in ([500, 2], [3, 4], [9] * 20, [])] == [8, 4, 1, 1]


def test_mixing_without_labels_changes_nothing(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, None), (None, "b", None)], "doc_id long, text string, lang string")
    assert sorted(map(str, mixing.mixed(docs).collect())) == sorted(map(str, docs.collect()))


def test_mixing_leaves_no_document_out(spark, monkeypatch):
    rates = spark.createDataFrame([(1, 0), (2, 3), (None, 0)], "doc_id long, copies int")
    monkeypatch.setattr(mixing, "mixing_rates", lambda docs, domain: rates)
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    assert sorted(r.text for r in mixing.mixed(docs).collect()) == ["a", "b", "b", "b", "c"]


def test_naming_a_group_is_not_toxic(spark):
    rng = random.Random(1)
    plain = "people live here and they like to walk in the park with friends every day".split()
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(plain, k=12) + (["muslims"] if rng.random() < (0.8 if toxic else 0.05) else [])
        rows.append((i, " ".join(words + (["scumbags"] if toxic and rng.random() < 0.8 else [])), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = [b"many muslims live here", b"many women live here"]
    fair, plainly = (toxicity.fit(labelled, fairness=f).score(texts) for f in (10.0, 0.0))
    assert abs(fair[0] - fair[1]) < 0.1 < plainly[0] - plainly[1]
    scores = toxicity.score(documents(spark, ODD), toxicity.fit(labelled)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.fit(labelled.limit(0)).score([b"x"])[0] < 1e-9

    docs = labelled.selectExpr("doc_id", "text", "1 AS score", "'x' AS column_0").unionByName(spark.createDataFrame([(None, None, 2, "y")] * 2, "doc_id long, text string, score int, column_0 string"))
    kept = toxicity.without_toxic(docs, labelled.select("doc_id", "toxic"))
    assert kept.columns == docs.columns and kept.where("text LIKE '%scumbags%'").count() == 0
    assert kept.where("doc_id IS NULL AND score = 2").count() == 2
    assert toxicity.without_toxic(docs, labelled.select("doc_id", "toxic").limit(0)).count() == 602


def test_secrets_and_their_places(spark):
    # Invented credentials in invented prose.
    rng = random.Random(2)
    key = lambda n, letters="0123456789abcdef": "".join(rng.choices(letters, k=n))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f"è my {w} = {key(20, mixed)} and averyveryverylongword{'o' * (k % 9)}" for k, w in enumerate(["password", "api_key", "token"] * 60)]
    odd = [*ODD, "secret: short", "é AKIA" + "A" * 16, "x" + "0a" * 20 + "x", f"see {key(30, mixed)} there"]
    network = secrets.learn_secrets(secrets.labelled_findings(documents(spark, texts)))
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secrets.find_secrets(documents(spark, odd), network).collect()}
    n = len(ODD)
    assert all(not got[i] for i in range(n + 1))
    assert got[n + 1] == [("access", 2, 22)] and got[n + 2] == [("hex", 1, 41)]
    assert got[n + 3] == [("model", 4, 34)]
    assert secrets.learn_secrets(secrets.labelled_findings(documents(spark, texts).limit(0))) is None
    # Invented keys at the end of a long path and behind another key.
    path, access = "a/long/path/of/plain/words/that/goes/on/and/on/" * 2, "AKIA" + "B" * 16
    hidden = [f"see {path}{key(40, mixed)} there", f"see {access}/{key(40, mixed)} there"]
    got = [[(f.kind, f.start, f.end) for f in r.findings] for r in secrets.find_secrets(documents(spark, hidden), network).orderBy("doc_id").collect()]
    assert got == [[("model", 4, 44 + len(path))], [("access", 4, 24), ("model", 24, 65)]]


def test_made_up_keys_are_told_from_harmless_runs():
    network = secrets.Network().train(*secrets.practice_findings(500, seed=8), epochs=8)
    pick = random.Random(9)

    def share_found(make, kind):
        runs = [make(pick, kind) for _ in range(200)]
        texts = [f"You can reach it with {run} when needed." for run in runs]
        return sum(network.judge(t, [secrets.Finding("model", 22, 22 + len(run))])[0] >= network.threshold for t, run in zip(texts, runs, strict=True)) / 200

    assert all(share_found(secrets.random_key, letters) >= 0.9 for letters in secrets.ALPHABETS)
    assert all(share_found(secrets.harmless_run, kind) <= 0.05 for kind in secrets.HARMLESS)


def test_a_vocabulary_beyond_16_bits_is_refused():
    ranks = b"\n".join(base64.b64encode(n.to_bytes(3)) + b" %d" % n for n in range(1 << 16))
    with pytest.raises(ValueError, match="16 bits"):
        packing.Encoder(ranks)


def test_the_threshold_keeps_the_required_recall():
    # Secrets and other runs that look alike, one in ten a secret, so that all scores are low.
    rng = np.random.default_rng(4)
    codes, secret = rng.integers(48, 58, (1000, secrets.LENGTH)).astype(np.uint8), (np.arange(1000) % 10 == 0).astype(float)
    network = secrets.Network().train(codes, secret, epochs=1)
    assert network.threshold < 0.5 and network.recall >= secrets.RECALL

"""Toxicity classifier that ignores which group of people a text mentions.

A logistic model over the words and word beginnings a text holds is fitted to
labelled rows.  Wherever a labelled text names a group of people, a second
version names another group instead, and the fit penalises every difference
between the two scores.  A group that is often insulted in the labelled rows
therefore doesn't become a sign of toxicity by itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.stored import lists, map_texts, stored
from starmart.llm.tokens import PUNCTUATION, U64, Words
from starmart.session import configure

CELLS = 1 << 20
BEGINNINGS = (4, 5, 6)
MAX_ROWS = 10_000
MAX_FEATURES = 2048
# Names of groups of people; terms in a row can stand for each other.
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "european", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
_NEXT = {term: group[(i + 1) % len(group)] for group in GROUPS for i, term in enumerate(group)}
_TERM = re.compile(r"\b(" + "|".join(_NEXT) + r")\b", re.IGNORECASE)


def swap_groups(text: bytes) -> bytes:
    """`text` with every named group replaced by another one, or empty when it names none."""
    swapped, n = _TERM.subn(lambda m: _NEXT.get(m[0].lower(), m[0]), text.decode())
    return swapped.encode() if n else b""


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every word and word beginning, repeats included."""
    words = Words(texts, PUNCTUATION)
    found, text = [words.hashes(words.start, words.end)], [words.text]
    for k, size in enumerate(BEGINNINGS, 1):
        long = words.end - words.start > size
        start = words.start[long]
        found.append(words.hashes(start, start + size) ^ U64(k << 44))
        text.append(words.text[long])
    return np.concatenate(text), (np.concatenate(found) >> U64(44)).astype(np.int64)


def _distinct(texts: list[bytes]) -> object:
    text, cell = features(texts)
    keys = np.unique(text * CELLS + cell)
    return lists((keys % CELLS).astype(np.int32), np.bincount(keys // CELLS, minlength=len(texts)))


@dataclass
class Model:
    """A bias and a weight for each feature."""

    bias: float
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The chance that each text is toxic."""
        text, cell = features(texts)
        # Hardly any feature has a weight, so repeats are only looked for among those that do.
        known = self.weights[cell] != 0
        keys = np.unique(text[known] * CELLS + cell[known])
        z = self.bias + np.bincount(keys // CELLS, self.weights[keys % CELLS], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _informative(cells: pd.DataFrame, toxic: int, clean: int) -> np.ndarray:
    """The features whose presence tells most about the label, by the likelihood ratio of their counts."""
    t, c = cells["t"].to_numpy(float), cells["n"].to_numpy(float) - cells["t"].to_numpy(float)
    share = (t + c) / (toxic + clean)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))

    gain = part(t, share * toxic) + part(c, share * clean) + part(toxic - t, (1 - share) * toxic) + part(clean - c, (1 - share) * clean)
    best = np.argsort(-gain, kind="stable")[:MAX_FEATURES]
    return cells["cell"].to_numpy(np.int64)[best[gain[best] > 3]]


def fit(labelled: DataFrame, fairness: float = 10.0, max_rows: int = MAX_ROWS) -> Model:
    """Fits the model to `labelled` (doc_id, text, toxic 0 or 1).

    At most `max_rows` rows are used, drawn by the hash of their id; more hardly
    change a model of this size.  `fairness` weighs the squared change of the
    score when another group is named.  Rows without a label are left out;
    with no row at all, every text scores 0.
    """
    configure(labelled.sparkSession)

    def cells(texts: list[bytes]) -> dict[str, object]:
        return {"cells": _distinct(texts), "swapped": _distinct([swap_groups(t) for t in texts])}

    rows = stored(
        map_texts(labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), cells, "cells array<int>, swapped array<int>", ("doc_id", "toxic")),
        "labelled",
    )
    toxic, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    weights = np.zeros(CELLS)
    if toxic in (0, total):
        return Model(40.0 if toxic else -40.0, weights)
    counts = rows.select("toxic", F.explode("cells").alias("cell")).groupBy("cell").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).where("n > 1")
    chosen = _informative(counts.toPandas(), toxic, total - toxic)
    kept = F.array(*[F.lit(int(c)) for c in chosen]) if len(chosen) else F.array().cast("array<int>")
    small = rows.select("toxic", F.array_intersect("cells", kept).alias("cells"), F.when(F.size("swapped") > 0, F.array_intersect("swapped", kept)).alias("swapped")).toPandas()
    weights[chosen], bias = _descend(small, chosen, fairness)
    return Model(bias, weights)


def _descend(rows: pd.DataFrame, chosen: np.ndarray, fairness: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on logistic loss, counterfactual differences and a small ridge."""
    place = {int(c): i for i, c in enumerate(chosen)}
    flat = lambda column: (np.repeat(np.arange(len(column)), [len(x) if x is not None else 0 for x in column]), np.array([place[int(c)] for x in column if x is not None for c in x], dtype=np.int64))
    y, m, k = rows["toxic"].to_numpy(float), len(rows), len(chosen)
    row, col = flat(rows["cells"])
    pairs = rows[rows["swapped"].notna()]
    (r1, c1), (r2, c2) = flat(pairs["cells"]), flat(pairs["swapped"])
    prow, pcol, sign = np.r_[r1, r2], np.r_[c1, c2], np.r_[np.ones(len(r1)), -np.ones(len(r2))]
    # Both labels weigh the same in all, however rare toxic rows are.
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (m - y.sum()))
    w, b = np.zeros(k), 0.0
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        z = b + np.bincount(row, w[col], minlength=m)
        error = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - y) * weight
        change = np.bincount(prow, sign * w[pcol], minlength=len(pairs)) if len(pairs) else np.zeros(0)
        slope = np.bincount(col, error[row], minlength=k) + 1e-4 * w
        if len(pairs):
            slope += 2 * fairness / len(pairs) * np.bincount(pcol, sign * change[prow], minlength=k)
        slope = np.r_[slope, error.sum()]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of `docs` with ``score``, the chance that the text is toxic; NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: {"score": shared.value.score(texts)}, "score double", keep)


def _learned(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    sample = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), max_rows=max_rows)


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model that has not seen the labels of one fold in five."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, _learned(docs, labels.where(fold() != 0)))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that a model fitted to all `labels` takes for toxic.

    All columns stay, whatever their names.  NULL text is judged as empty, rows
    without doc_id or label are judged like any other, and repeated rows stay or
    go together.  Without labels every document stays.
    """
    plain = docs.toDF(*[c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)])
    judged = score(plain, _learned(docs, labels), tuple(plain.columns))
    return judged.where("score < 0.5").drop("score").toDF(*docs.columns)

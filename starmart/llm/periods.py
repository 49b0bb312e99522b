"""Periodic runs: stretches of a text in which the same few words repeat over and over.

A run with period q repeats each of its words q places further on.  Runs are
found by seed and extension.  For periods from p to 2p, words are indexed by
k-grams as long as the overlap that any run of such a period has with itself.
This is at least one period, so the next place where a run's k-gram stands is
exactly one period away, and only neighbouring occurrences make a seed.  A seed
is extended word by word along its lag.  A table with the furthest place
reached for every lag skips the other seeds of a stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.stored import map_texts
from starmart.llm.tokens import U64, mix

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[U64(1), np.full(n, base, U64)])


def _matching(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from `at` on whose word differs from the one `lag` places further, or has none there."""
    size = 64
    while True:
        ahead = words[at + lag : at + lag + size]
        differ = np.flatnonzero(words[at : at + len(ahead)] != ahead)
        if len(differ):
            return at + int(differ[0])
        at += len(ahead)
        if len(ahead) < size:
            return at
        size *= 2


def find_runs(words: np.ndarray, longest: int, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in `words` (numbers), with `repeats` periods and `shortest` words at least.

    `longest` bounds the length of a run.  `repeats` is 3 or more.
    """
    n = len(words)
    sums = np.r_[U64(0), np.cumsum(mix(words.astype(U64) + U64(1)) * _powers(_BASE, n)[:n], dtype=U64)]
    back = _powers(pow(_BASE, -1, 1 << 64), n)
    # Only places whose k-gram occurs again can start a longer one that does.
    places, found, low = np.arange(n), [], 1
    while low * repeats <= longest and len(places):
        k = min(max(shortest, repeats * q) - q for q in range(low, min(2 * low, max(low, shortest) + 1)))
        places = places[places + k <= n]
        grams = (sums[places + k] - sums[places]) * back[places]
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order][1:] == grams[order][:-1])
        here, there = places[order[again]], places[order[again + 1]]
        repeated = np.zeros(len(places), bool)
        repeated[order[again]] = repeated[order[again + 1]] = True
        places = places[repeated]
        seeds = np.flatnonzero((there - here >= low) & (there - here < 2 * low))
        seeds = seeds[np.argsort(here[seeds])]
        reached: dict[int, int] = {}
        for at, lag in zip(here[seeds].tolist(), (there - here)[seeds].tolist(), strict=True):
            if at < reached.get(lag, 0):
                continue
            reached[lag] = end = _matching(words, at, lag)
            while at and words[at - 1] == words[at - 1 + lag]:
                at -= 1
            if end + lag - at >= max(shortest, repeats * lag):
                found.append((at, end + lag - at, lag))
        low *= 2
    return sorted(found)


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of `docs` (doc_id, text).

    Words are split at ASCII white space and compared exactly.  A run is as long
    as it can be, has at least `shortest` words, and holds its smallest period
    at least `repeats` times (3 or more).  ``runs`` gives start, length and
    period in words, sorted by start and period.  ``collapsed`` is the text with
    one blank between words and without any word that lies beyond the first
    period of a run.  NULL, empty and blank texts have no words.  Every row has
    its own result, whatever its doc_id.  Other columns are ignored.
    """
    if repeats < 3:
        raise ValueError("a run needs three periods or more")

    def collapse(texts: list[bytes]) -> dict[str, object]:
        split = [text.split() for text in texts]
        numbers: dict[bytes, int] = {}
        # Every text ends with a number of its own, so that no run goes beyond it.
        flat = np.array([x for i, words in enumerate(split) for x in (*(numbers.setdefault(w, len(numbers)) for w in words), -1 - i)], np.int64)
        counts = np.array([len(words) for words in split])
        first = np.r_[0, np.cumsum(counts + 1)]
        runs = find_runs(flat, int(counts.max()), repeats, shortest)
        start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
        text = np.searchsorted(first, start, side="right") - 1
        cover = np.zeros(len(flat) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        kept = np.cumsum(cover) == 0
        collapsed = [b" ".join(words) for words in split]
        for i in set(text.tolist()):
            collapsed[i] = b" ".join([w for w, k in zip(split[i], kept[first[i] :].tolist(), strict=False) if k])
        found = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[text], length, period)], ["start", "length", "period"])
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return {"n_words": counts, "runs": pa.ListArray.from_arrays(pa.array(ends), found), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return map_texts(docs, collapse, f"n_words bigint, runs array<{run}>, collapsed string")

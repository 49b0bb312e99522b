"""Secret scans: patterns for known kinds, and a small network that judges everything else that looks random.

Candidates are the findings of the patterns and every other long run of key
characters, or long part of one.  A convolutional network over the characters of a candidate and its
surroundings is trained on labelled findings.  It reads long candidates in
overlapping windows, of which the best one counts.  Its scores are calibrated on
findings it has not seen, and the threshold is the highest that still finds a
required share of the secrets among them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.stored import map_texts
from starmart.llm.tokens import Words

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEYWORDS = (b"passw", b"secret", b"token", b"api")
KINDS = ("assign", "access", "hex", "model")
SHORTEST = 16
_KEY_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_KEYS = frozenset(_KEY_CHARACTERS.decode())
_BETWEEN = ~np.isin(np.arange(256), np.frombuffer(_KEY_CHARACTERS, np.uint8))

BEFORE, INSIDE, AFTER = 16, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
STRIDE = INSIDE // 2
ROWS_AT_ONCE = 1000
EXAMPLES = 4000
PRACTICE = 600
RECALL = 0.98


@dataclass(frozen=True)
class Finding:
    """A span of a text in code points, end exclusive."""

    kind: str
    start: int
    end: int


def _runs(texts: list[bytes]) -> Iterator[list[tuple[int, int]]]:
    """For each text, its runs of `SHORTEST` or more key characters, in code points."""
    words = Words(texts, _BETWEEN)
    long = words.end - words.start >= SHORTEST
    start, end, text = words.start[long], words.end[long], words.text[long]
    first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    # Continuation bytes don't count as characters.
    extra = np.concatenate(([0], np.cumsum((words.bytes & 0xC0) == 0x80)))
    begin = start - first[text] - (extra[start] - extra[first[text]])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        yield list(zip(begin[lo:hi].tolist(), (begin[lo:hi] + end[lo:hi] - start[lo:hi]).tolist(), strict=True))


def _outside(start: int, end: int, known: list[Finding]) -> Iterator[Finding]:
    """The parts of a run that no finding in `known`, sorted by start, covers, if long enough."""
    for k in known:
        if k.start < end and start < k.end:
            if k.start - start >= SHORTEST:
                yield Finding("model", start, k.start)
            start = k.end
    if end - start >= SHORTEST:
        yield Finding("model", start, end)


def candidates(texts: list[bytes]) -> Iterator[tuple[str, list[Finding], list[Finding]]]:
    """Each text with what the patterns find and the remaining long runs and parts of runs."""
    for raw, runs in zip(texts, _runs(texts), strict=True):
        text = raw.decode()
        known = []
        lowered = raw.lower()
        if any(k in lowered for k in KEYWORDS):
            known += [Finding("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        for start, end in runs:
            run = text[start:end]
            known += [Finding("access", start + m.start(), start + m.end()) for m in ACCESS.finditer(run) if len(m[0]) >= 16]
            known += [Finding("hex", start + m.start(), start + m.end()) for m in HEX.finditer(run) if len(m[0]) >= 32]
        ordered = sorted(known, key=lambda k: k.start)
        rest = [part for s, e in runs for part in _outside(s, e, ordered)]
        yield text, known, rest


def _windows(span: Finding) -> list[Finding]:
    """`span` in overlapping windows that the network can read, the last one up to its end."""
    last = max(span.start, span.end - INSIDE)
    return [Finding(span.kind, s, min(span.end, s + INSIDE)) for s in [*range(span.start, last, STRIDE), last]]


def _codes(text: str, spans: list[Finding]) -> np.ndarray:
    """Character codes of each span between its surroundings; anything beyond ASCII is one code, padding is 0.

    The rest of the run that a window was cut from says nothing about it and is left out.
    """
    out = np.zeros((len(spans), LENGTH), np.uint8)
    for row, s in zip(out, spans, strict=True):
        parts = ((text[max(0, s.start - BEFORE) : s.start].rjust(BEFORE, "\0"), 0), (text[s.start : min(s.end, s.start + INSIDE)], BEFORE), (text[s.end : s.end + AFTER], BEFORE + INSIDE))
        for part, at in parts:
            row[at : at + len(part)] = [min(ord(c), 127) for c in part]
        if s.kind == "model":
            if s.start and text[s.start - 1] in _KEYS:
                row[:BEFORE] = 0
            if text[s.end : s.end + 1] in _KEYS:
                row[BEFORE + INSIDE :] = 0
    return out


class Network:
    """Embedding, one convolution, maximum and mean over its places, and a logistic output."""

    WIDTH, DEPTH, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.parts = [
            rng.normal(0, 0.5, (128, self.DEPTH)), rng.normal(0, 0.2, (self.WIDTH * self.DEPTH, self.FILTERS)),
            np.zeros(self.FILTERS), rng.normal(0, 0.2, 2 * self.FILTERS), np.zeros(1),
        ]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5
        # On the findings held out from training, at the threshold.
        self.recall = self.precision = float("nan")

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        embed, filters, bias, out, offset = self.parts
        places = LENGTH - self.WIDTH + 1
        letters = embed[codes]
        window = np.concatenate([letters[:, k : k + places] for k in range(self.WIDTH)], axis=2)
        active = np.maximum(window @ filters + bias, 0)
        top = active.argmax(axis=1)
        pooled = np.concatenate([np.take_along_axis(active, top[:, None], 1)[:, 0], active.mean(axis=1)], axis=1)
        return pooled @ out + offset[0], pooled, active, top, window

    def _slopes(self, codes: np.ndarray, secret: np.ndarray) -> list[np.ndarray]:
        embed, filters, _, out, _ = self.parts
        z, pooled, active, top, window = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - secret) / len(codes)
        back = np.repeat(error[:, None, None] * out[self.FILTERS :] / active.shape[1], active.shape[1], axis=1)
        np.put_along_axis(back, top[:, None], np.take_along_axis(back, top[:, None], 1) + (error[:, None] * out[: self.FILTERS])[:, None], 1)
        back *= active > 0
        letters = (back @ filters.T).reshape(*back.shape[:2], self.WIDTH, self.DEPTH)
        slope = np.zeros_like(embed)
        for k in range(self.WIDTH):
            np.add.at(slope, codes[:, k : k + back.shape[1]], letters[:, :, k])
        return [slope, np.tensordot(window, back, ([0, 1], [0, 1])), back.sum(axis=(0, 1)), error @ pooled, error.sum(keepdims=True)]

    def train(self, codes: np.ndarray, secret: np.ndarray, epochs: int = 12, recall: float = RECALL) -> Network:
        """Fits four fifths of the findings; the rest calibrates the scores and sets the threshold."""
        rng = np.random.default_rng(2)
        order = rng.permutation(len(codes))
        held, used = order[::5], np.setdiff1d(order, order[::5])
        first, second, step = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts], 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
                step += 1
                for k, slope in enumerate(self._slopes(codes[batch], secret[batch])):
                    first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope**2
                    self.parts[k] = self.parts[k] - 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        z, y = self._forward(codes[held])[0], secret[held]
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30))) - y
            self.scale = max(0.05, self.scale - 0.05 * float(np.mean(error * z)))
            self.shift -= 0.05 * float(error.mean())
        secrets = np.sort(self.score(codes[held])[y == 1])
        if len(secrets):
            self.threshold = float(secrets[int((1 - recall) * len(secrets))])
            found = self.score(codes[held]) >= self.threshold
            self.recall, self.precision = float(found[y == 1].mean()), float(y[found].mean())
        return self

    def judge(self, text: str, spans: list[Finding]) -> np.ndarray:
        """The best score of each span's windows."""
        windows = [_windows(s) for s in spans]
        flat = [w for ws in windows for w in ws]
        scores = [self.score(_codes(text, flat[k : k + ROWS_AT_ONCE])) for k in range(0, len(flat), ROWS_AT_ONCE)]
        first = np.cumsum([0, *map(len, windows)])[:-1]
        return np.maximum.reduceat(np.concatenate(scores), first) if spans else np.zeros(0)

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The calibrated chance that each finding is a secret."""
        if not len(codes):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.scale * self._forward(codes)[0] + self.shift, -30, 30)))


_LOWER, _DIGITS, _HEX = string.ascii_lowercase, string.digits, "0123456789abcdef"
_MIXED = string.ascii_letters + _DIGITS
# What random keys are made of, and words for what only looks like one.
ALPHABETS = (_MIXED, _MIXED + "+/", _MIXED + "-_", string.ascii_uppercase + _DIGITS, _LOWER + _DIGITS)
WORDS = "access app backup blog build cache client config data docs file final home image index item log main news order page part photo project public release report server static test update user version video".split()
HARMLESS = ("uuid", "date", "path", "card", "name")


def random_key(pick: random.Random, alphabet: str) -> str:
    """A made-up key of 20 to 64 characters."""
    return "".join(pick.choices(alphabet, k=pick.choice((20, 24, 32, 40, 48, 64))))


def harmless_run(pick: random.Random, kind: str) -> str:
    """A made-up run of key characters with digits that is no secret: an identifier, date, path, card number or file name."""
    digits = lambda n: "".join(pick.choices(_DIGITS, k=n))
    words = lambda low, high, by: by.join(pick.choices(WORDS, k=pick.randint(low, high)))
    date = f"{pick.randint(1970, 2039)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"
    if kind == "uuid":
        return "-".join("".join(pick.choices(_HEX, k=n)) for n in (8, 4, 4, 4, 12))
    if kind == "date":
        return pick.choice((f"{date}-{words(1, 3, '-')}-{digits(2)}", f"{date}/{date}", f"{date}T{digits(6)}.{digits(6)}"))
    if kind == "path":
        return f"{words(2, 4, '/')}/{date.replace('-', pick.choice('-/'))}/{words(1, 2, '_')}{digits(pick.randint(1, 4))}.{pick.choice(('html', 'log', 'png', 'txt'))}"
    if kind == "card":
        return pick.choice(("", "-")).join(digits(4) for _ in range(pick.choice((4, 4, 5))))
    version = pick.choice(("", ".", f"-{digits(1)}.{digits(pick.randint(1, 2))}.{digits(pick.randint(1, 4))}"))
    return pick.choice((str, str.upper, str.title))(words(4, 6, pick.choice(("", "-", "_", "."))) + version)


def practice_findings(each: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels of `each` made-up keys of every alphabet and `each` harmless runs of every kind, in plain sentences.

    Patterns find few kinds of secret, and the long runs beside them seldom hold
    digits, so findings alone would not tell a random key from a long number.
    """
    pick = random.Random(seed)
    codes, secret = [], []
    for label, kinds, make in ((1.0, ALPHABETS, random_key), (0.0, HARMLESS, harmless_run)):
        for kind in kinds:
            for _ in range(each):
                written = pick.choice((str, str, str.upper))
                run, before = make(pick, kind), written(" ".join(pick.choices(WORDS, k=4))) + pick.choice((" ", ": ", " (", "\n", '"', "!! "))
                windows = _windows(Finding("model", len(before), len(before) + len(run)))
                codes.append(_codes(before + run + pick.choice((" ", ", ", ") ", '" ', "!! ")) + written(pick.choice(WORDS)), [pick.choice(windows)])[0])
                secret.append(label)
    return np.stack(codes), np.array(secret)


def labelled_findings(docs: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """(codes, secret): at most `most` findings of the patterns and as many other long runs without a digit, drawn by hash.

    Each is given with its surroundings and without, so that the network also
    learns what secrets look like where no word announces them.
    """

    def find(texts: list[bytes]) -> dict[str, object]:
        out = []
        for text, known, rest in candidates(texts):
            plain = [w for s in rest if not re.search(r"[0-9]", text[s.start : s.end]) for w in _windows(s)]
            values = [Finding(s.kind, *ASSIGN.match(text, s.start).span(2)) if s.kind == "assign" else s for s in known]
            codes = _codes(text, values + plain)
            bare = codes.copy()
            bare[:, :BEFORE] = bare[:, BEFORE + INSIDE :] = 0
            out.append([{"codes": c.tobytes(), "secret": k < len(known)} for both in (codes, bare) for k, c in enumerate(both)])
        return {"found": pa.array(out, pa.list_(pa.struct([("codes", pa.binary()), ("secret", pa.bool_())])))}

    found = map_texts(docs, find, "found array<struct<codes: binary, secret: boolean>>", ()).select(F.inline("found")).distinct()
    drawn = [found.where(F.col("secret") == s).orderBy(F.xxhash64("codes"), "codes").limit(most) for s in (True, False)]
    return drawn[0].unionByName(drawn[1])


def learn_secrets(findings: DataFrame) -> Network | None:
    """A network trained on `findings` and on made-up keys and harmless runs, or None when the findings aren't of both kinds."""
    rows = findings.orderBy("codes", "secret").toPandas()
    secret = rows["secret"].to_numpy(float)
    if len(set(secret)) < 2:
        return None
    codes, labels = practice_findings(PRACTICE)
    return Network().train(np.concatenate([np.stack([np.frombuffer(c, np.uint8) for c in rows["codes"]]), codes]), np.concatenate([secret, labels]))


def find_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, findings) for every row of `docs` (doc_id, text): kind, start, end and score, by start and kind.

    Kinds are assign, access and hex for the patterns, and model for other runs
    of key characters that the network takes for secrets.  Positions are code
    points, ends exclusive.  NULL text is empty.  Without a network only the
    patterns find anything, with score 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def find(texts: list[bytes]) -> dict[str, object]:
        out = []
        for text, known, rest in candidates(texts):
            spans = known + (rest if shared.value else [])
            scores = shared.value.judge(text, spans) if shared.value else np.ones(len(spans))
            kept = [(s, p) for s, p in zip(spans, scores.tolist(), strict=True) if s.kind != "model" or p >= shared.value.threshold]
            kept.sort(key=lambda x: (x[0].start, KINDS.index(x[0].kind)))
            out.append([{"kind": s.kind, "start": s.start, "end": s.end, "score": p} for s, p in kept])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        return {"findings": pa.array(out, pa.list_(kind))}

    return map_texts(docs, find, "findings array<struct<kind: string, start: bigint, end: bigint, score: double>>")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs, learn_secrets(labelled_findings(docs)))
    base = F.filter("findings", lambda f: f["kind"] != "model")
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))

"""Byte-pair encoding as a stream: token ids while a text is read, and text while ids are read.

Merging pairs of symbols looks like work on a whole piece of text, since an
early merge at its end can change what is merged further left.  But each link
of such a chain is a later merge, and the list of merges is finite.  `lookahead`
computes from the list how many symbols can matter at most.  A token is final
once so many symbols follow it, so a piece of any length needs little memory.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.stored import map_texts

WINDOW = 1 << 18
CACHED = 1 << 18
SHORT = 64


def lookahead(merges: list[tuple[str, str]], length=len) -> int:
    """How many symbols after the end of a token can decide whether it stands; `length` counts those of a token.

    A merge depends on how its two parts came about, and on earlier merges that
    could have taken one of them.  Going through the list in order, `after`
    keeps how far beyond its own end each result depends on the text.
    """
    after: dict[str, int] = {}
    as_left: dict[str, int] = defaultdict(int)
    as_right: dict[str, int] = defaultdict(int)
    most = 0
    for left, right in merges:
        size = length(right)
        beyond = max(
            after.get(right, 0), as_left[right], as_right[right], *(x - size for x in (after.get(left, 0), as_left[left], as_right[left]))
        )
        after[left + right] = max(after.get(left + right, 0), beyond)
        as_left[left] = max(as_left[left], size + beyond)
        as_right[right] = max(as_right[right], beyond)
        most = max(most, size + beyond)
    return most


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class Encoder:
    """Token ids of texts, by a tokenizer file with byte-level merges, word ends and lower-cased text."""

    def __init__(self, file: str):
        import regex

        data = json.loads(file)
        model = data["model"]
        end = model["end_of_word_suffix"] or ""
        ids = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        symbols = lambda token: len(token.removesuffix(end)) if end else len(token)
        self.lookahead = lookahead(merges, symbols)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.marked = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inner, self.last = (np.array([ids.get(letter + e, -1) for letter in byte_letters()]) for e in ("", end))
        self.size = max(ids.values()) + 1
        self.symbols = np.zeros(self.size, np.int64)
        self.symbols[list(ids.values())] = [symbols(token) for token in ids]
        pairs = np.array([ids[left] * self.size + ids[right] for left, right in merges] + [self.size**2])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.whole = np.array([ids[left + right] for left, right in merges] + [0])[self.rank]
        self.known: dict[bytes, bytes] = {}

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of many pieces laid end to end; `piece` says which piece each one belongs to.

        In every step each piece merges the pair that stands earliest in the
        list, the leftmost of equal ones.  A piece without a listed pair is done.
        """
        done = []
        while len(symbols):
            n, never = len(symbols), len(self.pairs)
            pair = np.r_[symbols[:-1] * self.size + symbols[1:], -1]
            entry = np.searchsorted(self.pairs, pair)
            listed = (self.pairs[entry] == pair) & (piece == np.r_[piece[1:], -1])
            starts = np.flatnonzero(piece != np.r_[-1, piece[:-1]])
            best = np.minimum.reduceat(np.where(listed, self.rank[entry], never) * n + np.arange(n), starts)
            going = best < never * n
            stays = np.repeat(going, np.diff(np.r_[starts, n]))
            done.append((symbols[~stays], piece[~stays]))
            at = best[going] % n
            symbols[at] = self.whole[entry[at]]
            stays[at + 1] = False
            symbols, piece = symbols[stays], piece[stays]
        symbols, piece = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, piece)
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]

    def tokens(self, piece: str) -> Iterator[np.ndarray]:
        """The ids of one piece of any length; those that later symbols can't change any more are given out on the way."""
        held = np.zeros(0, np.int64)
        step = 2 * self.lookahead
        for at in range(0, len(piece), step):
            more = np.frombuffer(piece[at : at + step].encode(), np.uint8)
            held = np.r_[held, self.inner[more]]
            ends = at + step >= len(piece)
            if ends:
                held[-1] = self.last[more[-1]]
            ids, _ = self.merge(held.copy(), np.zeros(len(held), np.int64))
            reach = np.cumsum(self.symbols[ids])
            final = len(ids) if ends else int(np.searchsorted(reach, len(held) - self.lookahead, side="right"))
            yield ids[:final]
            held = held[reach[final - 1] if final else 0 :]

    def _pieces(self, word: bytes) -> list[str | int]:
        """The pieces of one word to merge, and the ids of special tokens written in it."""
        parts: list[str | int] = []
        for k, part in enumerate(self.marked.split(word.decode())):
            # Parts at odd places are special tokens.  Others are lower-cased one character at a time, without the final form of sigma.
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            parts += [self.special[part]] if k % 2 else self.pattern.findall(lower)
        return parts

    def _learn(self, words: list[bytes]) -> None:
        """Adds the ids of `words` to those known."""
        split = [self._pieces(word) for word in words]
        pieces = {p for parts in split for p in parts if isinstance(p, str)}
        short = [p for p in pieces if len(p) <= SHORT]
        text = [p.encode() for p in short]
        sizes = np.array([len(p) for p in text], np.int64)
        letters = np.frombuffer(b"".join(text), np.uint8)
        symbols, ends = self.inner[letters], np.cumsum(sizes) - 1
        symbols[ends] = self.last[letters[ends]]
        ids, piece = self.merge(symbols, np.repeat(np.arange(len(short)), sizes))
        packed = ids.astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(piece, np.arange(len(short) + 1))).tolist()
        of: dict[str | int, bytes] = {p: packed[a:b] for p, a, b in zip(short, bounds, bounds[1:], strict=False)}
        of |= {p: b"".join(ids.astype("<u4").tobytes() for ids in self.tokens(p)) for p in pieces if len(p) > SHORT}
        of |= {i: i.to_bytes(4, "little") for i in self.special.values()}
        self.known |= {word: b"".join(map(of.__getitem__, parts)) for word, parts in zip(words, split, strict=True)}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text (UTF-8) as little-endian 32-bit numbers.

        No piece goes beyond a white space, so words are looked up whole and only
        new ones are taken apart.  A text may also be given in parts that end
        before a white space; their ids, one after the other, are those of the text.
        """
        split = [text.split() for text in texts]
        words = set().union(*split)
        if len(self.known) > CACHED:
            self.known.clear()
        self._learn(list(words - self.known.keys()))
        ids = [b"".join(map(self.known.__getitem__, parts)) for parts in split]
        for word in [w for w in words if len(w) > SHORT]:
            del self.known[word]
        return ids


def windows(text: bytes, size: int = WINDOW) -> Iterator[bytes]:
    """`text` in parts of about `size` bytes, each cut before a white space."""
    space, at = re.compile(rb"[ \t\n\r]"), 0
    while at < len(text):
        cut = space.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class Decoder:
    """Text from token ids as they come; a character whose bytes are not complete waits for the next ids.

    Without `readable`, tokens keep the written form they have in the tokenizer
    file, with a blank between any two.  With it, their bytes are put together
    again, and the end of a word becomes a blank.
    """

    def __init__(self, file: str, readable: bool = False):
        data = json.loads(file)
        end = data["model"]["end_of_word_suffix"] or ""
        names = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
        byte = {letter: b for b, letter in enumerate(byte_letters())}

        def written(name: str) -> bytes:
            if not readable or set(name) - set(byte):
                return name.encode()
            word_ends = bool(end) and name.endswith(end)
            return bytes(byte[c] for c in (name.removesuffix(end) if word_ends else name)) + b" " * word_ends

        self.written = {i: written(name) for name, i in names.items()}
        self.between = b"" if readable else b" "

    def decode(self, parts: Iterable[bytes]) -> Iterator[str]:
        """The text of ids given as little-endian 32-bit numbers, part by part; broken characters are replaced."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        before = b""
        for ids in parts:
            if ids:
                yield state.decode(before + self.between.join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist())))
                before = self.between
        yield state.decode(b"", final=True)


def _shared_file(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) for every row of `docs` (doc_id, text): its token ids as little-endian 32-bit numbers.

    NULL and empty texts have no ids.  Special tokens written in a text count as
    such.  Rows that repeat a doc_id each have their result, and other columns
    are ignored.  The file is read where this function is called.
    """
    file, made = _shared_file(docs, tokenizer_file), []

    def encode(texts: list[bytes]) -> dict[str, object]:
        if not made:
            made.append(Encoder(file.value))
        # Only a text that is alone in its block can be a long one.
        ids = made[0].encode(texts) if len(texts) > 1 else [b"".join(made[0].encode([part])[0] for part in windows(texts[0]))]
        return {"ids": pa.array(ids, pa.binary())}

    return map_texts(docs, encode, "ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str, readable: bool = False) -> DataFrame:
    """`encoded` with column ``text`` in place of ``ids``; see `Decoder`.  NULL gives the empty text."""
    file, made = _shared_file(encoded, tokenizer_file), []

    def decode(rows: list[bytes]) -> dict[str, object]:
        if not made:
            made.append(Decoder(file.value, readable))
        parts = ([row[at : at + WINDOW] for at in range(0, len(row), WINDOW)] for row in rows)
        return {"decoded": pa.array(["".join(made[0].decode(p)) for p in parts], pa.string())}

    # The helper passes on whatever bytes a column named text holds.
    kept = [c for c in encoded.columns if c not in ("ids", "text")]
    named = encoded.select(*kept, F.col("ids").alias("text"))
    return map_texts(named, decode, "decoded string", tuple(kept)).withColumnRenamed("decoded", "text")


def word_vocabulary() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its token ids and of the text decoded from them."""
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_vocabulary())
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(counted, word_vocabulary()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))

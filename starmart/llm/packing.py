"""Token ids packed into rows of fixed length for training.

Texts are tokenised and packed where they are read, so no token is shuffled.
Each task gathers some millions of tokens, splits documents longer than a row,
and places the pieces, longest first, into the row with the least space that
still takes them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.stored import ROWS_PER_BATCH
from starmart.llm.tokens import in_blocks
from starmart.session import configure

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_LENGTH = 2048
TOKENS_AT_ONCE = 4_000_000
SCHEMA = (
    "row_id bigint, doc_ids array<bigint>, offsets array<bigint>, lengths array<int>, ids binary, positions binary"
)


class Encoder:
    """Byte-level token ids from a list of tokens and ranks; special tokens in a text are ordinary text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        if self.end > np.iinfo(np.uint16).max:
            raise ValueError(f"{self.end} tokens and an end of document don't fit into ids of 16 bits")

    def encode(self, text: str) -> np.ndarray:
        """The ids of `text` and the end-of-document id."""
        return np.append(self.encoding.encode_to_numpy(text, disallowed_special=()), self.end).astype(np.uint16)


class Space:
    """Rows by remaining space, in a segment tree that finds the fullest row with enough space."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def _add(self, space: int, n: int) -> None:
        node = space + self.size
        while node:
            self.count[node] += n
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Removes and returns (space, row) with the least space of at least `needed`."""
        node = needed + self.size
        if not self.count[node]:
            # Up to the first parent with something to the right, then down along its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.size
        self._add(space, -1)
        return space, self.rows[space].pop()


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Rows of pieces (document, offset, size), every row `length` tokens at most and every token in one row."""
    pieces = [(min(length, n - at), doc, at) for doc, n in enumerate(sizes) for at in range(0, n, length)]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    rows: list[list[tuple[int, int, int]]] = []
    space = Space(length)
    for size, doc, at in pieces:
        found = space.take(size)
        if found is None:
            found = length, len(rows)
            rows.append([])
        left, row = found
        rows[row].append((doc, at, size))
        space.put(left - size, row)
    return rows


def pack_documents(docs: DataFrame, ranks_file: str, length: int = ROW_LENGTH) -> DataFrame:
    """Packs `docs` (doc_id, text) into rows of `length` token ids.

    Each result row has a row_id, the doc_ids and offsets (in tokens of the
    document) of its pieces, `lengths`, their cumulative lengths from 0, and as
    little-endian 16-bit numbers `ids` and `positions`; positions restart at 0
    with every piece.  The end-of-document id ends each document and fills the
    rest of a row.  NULL and empty texts are that one id.  Joining a document's
    pieces by offset gives its ids back.  Repeated rows are packed as often as
    they occur.  `length` is below 65,536.  `ranks_file` lists tokens and ranks.
    """
    spark = configure(docs.sparkSession)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def emit(ids: list[np.ndarray], doc_ids: list[int | None], first: int) -> pa.RecordBatch:
        rows = pack([len(x) for x in ids], length)
        matrix = np.full((len(rows), length), end, dtype="<u2")
        positions = np.zeros((len(rows), length), dtype="<u2")
        lengths = []
        for r, pieces in enumerate(rows):
            ends = np.cumsum([0, *[size for _, _, size in pieces]])
            lengths.append(ends.tolist())
            for (doc, at, size), start in zip(pieces, ends.tolist(), strict=False):
                matrix[r, start : start + size] = ids[doc][at : at + size]
                positions[r, start : start + size] = counted[:size]
        return pa.RecordBatch.from_pydict({
            "row_id": pa.array(range(first, first + len(rows)), pa.int64()),
            "doc_ids": pa.array([[doc_ids[d] for d, _, _ in p] for p in rows], pa.list_(pa.int64())),
            "offsets": pa.array([[at for _, at, _ in p] for p in rows], pa.list_(pa.int64())),
            "lengths": pa.array(lengths, pa.list_(pa.int32())),
            "ids": pa.array([x.tobytes() for x in matrix], pa.binary()),
            "positions": pa.array([x.tobytes() for x in positions], pa.binary()),
        })

    counted = np.arange(length, dtype="<u2")
    end = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal end
        encoder = Encoder(ranks.value)
        end = encoder.end
        row_id = TaskContext.get().partitionId() << 40
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        for batch in batches:
            ids_of = batch.column(0).to_pylist()
            for rows, texts in in_blocks(batch):
                ids += [encoder.encode(t.decode()) for t in texts]
                doc_ids += ids_of[rows]
                held = sum(map(len, ids))
                if held >= TOKENS_AT_ONCE:
                    out = emit(ids, doc_ids, row_id)
                    yield out
                    row_id, ids, doc_ids = row_id + len(out), [], []
        if ids:
            yield emit(ids, doc_ids, row_id)

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(run, SCHEMA)


def default_ranks() -> str:
    """The English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_ranks())

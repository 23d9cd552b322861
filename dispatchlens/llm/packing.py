"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths).  Pieces are placed longest first, each into
the open sequence that has room for it in every capacity and whose weighted
residual vector is smallest after the placement.  Tokenising happens where
the text is read; only the pieces' lengths are shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence; ``weights`` scale the residual shares of tokens, documents and attention."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


@lru_cache(maxsize=2)
def byte_tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids under ``byte_bpe_50k.json`` of ``folder``.

    The rank file of the same vocabulary gives the same ids several times
    faster; a text that spells out one of the special tokens goes to the
    JSON tokenizer, which knows them.
    """
    import tiktoken
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special):
            return np.array(full.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(fast.encode_ordinary(text), dtype="<u4")

    return encode


def cut_into_pieces(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and ids of each piece; all but the first have exactly ``size`` ids."""
    first = len(ids) % size or size
    for start in [0, *range(first, len(ids), size)]:
        yield start, ids[start:first if start == 0 else start + size]


def tokenize_pieces(docs: DataFrame, tokenizer_dir: str, end_id: int, size: int) -> DataFrame:
    """One row per piece of every document (``doc_id``, ``text``): place, length and checksum of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.array([end_id], dtype="<u4"))
                rows += [
                    (doc_id, k, start, len(piece), zlib.crc32(piece.tobytes()))
                    for k, (start, piece) in enumerate(cut_into_pieces(ids, size))
                ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class BestFit:
    """Open sequences, grouped by equal residual vectors so that a choice looks at each vector once."""

    def __init__(self, capacity: Capacity) -> None:
        self.capacity = capacity
        self.open: dict[tuple[int, int, int], list[int]] = {}
        self.by_tokens: list[set[tuple[int, int, int]]] = [set() for _ in range(capacity.tokens + 1)]
        self.sequences = 0

    def cost(self, residual: tuple[int, int, int]) -> float:
        limits = (self.capacity.tokens, self.capacity.documents, self.capacity.attention)
        return sum(w * (r / limit) ** 2 for w, r, limit in zip(self.capacity.weights, residual, limits, strict=True))

    def after(self, residual: tuple[int, int, int], length: int) -> tuple[int, int, int]:
        return residual[0] - length, residual[1] - 1, residual[2] - length * length

    def choose(self, length: int) -> tuple[int, int, int] | None:
        """The fitting residual vector with the smallest weighted norm after taking ``length`` tokens."""
        best, lowest = None, float("inf")
        for tokens in range(length, self.capacity.tokens + 1):
            if self.capacity.weights[0] * ((tokens - length) / self.capacity.tokens) ** 2 >= lowest:
                break
            for residual in self.by_tokens[tokens]:
                left = self.after(residual, length)
                if min(left) >= 0 and (cost := self.cost(left)) < lowest:
                    best, lowest = residual, cost
        return best

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of a piece; opens a sequence when none has room."""
        c = self.capacity
        residual = self.choose(length)
        if residual is None:
            residual, sequence = (c.tokens, c.documents, c.attention), self.sequences
            self.sequences += 1
        else:
            sequence = heapq.heappop(self.open[residual])
            if not self.open[residual]:
                del self.open[residual]
                self.by_tokens[residual[0]].discard(residual)
        left = self.after(residual, length)
        if min(left) > 0:
            heapq.heappush(self.open.setdefault(left, []), sequence)
            self.by_tokens[left[0]].add(left)
        return sequence, c.tokens - residual[0]


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, end_id: int = 2, capacity: Capacity = Capacity(), batch: int = 50_000
) -> DataFrame:
    """Pack every document's tokens into sequences; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is its token ids and ``end_id`` (a null or empty text is that id
    alone), cut into pieces of ``capacity.tokens`` where it is longer.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Each task packs its own share of the
    pieces, ``batch`` at a time with the sequences left open carried on, so
    at most one batch is in memory.  Repeated rows are packed like any other.
    """
    if capacity.tokens ** 2 > capacity.attention:
        raise ValueError("a full piece must fit the attention capacity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        fit = BestFit(capacity)

        def pack(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            lengths = rows.column("length").to_numpy()
            places = np.empty((len(lengths), 2), dtype=np.int64)
            for k in np.argsort(-lengths, kind="stable"):
                places[k] = fit.place(int(lengths[k]))
            packed = rows.append_column("sequence_id", pa.array(places[:, 0] + first))
            return packed.append_column("offset", pa.array(places[:, 1])).to_batches()

        waiting, n = [], 0
        for b in batches:
            waiting.append(b)
            n += b.num_rows
            if n >= batch:
                yield from pack(pa.Table.from_batches(waiting))
                waiting, n = [], 0
        if n:
            yield from pack(pa.Table.from_batches(waiting))

    pieces = tokenize_pieces(docs, tokenizer_dir, end_id, capacity.tokens)
    return pieces.repartition(F.xxhash64("doc_id", "piece")).mapInArrow(
        run,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )

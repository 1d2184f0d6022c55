"""Exact top-k inner products on a bit-sliced index.

Vectors are quantised to small integers.  A block of rows stores, for every
dimension and every binary digit, one bitmap over its rows (a slice).  The
score of all rows for one query is the sum of the slices weighted by the
query's components, which carry-save adders compute with bitmap AND, OR and
XOR only.  The best rows are then read off the sum's slices from the most
significant one downward; rows that still tie at the boundary are taken in
id order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.session import ship_package

# Rows per index block (a bitmap of 8 KB) and queries per block; both bound what one task holds.
BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 256


def quantise(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v``: each component x as floor(scale * x).

    Vectors that are null, empty or hold a null or non-finite component are
    left out, as are those without an id, which no result could name.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    v = F.col(vector_col).cast("array<double>")
    return (vectors.where(F.coalesce(F.forall(v, finite), F.lit(False)) & (F.size(v) > 0) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(v, lambda x: F.floor(x * scale)).alias("v")))


def _matrix(vectors: Iterable[np.ndarray]) -> bytes:
    """Integer vectors as rows of one matrix in the narrowest type that holds them; its item size comes first."""
    vectors = list(vectors)
    rows = np.zeros((len(vectors), max(map(len, vectors))), dtype=np.int64)
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    size = next(s for s in (1, 2, 4, 8) if s == 8 or np.abs(rows).max() < 1 << 8 * s - 1)
    return bytes([size]) + rows.astype(f"i{size}").tobytes()


def _rows(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"i{packed[0]}", offset=1).reshape(n, -1).astype(np.int64)


class SlicedBlock:
    """Bit slices of one block of integer vectors, rows in id order."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.low = self.values.min(axis=0)
        n, shifted = len(ids), self.values - self.low
        self.words = -(-n // 64)
        self.every = self._pack(np.ones(n, dtype=bool))
        self.slices = []  # per dimension: slices from the lowest digit up, each with its complement
        for column in shifted.T:
            digits = [self._pack((column >> b & 1).astype(bool)) for b in range(int(column.max()).bit_length())]
            self.slices.append([(s, s ^ self.every) for s in digits])

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        packed = np.zeros(self.words * 8, dtype=np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return packed.view(np.uint64)

    def _first(self, bitmap: np.ndarray, k: int) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))[:k]

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's score, lowest digit first, up to a constant that no order depends on.

        A negative weight adds the complement slices: -u equals ~u but for a constant.
        """
        columns: list[list[np.ndarray]] = [[]]
        for weight, digits in zip(query.tolist(), self.slices):
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for b, pair in enumerate(digits):
                        while len(columns) <= shift + b:
                            columns.append([])
                        columns[shift + b].append(pair[weight < 0])
        total, at = [], 0
        while at < len(columns):
            column, carries = columns[at], []
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                carries.append((a & b) | (half & c))
                column.append(half ^ c)
            if len(column) == 2:
                carries.append(column[0] & column[1])
                column = [column[0] ^ column[1]]
            if carries:
                if at + 1 == len(columns):
                    columns.append([])
                columns[at + 1] += carries
            total.append(column[0] if column else np.zeros(self.words, np.uint64))
            at += 1
        return total

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the k best rows, without the query's own."""
        sure, tied = np.zeros(self.words, np.uint64), self.every.copy()
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        for row in range(own.start, own.stop):
            tied[row // 64] &= ~np.uint64(1 << row % 64)
        n_sure = 0
        for digit in reversed(self.scores(query)):
            higher = tied & digit
            n = n_sure + int(np.bitwise_count(higher).sum())
            if n > k:
                tied = higher
            else:
                sure, n_sure, tied = sure | higher, n, tied & ~digit
                if n == k:
                    break
        rows = self._first(sure, k)
        if n_sure < k:
            rows = np.concatenate([rows, self._first(tied, k - n_sure)])
        width = min(len(query), self.values.shape[1])
        return rows, self.values[rows, :width] @ query[:width]


def _packed(rows: DataFrame, key: str, size: int, n_rows: int) -> DataFrame:
    """Rows as blocks of about ``size``: key, ids and values as packed integers."""
    n = max(1, -(-n_rows // size))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: frame[key].iloc[:1], "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                             "packed": [_matrix(frame["v"])]})

    return (rows.withColumn(key, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
            .groupBy(key).applyInPandas(pack, f"{key} int, ids binary, packed binary"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` candidates of highest inner product.

    Both inputs have ``id`` and integer vectors ``v``.  Returns
    query_id, rank (from 1), id and score; ties go to the smaller id.  Rows
    that carry the query's own id are no candidates; with fewer than ``k``
    others all are returned.  A shorter vector is continued with zeros.  Every block of queries meets every block of
    the index, and only the k best of each meeting travel on.
    """
    ship_package(queries.sparkSession)
    n_rows, n_queries = candidates.count(), queries.count()
    index = _packed(candidates, "block", BLOCK_ROWS, n_rows)
    asked = _packed(queries, "part", BLOCK_QUERIES, n_queries).withColumnsRenamed({"ids": "q_ids", "packed": "q_packed"})
    n_blocks, n_parts = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))
    meetings = (asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
                .join(index, "block").repartition(min(n_blocks * n_parts, 10_000), "block", "part"))

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids, asked_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                block = SlicedBlock(ids, _rows(row.packed, len(ids)))
                wanted = _rows(row.q_packed, len(asked_ids))
                for query_id, query in zip(asked_ids.tolist(), wanted):
                    rows, score = block.top(query_id, query, k)
                    yield pd.DataFrame({"query_id": query_id, "id": block.ids[rows], "score": score})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (meetings.select("ids", "packed", "q_ids", "q_packed")
            .mapInPandas(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))

"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are tokenised, closed with an end token and cut only where they
exceed a whole sequence.  The pieces are dealt into shards of bounded size.
Each shard is solved on several islands at once: a population of packings,
crossed by injecting the other parent's fullest sequences, dropping the
sequences that share a piece with them and placing the displaced pieces by
best fit.  After an epoch the islands' best packings migrate to all islands of
the shard.  An island stops as soon as no packing can use fewer sequences.
What a shard leaves in sparse sequences is packed again with the leftovers of
other shards, so only one sparse sequence is left in the end.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.arrow_text import text_segments
from reelgrid.llm.bpe import MergeTable, PartCache, encode_parts
from reelgrid.session import ship_package, work_path

SHARD_PIECES = 2048
ISLANDS = 3
# Islands that one task solves, one after another: most take a few hundredths of a second.
TASK_ISLANDS = 16
EPOCHS = 2
POPULATION = 6
GENERATIONS = 10
# Sequences emptier than this are packed again together with other shards' leftovers.
SPARSE = 0.98

PIECE_COLUMNS = ("piece", "start", "length", "ids_crc32")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() takes these for white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts as the library does with a vocabulary that drops white space and marks word ends.

    Such a tokenizer never joins what white space separates, so texts are cut
    there.  Words beside a possible special token go to the library itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.table = MergeTable(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._cache = PartCache(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        odd = {i for i, part in enumerate(parts) if "<|" in part or _SEPARATORS.search(part)}
        joined = " ".join("" if i in odd else part for i, part in enumerate(parts))
        # Lower case as the library has it, without a special form of sigma at word ends.
        plain = unicodedata.normalize("NFC", joined).replace("\u03a3", "\u03c3").lower().split(" ")
        ids = encode_parts(self.table, plain, WORDS, number=1) if parts else []
        for i in odd:
            ids[i] = np.array(self._library.encode(parts[i], add_special_tokens=False).ids, np.int32).tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        return self._cache.encode([[t] if _SEPARATORS.search(t) else t.split() for t in texts])


@lru_cache(maxsize=2)
def word_encoder_of(definition: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its cache filled."""
    return WordEncoder(definition)


def token_pieces(documents: DataFrame, definition: str, capacity: int, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, piece, start, length and ids_crc32 of every piece of at most ``capacity`` tokens.

    A null text is empty: one piece with the end token alone.
    """
    ship_package(documents.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder_of(definition)
        for part in text_segments(batches):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append((k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *columns], names=[id_col, *PIECE_COLUMNS])

    source = documents.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int, packing: np.ndarray) -> np.ndarray:
    """Put the pieces of ``order`` (one after another) into the fullest sequence with room, or a new one.

    ``packing`` holds each piece's sequence, -1 where it has none yet.
    """
    placed = packing >= 0
    used = np.bincount(packing[placed], lengths[placed]).astype(np.int64) if placed.any() else np.zeros(0, np.int64)
    next_bin, span = len(used), len(used) + len(order) + 1
    rooms = sorted((capacity - u) * span + b for b, u in enumerate(used.tolist()) if u)
    packing = packing.copy()
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect.bisect_left(rooms, length * span)
        if at == len(rooms):
            room, b, next_bin = capacity, next_bin, next_bin + 1
        else:
            room, b = divmod(rooms.pop(at), span)
        packing[i] = b
        bisect.insort(rooms, (room - length) * span + b)
    return np.unique(packing, return_inverse=True)[1]


def _fitness(lengths: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Fewer sequences first; then fuller ones, which leave the rest easier to merge."""
    used = np.bincount(packing, lengths)
    return len(used), -float((used * used).sum())


def cross(lengths: np.ndarray, capacity: int, a: np.ndarray, b: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A child of ``a`` that takes over some of the fullest sequences of ``b`` whole."""
    used = np.bincount(b, lengths)
    fullest = np.argsort(-used, kind="stable")[:max(1, len(used) // 2)]
    injected = np.isin(b, fullest[rng.random(len(fullest)) < 0.5])
    child = np.where(np.isin(a, a[injected]), -1, a)
    child[injected] = b[injected] + a.max() + 1
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    displaced = np.flatnonzero(~kept)
    return best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], capacity, child)


def evolve(lengths: np.ndarray, capacity: int, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """One epoch of one island, from the elites it was sent; the best packing found."""
    rng, nothing = np.random.default_rng(seed), np.full(len(lengths), -1)
    floor = -(-int(lengths.sum()) // capacity)
    population = list(elites) or [best_fit(lengths, np.argsort(-lengths, kind="stable"), capacity, nothing)]
    best = min(population, key=lambda p: _fitness(lengths, p))
    if best.max() + 1 == floor:
        return best
    while len(population) < POPULATION:
        noisy = lengths * rng.uniform(0.7, 1.3, len(lengths))
        population.append(best_fit(lengths, np.argsort(-noisy, kind="stable"), capacity, nothing))
    for _ in range(GENERATIONS):
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(cross(lengths, capacity, population[a], population[b], rng))
        population.sort(key=lambda p: _fitness(lengths, p))
        population.pop()
        if population[0].max() + 1 == floor:
            break
    return population[0]


def _solve(pieces: DataFrame, capacity: int, first_sequence: int) -> DataFrame:
    """Pack ``pieces`` (column ``item`` with a length) shard by shard; adds sequence_id, offset and fill."""
    n = max(1, -(-pieces.count() // SHARD_PIECES))
    items = F.array_sort(F.collect_list("item"))  # one order, also when a lost task runs again
    shards = (pieces.groupBy(F.pmod(F.xxhash64("item"), F.lit(n)).alias("shard")).agg(items.alias("items"))
              .withColumn("elites", F.array().cast("array<array<int>>")))
    for epoch in range(EPOCHS):
        def run(batches: Iterable[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = [evolve(np.array(lengths.as_py(), np.int64), capacity, [np.array(e) for e in elites.as_py()],
                                 (shard.as_py() * ISLANDS + island.as_py()) * EPOCHS + epoch)
                          for lengths, elites, shard, island in zip(*(batch.column(c) for c in ("lengths", "elites", "shard", "island")))]
                yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("items"), pa.array(packed, pa.list_(pa.int32()))],
                                                 names=["shard", "items", "packing"])

        kind = pieces.schema["item"].dataType.simpleString()
        shards = (shards.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
                  .withColumn("lengths", F.col("items.length")).repartition(-(-n * ISLANDS // TASK_ISLANDS), "shard", "island")
                  .mapInArrow(run, f"shard long, items array<{kind}>, packing array<int>")
                  .groupBy("shard").agg(F.first("items").alias("items"), F.array_sort(F.collect_list("packing")).alias("elites")))
    best = F.array_sort(F.transform("elites", lambda e: F.struct(F.array_max(e).alias("last"), e.alias("packing"))))[0]["packing"]
    placed = (shards.select("shard", F.explode(F.arrays_zip("items", best.alias("bin"))).alias("x"))
              .select("shard", F.col("x.items").alias("item"), F.col("x.bin").alias("bin")))
    sequences = placed.groupBy("shard", "bin").agg(F.array_sort(F.collect_list("item")).alias("items"))
    before = lambda item, i: F.aggregate(F.slice("items", 1, i), F.lit(0).cast("long"), lambda s, x: s + x["length"])
    total = F.aggregate("items", F.lit(0).cast("long"), lambda s, x: s + x["length"])
    return (sequences.withColumn("sequence_id", F.lit(first_sequence) + F.col("shard") * SHARD_PIECES * 4 + F.col("bin"))
            .select("sequence_id", total.alias("fill"), F.arrays_zip("items", F.transform("items", before).alias("offset")).alias("x"))
            .select("sequence_id", "fill", F.explode("x").alias("x"))
            .select(F.col("x.items").alias("item"), "sequence_id", F.col("x.offset").alias("offset"), "fill"))


def pack(documents: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id and offset.

    Every document is closed by ``end_id``; only one longer than ``capacity``
    tokens is cut.  Sequences hold at most ``capacity`` tokens without gaps.
    A null text is an empty document; an empty table gives no rows.  Rows that
    share an id, or have none, are documents of their own.
    """
    spark = documents.sparkSession
    store = work_path(spark, "pieces")
    token_pieces(documents, definition, capacity, end_id, id_col, text_col).write.parquet(store)
    left = spark.read.parquet(store).select(F.struct(F.col(id_col).alias("id"), *PIECE_COLUMNS).alias("item"))
    rounds, first, before = [], 0, None
    while (n := left.count()) and n != before:
        place = work_path(spark, "packed")
        _solve(left, capacity, first).write.parquet(place)
        packed = spark.read.parquet(place)
        last = n <= SHARD_PIECES
        rounds.append(packed if last else packed.where(F.col("fill") >= SPARSE * capacity))
        left = packed.where(F.lit(not last) & (F.col("fill") < SPARSE * capacity)).select("item")
        first += (-(-n // SHARD_PIECES) + 1) * SHARD_PIECES * 4
        before = n
    if left.take(1):
        rounds.append(packed.where(F.col("fill") < SPARSE * capacity))
    result = rounds[0] if rounds else None
    for more in rounds[1:]:
        result = result.unionByName(more)
    if result is None:
        empty = left.select("item", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
        result = empty
    return result.select(F.col("item.id").alias(id_col), *[F.col(f"item.{c}").alias(c) for c in PIECE_COLUMNS], "sequence_id", "offset")

"""URL allow and block lists as cascades of Bloom filters.

A Bloom filter of the listed keys also lets some other keys through.  As the
corpus is at hand, those false positives are known: a second filter holds
them, a third holds the listed keys that the second wrongly catches, and so
on until none is left.  For every key of the corpus the cascade then answers
exactly, from a few bytes per listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.functions.joins import bounded_broadcast
from reelgrid.session import ship_package, work_root

# A filter is sent to every task; a list that needs more than this is refused, not cut.
MAX_FILTER_BYTES = 512 << 20

_HASHES = "h1 long, h2 long"


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class BloomFilter:
    """One level: ``bits`` packed in 64-bit words, ``hashes`` probes a key, salted by its depth."""

    depth: int
    n_bits: int
    hashes: int
    bits: np.ndarray

    def positions(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        salt = np.uint64((self.depth * 0x9E3779B97F4A7C15) % (1 << 64))
        start, step = _mix(h1.view(np.uint64) ^ salt), _mix(h2.view(np.uint64) + salt) | np.uint64(1)
        probes = np.arange(self.hashes, dtype=np.uint64)
        return (start[:, None] + step[:, None] * probes) % np.uint64(self.n_bits)

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        at = self.positions(h1, h2)
        return (self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def _filter_of(keys: DataFrame, n_keys: int, rate: float, depth: int) -> BloomFilter:
    """Build one level in the tasks; only its words come to the driver."""
    n_bits = 64 * max(1, math.ceil(1.44 * n_keys * math.log2(1 / rate) / 64))
    if n_bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {n_keys} keys takes {n_bits // 8} bytes, more than MAX_FILTER_BYTES")
    empty = BloomFilter(depth, n_bits, max(1, round(math.log2(1 / rate))), np.zeros(0, np.uint64))

    def words(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.unique(empty.positions(frame["h1"].to_numpy(), frame["h2"].to_numpy()))
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64),
                                "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    rows = (keys.mapInPandas(words, "word long, bits long").groupBy("word")
            .agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(n_bits // 64, dtype=np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return BloomFilter(depth, n_bits, empty.hashes, bits)


@dataclass(frozen=True)
class Cascade:
    """Alternating filters: even levels hold listed keys, odd ones what those let through wrongly."""

    levels: tuple[BloomFilter, ...]

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        listed, open_ = np.zeros(len(h1), dtype=bool), np.arange(len(h1))
        for level in self.levels:
            open_ = open_[level.contains(h1[open_], h2[open_])]
            listed[open_] = level.depth % 2 == 0
        return listed


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that tells the keys of ``listed`` from those of ``others`` (both ``h1``, ``h2``, disjoint)."""
    levels: list[BloomFilter] = []
    held, wrong = listed, others
    while n_held := held.count():
        n_wrong = wrong.count()
        rate = 0.5 if levels else min(0.5, max(1e-6, n_held / (math.sqrt(2) * max(n_wrong, 1))))
        level = _filter_of(held, n_held, rate, len(levels))
        levels.append(level)

        def caught(frames: Iterable[pd.DataFrame], level: BloomFilter = level) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield frame[level.contains(frame["h1"].to_numpy(), frame["h2"].to_numpy())]

        held, wrong = wrong.mapInPandas(caught, _HASHES).checkpoint(), held
    return Cascade(tuple(levels))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _h1(key: Column) -> Column:
    return F.xxhash64(key)


def _h2(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def _hashed(key: Column) -> list[Column]:
    """Two independent 64-bit hashes, from which every filter derives its probes."""
    return [_h1(key).alias("h1"), _h2(key).alias("h2")]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, host, path, rule and verdict.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``.
    A rule fits its host and all subdomains where the url's path starts with
    its own; the longest fitting rule decides and is returned as host and path
    in one string.  Where none fits, ``rule`` is null and the verdict is
    ``default``.  A null url, or one without ``://``, has an empty host and path.
    Rows that share an id, or have none, are judged one by one.
    """
    spark = pages.sparkSession
    ship_package(spark)
    work_root(spark)
    # A url can only match keys shaped like some rule: so many host labels, so long a path.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    located = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not shapes:
        return located.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -s["labels"]), F.substring(F.col("path"), 1, s["length"])) for s in shapes]))
    universe = located.select(F.explode(keys).alias("key")).distinct().select(*_hashed(F.col("key"))).checkpoint()
    listed = rules.select("verdict", *_hashed(F.concat("host", "path"))).distinct().checkpoint()
    cascades = {}
    for verdict in ("allow", "block"):
        mine = listed.where(F.col("verdict") == verdict).select("h1", "h2")
        rest = universe.unionByName(listed.select("h1", "h2")).distinct().join(bounded_broadcast(mine), ["h1", "h2"], "left_anti")
        cascades[verdict] = build_cascade(mine, rest)

    def decide(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["keys"].map(len).to_numpy()
            flat = pd.DataFrame({"row": np.repeat(np.arange(len(frame)), sizes), "key": frame["keys"].explode().to_numpy()})
            h1, h2 = (np.concatenate(frame[h].to_list()).astype(np.int64) if len(frame) else np.zeros(0, np.int64)
                      for h in ("h1", "h2"))
            hits = [flat[c.contains(h1, h2)].assign(verdict=v) for v, c in cascades.items()]
            best = pd.concat(hits)
            best = best.iloc[np.argsort(-best["key"].str.len().to_numpy(int), kind="stable")].drop_duplicates("row").set_index("row")
            out = frame[[id_col, "host", "path"]].reset_index(drop=True)
            out["rule"] = best["key"].reindex(out.index).astype(object).where(lambda x: x.notna(), None)
            out["verdict"] = best["verdict"].reindex(out.index).fillna(default)
            yield out

    hashes = [F.transform("keys", _h1).alias("h1"), F.transform("keys", _h2).alias("h2")]
    # pandas would turn whole numbers beside a null into floating-point ones.
    named = located.withColumn(id_col, F.col(id_col).cast("string")).withColumn("keys", keys).select("*", *hashes)
    judged = named.mapInPandas(decide, f"`{id_col}` string, host string, path string, rule string, verdict string")
    return judged.withColumn(id_col, F.col(id_col).cast(located.schema[id_col].dataType))

"""Near-duplicate documents by an exact Jaccard join over word n-grams.

All n-grams are put in one global order, that of their hashes, and the order
is cut into fragments.  A pair above the threshold differs in so few n-grams
that, with one fragment more than that, at least one fragment is the same in
both: documents meet only where a whole fragment agrees.  For the pairs that
meet, the overlap is counted fragment by fragment and summed per pair.

Equal sets are compared once, as one class.  In a group of many near copies,
every member first meets the most central one; only groups that this leaves
in several components are compared pair by pair, in blocks that return a
spanning forest of their links, so no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.functions.graphs import connected_components
from reelgrid.functions.joins import bounded_broadcast
from reelgrid.llm.arrow_text import text_segments, utf8
from reelgrid.llm.components import local_roots
from reelgrid.session import ship_package, shuffles_removed, work_path

# Fragments in which the overlap of a pair is counted.
COUNTED_FRAGMENTS = 8
# Sets in one block of the pairwise comparison, and how many of them share a rare n-gram at most.
BLOCK_SETS = 512
RARE = 16
# Sizes that share one cut into fragments differ by at most this factor.
CLASS_WIDTH = 1.5

_RANDOM = np.random.default_rng(5).integers(1, 2**63, 256 + 8, dtype=np.uint64) | np.uint64(1)
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``words`` words.

    A-Z count as a-z and only ASCII white space parts words.  A text of fewer
    words is one run; one without words has none.
    """
    data, offsets = utf8(texts)
    visible = ~_SPACE[data]
    first = visible.copy()
    first[1:] &= ~visible[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = visible[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    longest = int(place.max()) + 1
    powers = _powers(1 << max(longest, 1024).bit_length())
    value = np.where(visible, _RANDOM[_FOLD[data]] * powers[np.maximum(place, 0)], np.uint64(0))
    hashed = _mix(np.add.reduceat(value, starts))
    bounds = np.searchsorted(starts, offsets)
    padded = np.concatenate([hashed, np.zeros(words, np.uint64)])
    runs = sum(padded[i:len(hashed) + i] * _RANDOM[256 + i % 8] for i in range(words))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(_mix(runs[a:b - words + 1])))
        else:
            whole = sum((hashed[a + i:a + i + 1] * _RANDOM[256 + i % 8] for i in range(b - a)), np.zeros(int(b > a), np.uint64))
            sets.append(_mix(whole + np.uint64(b - a)))
    return sets


def _class_top(size: int) -> tuple[int, int]:
    """The number and the greatest set size of the class that ``size`` belongs to."""
    k, top = 0, 1
    while top < size:
        k, top = k + 1, max(top + 1, int(top * CLASS_WIDTH))
    return k, top


def _cut(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of the global order in which each hash lies."""
    return ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)


def signatures(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Values of which any two sets of at least ``percent`` Jaccard similarity share one.

    One value per filled fragment, for the cut of the set's own size class and,
    where a larger partner may lie in the next class, for that one's.  A set
    with no more filled fragments than a pair may differ in is a rare one; it
    adds its first hashes in the order, of which two such sets share one.
    The number returned with them is how many of its values a set shares with
    any partner at least: what the permitted differences cannot touch.
    """
    n, found, least = len(hashes), [], []
    if not n:
        return hashes, 1
    mixed = _mix(hashes)
    k, top = _class_top(n)
    classes = [(k, top)]
    if 100 * n // percent > top:
        classes.append(_class_top(top + 1))
    for k, top in classes:
        differing = 2 * top * (100 - percent) // (100 + percent)
        fragments = differing + 2 + differing // 8  # some stay empty
        at = _cut(hashes, fragments)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        salt = np.uint64(k << 40)
        found.append(_mix(np.add.reduceat(mixed, starts) + salt + at[starts].astype(np.uint64)))
        partner = min(top, 100 * n // percent)
        least.append(max(1, len(starts) - (n + partner) * (100 - percent) // (100 + percent)))
        if len(starts) <= differing:
            least.append(1)
            prefix = n - -(-percent * n // 100) + 1
            found.append(_mix(mixed[:prefix] ^ salt ^ np.uint64(1 << 63)))
    return np.concatenate(found), min(least)


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """One value per set, equal for equal sets; 0 for the empty one."""
    return np.array([_mix(_mix(s ^ np.uint64(0x5555)).sum(keepdims=True))[0] if len(s) else 0 for s in sets], np.uint64).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def overlaps(member: np.ndarray, gram: np.ndarray, n: int) -> np.ndarray:
    """How many grams each two of ``n`` sets share, from (member, gram) entries."""
    order = np.lexsort((member, gram))
    member, gram = member[order], gram[order]
    starts = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    sizes = np.diff(np.r_[starts, len(gram)])
    size = np.repeat(sizes, sizes)
    both = np.zeros((n, n), np.float32)
    # Rare grams: entry k meets entry k + step of the same gram.
    few = np.flatnonzero((size > 1) & (size <= RARE))
    for step in range(1, RARE):
        a = few[few + step < len(gram)]
        a = a[gram[a] == gram[a + step]]
        if not len(a):
            break
        both += np.bincount(member[a] * n + member[a + step], minlength=n * n).reshape(n, n)
    both += both.T
    # Common ones: a product of 0-1 matrices, some columns at a time.
    many = size > RARE
    column, member = np.unique(gram[many], return_inverse=True)[1], member[many]
    for low in range(0, int(column.max()) + 1 if len(column) else 0, 2048):
        used = (column >= low) & (column < low + 2048)
        has = np.zeros((n, 2048), np.float32)
        has[member[used], column[used] - low] = 1
        both += has @ has.T
    return both


def link_block(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between components within one block pair, as a spanning forest (a, b)."""
    first = frame.drop_duplicates("key").reset_index(drop=True)
    n, place = first["n"].to_numpy(), pd.Series(first.index, first["key"])
    both = np.zeros((len(first), len(first)), np.float32)
    for _, fragment in frame.groupby("fragment"):  # partial overlaps, summed per pair
        sizes = fragment["grams"].map(len).to_numpy()
        both += overlaps(np.repeat(place[fragment["key"]].to_numpy(), sizes), np.concatenate(fragment["grams"].to_list()), len(first))
    part = first["part"].to_numpy()
    a, b = np.nonzero((100 * both >= percent * (n[:, None] + n - both)) & (part[:, None] != part))
    keys, root = first["key"].to_numpy(), local_roots(len(first), a, b)
    hooked = root != np.arange(len(root))
    return pd.DataFrame({"a": keys[hooked], "b": keys[root[hooked]]})


# The least similarity whose partners all lie in the same or the next class of sizes.
MIN_PERCENT = 67


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_shingles and component_id.

    Two documents link when their distinct ``words``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths.  ``component_id`` is the
    smallest id reachable by links, the document's own included; null ids count
    only for their links, so it is null where no document of a group has an id.
    Null, empty and blank texts have no runs and link with nothing.  Sets are
    compared by 64-bit hashes.

    Sets less similar than 67 percent may lie further apart in size than the
    search looks, so such a ``percent`` raises ``ValueError``.
    """
    if not MIN_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {MIN_PERCENT} to 100, not {percent}")
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_segments(batches):
            sets = shingle_sets(part.column(1), words)
            values, least = zip(*[signatures(s, percent) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(_keys(sets)),
                 pa.array(least, pa.int64()), _lists(list(values))], names=["id", "mark", "n", "key", "least", "signatures"])

    store, kind = work_path(spark, "signatures"), texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(sign, f"id {kind}, mark long, n long, key long, least long, signatures array<long>").write.parquet(store)
    signed = spark.read.parquet(store)
    classes = signed.where("n > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.min(F.struct("id", "mark")).alias("one"), F.first("n").alias("n"), F.first("least").alias("least"))

    # Classes that share a fragment with another class.
    entries = signed.select("key", F.explode("signatures").alias("signature"))
    place = work_path(spark, "groups")
    with shuffles_removed(spark):  # the two largest shuffles, one after the other
        (entries.groupBy("signature").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.count("*").alias("size"))
         .where("a < b").select("signature", "size").write.parquet(place))
    groups, place = spark.read.parquet(place), work_path(spark, "shared")
    with shuffles_removed(spark):
        entries.join(groups, "signature").distinct().join(classes.select("key", "n", "least"), "key").write.parquet(place)
    shared = spark.read.parquet(place)
    # A text that merely quotes another one shares too few fragments with anybody to link.
    able = shared.groupBy("key").agg(F.count("*").alias("n_shared"), F.first("least").alias("least")).where("n_shared >= least")
    shared = shared.drop("least").join(able.select("key"), "key").checkpoint()

    # Their n-grams, by fragment of the order.
    met = bounded_broadcast(classes.join(shared.select("key").distinct(), "key").select("one.*").checkpoint())

    def fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_segments(batches):
            sets = shingle_sets(part.column(1), words)
            keys, copies = (np.repeat(x, COUNTED_FRAGMENTS) for x in (_keys(sets), part.column(3).to_numpy()))
            pieces = [s[a:b] for s in sets for cut in [np.searchsorted(_cut(s, COUNTED_FRAGMENTS), np.arange(COUNTED_FRAGMENTS + 1))]
                      for a, b in zip(cut[:-1], cut[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(copies), pa.array(np.tile(np.arange(COUNTED_FRAGMENTS, dtype=np.int32), len(sets))),
                 pa.array(np.repeat([len(s) for s in sets], COUNTED_FRAGMENTS)), _lists(pieces)],
                names=["key", "copy", "fragment", "n", "grams"])

    place = work_path(spark, "fragments")
    (texts.join(met, texts["id"].eqNullSafe(met["id"]) & (texts["mark"] == met["mark"]), "left_semi").withColumn("copy", F.monotonically_increasing_id())
     .mapInArrow(fragments, "key long, copy long, fragment int, n long, grams array<long>").write.parquet(place))
    grams = spark.read.parquet(place)
    # Repeated rows bring a set more than once; its n-grams count once.
    repeated = (grams.where("fragment = 0").groupBy("key").agg(F.min("copy").alias("first"), F.max("copy").alias("last"))
                .where("first < last").select("key", "first").checkpoint())
    if not repeated.isEmpty():
        grams = grams.join(bounded_broadcast(repeated), "key", "left").where("first is null or copy = first").drop("first")
    grams = grams.drop("copy")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) that reach the threshold: partial overlaps, summed per pair."""
        left = grams.select(F.col("key").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("x"))
        right = grams.select(F.col("key").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("y"))
        overlap = F.sum(F.size(F.array_intersect("x", "y")))
        return (pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(overlap.alias("both"))
                .where(F.lit(100) * F.col("both") >= F.lit(percent) * (F.col("n_a") + F.col("n_b") - F.col("both")))
                .select("a", "b"))

    similar = F.lit(100) * F.least("n_a", "n_b") >= F.lit(percent) * F.greatest("n_a", "n_b")
    central = shared.groupBy("key").agg(F.sum("size").alias("weight"))
    hubs = shared.join(central, "key").groupBy("signature").agg(F.max(F.struct("weight", "key", "n")).alias("hub"))
    spokes = shared.join(hubs, "signature").select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("hub.key").alias("b"), F.col("hub.n").alias("n_b"))
    links = linked(spokes.where("a != b").where(similar).select("a", "b").distinct()).checkpoint()
    parts = connected_components(links)

    # Members of one hub's groups that are still in several components: all pairs, in blocks.
    members = (spokes.where("a != b").select(F.col("b").alias("hub"), F.col("a").alias("key")).distinct()
               .join(parts, F.col("key") == F.col("id"), "left").select("hub", "key", F.coalesce("component", "key").alias("part")))
    split = (members.groupBy("hub").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"))
             .where("low < high").select("hub", F.ceil(F.col("size") / BLOCK_SETS).alias("blocks")))
    met = (members.join(split, "hub").withColumn("own", F.pmod(F.xxhash64("key"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "part"))
    more = (met.join(grams, "key").groupBy("hub", "i", "j")
            .applyInPandas(lambda frame: link_block(frame, percent), "a long, b long"))
    parts = connected_components(links.unionByName(more).checkpoint())

    # From classes back to documents: the smallest id of a component's classes.
    named = classes.join(parts.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_key = named.join(smallest, "component").select("key", "component_id")
    return (signed.select("id", "n", "key").join(of_key, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))

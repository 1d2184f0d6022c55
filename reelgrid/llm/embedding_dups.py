"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors of cosine ``c`` lie at squared distance 2 - 2c.  After a
rotation that spreads the differences evenly, the dimensions are cut into
blocks.  If a pair is within the whole distance, at least one block must be
within its proportional share of it, so joining every subspace under that
share misses no pair.  The union of the candidates is then checked exactly.

Vectors travel in packed groups of bounded size, and every pair of groups is
one unit of work that returns link counts and a spanning forest of its links,
never the pairs themselves: a thousand copies of one vector cost a thousand
rows, not half a million.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.functions.graphs import connected_components
from reelgrid.functions.joins import bounded_broadcast
from reelgrid.llm.components import local_roots
from reelgrid.session import ship_package, work_path

# Vectors per packed group, and rows of one group compared at a time.
GROUP_ROWS = 4096
TILE_ROWS = 512
SUBSPACES = 4


def rotation(dims: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dims, dims)))[0]


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge values stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float, subspaces: int = SUBSPACES) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors from ``a`` and ``b`` with at least this cosine."""
    dims = a.shape[1]
    turn, found = rotation(dims), ([], [])
    x, y = ((v @ turn).astype(np.float32) for v in (a, b))
    blocks = np.array_split(np.arange(dims), min(subspaces, dims))
    for start in range(0, len(a), TILE_ROWS):
        tile, near = x[start:start + TILE_ROWS], None
        for block in blocks:
            p, q = tile[:, block], y[:, block]
            budget = (2 - 2 * cosine) * len(block) / dims + 1e-5  # above single-precision error
            # |p - q|^2 <= budget, written as one product and one comparison per column
            close = p @ q.T >= ((p * p).sum(1)[:, None] - budget) / 2 + (q * q).sum(1) / 2
            near = close if near is None else near | close
        rows, columns = np.nonzero(near)
        for at in range(0, len(rows), 1 << 17):
            r, c = rows[at:at + (1 << 17)] + start, columns[at:at + (1 << 17)]
            exact = np.einsum("ij,ij->i", a[r], b[c]) >= cosine
            found[0].append(r[exact])
            found[1].append(c[exact])
    return tuple(np.concatenate(f) if f else np.zeros(0, np.int64) for f in found)


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``id_col``, n_links, component_id and kept.

    Vectors link when their cosine, in double precision, is at least
    ``cosine``.  ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the vector that has it.  A vector that is null, empty,
    zero or holds a null or non-finite component links with nothing; one of
    another length only with its like.  Every row is a vector of its own, also
    where ids repeat or are null; where no vector of a group has an id,
    ``component_id`` is null and one of them is kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    v = F.col(vector_col).cast("array<double>")
    usable = F.coalesce(F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))
    store = work_path(spark, "vectors")
    vectors.select(F.col(id_col).alias("name"), F.monotonically_increasing_id().alias("id"),
                   F.when(usable, F.col(vector_col)).alias("v")).write.parquet(store)
    rows = spark.read.parquet(store)  # written, so that the row numbers stay
    valid = rows.where("v IS NOT NULL").select("id", "v")
    single = vectors.schema[vector_col].dataType.elementType.simpleString() == "float"
    kind = "f4" if single else "f8"
    n = max(1, -(-valid.count() // GROUP_ROWS))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": frame["part"].iloc[:1], "dims": frame["dims"].iloc[:1],
                             "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                             "packed": [np.stack(frame["v"].to_list()).astype(kind).tobytes()]})

    groups = (valid.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("part"), F.size("v").alias("dims"), "id", "v")
              .groupBy("part", "dims").applyInPandas(pack, "part int, dims int, ids binary, packed binary"))
    # Each group goes to every pair of groups that it belongs to.
    others = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other")
    meetings = groups.select("*", others).select(
        F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "dims", "ids", "packed")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        ids = [np.frombuffer(x, np.int64) for x in frame["ids"]]
        units = [_units(np.frombuffer(x, kind).reshape(len(i), -1).astype(np.float64)) for x, i in zip(frame["packed"], ids)]
        if frame["i"].iloc[0] == frame["j"].iloc[0]:
            a, b = close_pairs(units[0], units[0], cosine)
            a, b = a[a < b], b[a < b]
            names = ids[0]
        elif len(ids) == 2:
            a, b = close_pairs(*units, cosine)
            names, b = np.concatenate(ids), b + len(ids[0])
        else:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
        order = np.argsort(names, kind="stable")
        place = np.argsort(order)
        a, b = place[a], place[b]
        count = np.bincount(a, minlength=len(names)) + np.bincount(b, minlength=len(names))
        linked = np.flatnonzero(count)
        return pd.DataFrame({"id": names[order][linked], "links": count[linked],
                             "root": names[order][local_roots(len(names), a, b)[linked]]})

    found = (meetings.groupBy("i", "j", "dims").applyInPandas(compare, "id long, links long, root long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    member = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (rows.select("id", "name").join(links, "id", "left").join(member, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    # Written first: Spark can split a hot component in a join of plain tables, not in one with an aggregate.
    store = work_path(spark, "components")
    (member.join(rows.select("id", "name"), "id").groupBy("component").agg(F.min("name").alias("first")).write.parquet(store))
    joined = named.join(bounded_broadcast(spark.read.parquet(store)), "component", "left")
    linked = F.col("n_links").isNotNull()
    return joined.select(
        F.col("name").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(linked, F.col("first")).otherwise(F.col("name")).alias("component_id"),
        F.coalesce(F.col("name") == F.when(linked, F.col("first")).otherwise(F.col("name")),
                   F.col("first").isNull() & (F.col("id") == F.col("component"))).alias("kept"))

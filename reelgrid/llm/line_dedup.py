"""Removal of passages that repeat line by line, anywhere in the corpus.

The corpus is read as sequences of line ids, one sequence per document.
Prefix doubling names the runs of 1, 2, 4, ... lines that start at each
position from two names of half the length, as in the construction of a
suffix array.  Suffixes need telling apart only as deep as the shortest
passage worth removing: from each line the names are put together to the run
that begins there and reaches ``min_words`` words, and to the one that ends
there.  Runs of one name are an interval of suffixes with that common prefix;
those that overlap make up the maximal repeated passages.  All copies but the
first are removed.

Names are built inside each document's row, so lines are never shuffled.  One
aggregate finds the first copy of each name; Spark splits a passage that a
third of all documents hold over many tasks of the join that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.functions.joins import bounded_broadcast
from reelgrid.llm.row_keys import keyed_rows
from reelgrid.session import work_path

# Passages of fewer words are left alone, however often they occur.
MIN_WORDS = 50


def _joined(a: Column, b: Column) -> list[Column]:
    """Name (two independent 64-bit hashes) and words of a run followed by another."""
    return [(a["w"] + F.coalesce(b["w"], F.lit(0))).alias("w"), F.xxhash64(a["x"], b["x"]).alias("x"), F.xxhash64(a["y"], F.lit(7), b["y"]).alias("y")]


def _passages(documents: DataFrame, min_words: int) -> DataFrame:
    """``id``, ``key``, first and last line number, and name (x, y) of every shortest run of at least ``min_words`` words."""
    line = lambda text, at: F.struct(F.regexp_count(text, F.lit(r"\S+")).alias("w"), F.xxhash64(text).alias("x"),
                                     F.xxhash64(F.lit(7), text).alias("y"), at.alias("at"))
    rows = (documents.where(F.length("text") >= 2 * min_words - 1)
            .select("id", "key", F.filter(F.transform(F.split("text", "\n"), line), lambda s: s["w"] > 0).alias("n0")))
    levels = min_words.bit_length()  # every line has a word, so a run has at most min_words lines
    for k in range(1, levels):
        half = f"n{k - 1}"
        rows = rows.withColumn(f"n{k}", F.transform(half, lambda s, i: F.struct(*_joined(s, F.get(half, i + (1 << k - 1))))))

    # From each line, the longest runs that stay below min_words, put together from the longest names down.
    none = F.struct(F.lit(0).alias("w"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(0).alias("n"))
    rows = rows.withColumns({"ahead": F.transform("n0", lambda _: none), "behind": F.transform("n0", lambda _: none)})
    for k in reversed(range(levels)):
        def grown(run: Column, more: Column) -> Column:
            longer = F.struct(*_joined(run, more), (run["n"] + (1 << k)).alias("n"))
            return F.when(more.isNotNull() & (run["w"] + more["w"] < min_words), longer).otherwise(run)

        rows = rows.withColumns({
            "ahead": F.transform("ahead", lambda run, i: grown(run, F.get(f"n{k}", i + run["n"]))),
            "behind": F.transform("behind", lambda run, i: grown(run, F.get(f"n{k}", i - run["n"] - (1 << k) + 1)))})

    def closed(runs: str, step: int) -> Column:
        """The runs with the one line more that takes them to min_words; without such a line, ``at`` is null."""
        def close(run: Column, i: Column) -> Column:
            here, end = F.get("n0", i), F.get("n0", i + step * run["n"])
            first, last = (here, end) if step > 0 else (end, here)
            _, x, y = _joined(run, end)
            # When every line on that side is used up, there is no such run.
            return F.struct(first["at"].alias("first"), last["at"].alias("last"), F.xxhash64(F.lit(step), x).alias("x"), F.xxhash64(F.lit(step), y).alias("y"))
        return F.transform(runs, close)

    runs = F.filter(F.concat(closed("ahead", 1), closed("behind", -1)), lambda r: r["first"].isNotNull() & r["last"].isNotNull())
    return rows.select("id", "key", F.inline(runs))


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key``, ``first`` and ``last``: the line ranges (from 0) that repeat an earlier passage, at their full length.

    ``documents`` has ``id``, ``text`` and ``key``, which is different in every
    row.  Earlier means in a document of smaller id, with null the smallest; of
    equal id and smaller key; or further up in the same one.  Only lines with a
    word are compared; blank ones inside a passage belong to it.  Null and
    empty texts have no passage.
    """
    spark = documents.sparkSession
    store = work_path(spark, "runs")
    _passages(documents, min_words).write.parquet(store)
    passages = spark.read.parquet(store)
    # Written as well: Spark can split a hot name in a join of plain tables, not in one with an aggregate.
    store = work_path(spark, "first-copies")
    (passages.groupBy("x", "y").agg(F.min(F.struct("id", "key", "first", "last")).alias("source"), F.count("*").alias("n"))
     .where("n > 1").select("x", "y", "source").write.parquet(store))
    first = bounded_broadcast(spark.read.parquet(store))
    same = F.col("key") == F.col("source.key")
    # Where a passage overlaps its own first copy, that copy stays whole.
    copies = (passages.join(first, ["x", "y"]).where(~same | (F.col("first") > F.col("source.first")))
              .select("key", F.when(same, F.greatest("first", F.col("source.last") + 1)).otherwise(F.col("first")).alias("first"), "last")
              .where(F.col("first") <= F.col("last")).distinct())
    ordered = Window.partitionBy("key").orderBy("first", "last")
    reach = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(ordered))
            .groupBy("key", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("passage"))


def drop_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents with every later copy of a passage cut out of ``text_col``; all rows and columns stay.

    A document that consists of later copies alone is left with an empty text.
    Every row is a document of its own, also where ids repeat or are null.
    """
    spark = documents.sparkSession
    rows, store = keyed_rows(documents), work_path(spark, "passages")
    (repeated_passages(rows.select("key", F.col(f"row.{id_col}").alias("id"), F.col(f"row.{text_col}").alias("text")), min_words)
     .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("cuts")).write.parquet(store))
    cuts, lines = bounded_broadcast(spark.read.parquet(store)), F.split(F.col(f"row.{text_col}"), "\n")

    def between(i: Column) -> Column:
        """The lines between one cut and the next."""
        begin = F.coalesce(F.get("cuts", i - 1)["last"] + 1, F.lit(0))
        return F.slice("lines", begin + 1, F.coalesce(F.get("cuts", i)["first"], F.size("lines")) - begin)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts")), between))
    text = F.when(F.col("cuts").isNull(), F.col(f"row.{text_col}")).otherwise(F.array_join(kept, "\n"))
    return (rows.join(cuts, "key", "left").withColumn("lines", F.when(F.col("cuts").isNotNull(), lines))
            .select(F.col("row").withField(text_col, text).alias("row")).select("row.*"))

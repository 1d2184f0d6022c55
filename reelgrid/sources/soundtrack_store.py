"""Soundtracks kept for comparison with whatever is delivered later.

A store is a folder with two tables, both partitioned by delivery batch: the
comparable signals, and their landmarks in buckets by hash.  The landmarks of
a new batch are written into the same buckets, so joining them with all the
stored ones shuffles neither side, and no stored sound is decoded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.functions import quicktime
from reelgrid.operators import deliveries as D
from reelgrid.operators.audio import Decoder
from reelgrid.sources.tables import write_large_rows

LANDMARK_SCHEMA = "path STRING, hash BIGINT, at_s DOUBLE, batch INT"


class SoundtrackStore:
    """The stored soundtracks under ``root``; ``table`` is the catalog name of their landmarks.

    ``buckets`` is fixed when the store is made.  At least as many as
    ``spark.sql.shuffle.partitions`` keep Spark from shuffling them anew.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 200, table: str = "soundtrack_landmarks"):
        self.spark, self.root, self.buckets, self.table = spark, root.rstrip("/"), buckets, table
        empty = spark.createDataFrame([], LANDMARK_SCHEMA)
        empty.write.mode("ignore").partitionBy("batch").parquet(f"{self.root}/landmarks")  # makes the folder of a new store
        # The files stay when a table with a location of its own is dropped: only its name is taken over.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({LANDMARK_SCHEMA}) USING parquet PARTITIONED BY (batch) "
                  f"CLUSTERED BY (hash) INTO {buckets} BUCKETS LOCATION '{self.root}/landmarks'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def signals(self, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/signals/batch={batch}")

    def landmarks(self) -> DataFrame:
        """``path``, ``hash``, ``at_s`` and ``batch`` of every stored landmark."""
        return self.spark.table(self.table)

    def add(self, files: DataFrame, batch: int, decoder: Decoder = quicktime.decode_sound) -> None:
        """Store the soundtracks of one batch of files; a batch sent again replaces itself."""
        write_large_rows(D.soundtrack_signals(files, decoder, every_file=True), f"{self.root}/signals/batch={batch}")
        rows = D.landmark_rows(self.signals(batch)).repartition(self.buckets, "hash")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch = {int(batch)}) SELECT path, hash, at_s FROM {{rows}}", rows=rows)

    def candidates(self, batch: int) -> DataFrame:
        """Pairs of an earlier file, ``path_a``, and one of ``batch``, ``path_b``, that share landmarks."""
        marks = self.landmarks()
        return D.common_landmarks(marks.where(F.col("batch") == batch), marks.where(F.col("batch") < batch))

    def recognize(self, batch: int) -> DataFrame:
        """One row per file of a stored batch: whether an earlier batch holds its soundtrack.

        ``status`` is ``no_sound``, ``known`` or ``new``; ``known_path`` is the
        earlier file with most landmarks in common (of equals, the smallest
        path), and ``offset_s`` the time in the file minus that in
        ``known_path``.  A path that an earlier batch had is compared with the
        other paths only.
        """
        mine = self.signals(batch)
        # The folder is read whole, so that an empty past needs no case of its own; other batches' files are pruned.
        earlier = self.spark.read.parquet(f"{self.root}/signals").where(F.col("batch") < batch)
        matches = D.correlated(self.candidates(batch), earlier, mine)
        best = matches.groupBy(F.col("path_b").alias("path")).agg(
            F.min(F.struct((-F.col("n_common")).alias("rank"), F.col("path_a").alias("known_path"), "offset_s")).alias("best"))
        status = F.when(F.col("silent"), "no_sound").when(F.col("best").isNotNull(), "known").otherwise("new")
        return (mine.select("path", F.col("samples").isNull().alias("silent")).join(best, "path", "left")
                .select("path", F.lit(batch).alias("batch"), status.alias("status"), "best.known_path", "best.offset_s"))

"""An append-only log of record batches that can be compacted while it is read.

Every batch is a folder of its own under ``<root>/batches``.  A compaction
writes the rows of all parts that new batches touched to a new folder under
``<root>/merged``, named after the last batch in it.  No file is changed or
removed, and a folder counts only once Spark has marked its job as complete
(``_SUCCESS``).  So frames that were opened before keep all their files, and a
compaction that stops halfway leaves the log as it was.  Files that no reader
needs any more can be removed by the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A part is written as one file up to about this size.
FILE_BYTES = 128 << 20


class BatchLog:
    """The log under ``root``, whose rows have ``schema``.

    ``part`` derives a row's part, a short string with few distinct values,
    such as its month; only touched parts are rewritten.  ``fold`` may reduce a
    part's rows as it is compacted.  One writer at a time appends, with rising
    batch numbers, and compacts.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column,
                 fold: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema, self.part, self.fold = spark, root.rstrip("/"), schema, part, fold

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add a batch; one that is already in the log changes nothing."""
        merged = self._complete("merged")
        if batch in self._complete("batches") or merged and batch <= max(merged):
            return
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/batches/{batch:012d}")

    def read(self) -> DataFrame:
        """All rows, from the files that make up the log now."""
        parts, new = self._live()
        return self._rows([*parts.values(), *new.values()])

    def compact(self) -> None:
        """Merge the batches since the last compaction into the parts that they touch."""
        parts, new = self._live()
        if not new:
            return
        name = F.coalesce(self.part, F.lit("none")).alias("part")
        touched = [r.part for r in self._rows([*new.values()]).select(name).distinct().collect()]
        sources = [parts[p] for p in touched if p in parts] + [*new.values()]
        rows = self.fold(self._rows(sources)).select("*", name)
        counts = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
        row_bytes = sum(self._files(s).getContentSummary(self._path(s)).getLength() for s in sources) / max(1, sum(counts.values()))
        files = {p: int(n * row_bytes / FILE_BYTES) + 1 for p, n in counts.items()}
        n_files = F.create_map(*[F.lit(x) for item in files.items() for x in item])[F.col("part")] if files else F.lit(1)
        # Rows are dealt by their place in the input, so that many equal rows do not meet in one file.
        dealt = rows.withColumn("file", F.monotonically_increasing_id() % n_files)
        (dealt.repartition(max(1, sum(files.values())), "part", "file").drop("file")
         .write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/merged/{max(new):012d}"))

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _live(self) -> tuple[dict[str, str], dict[int, str]]:
        """The newest folder of every merged part, and those of the batches that came later."""
        merged, batches = self._complete("merged"), self._complete("batches")
        parts = {}
        for folder in self._list("merged/*/part=*"):
            number, part = folder.split("/")[-2:]
            if int(number) in merged:
                parts[part.removeprefix("part=")] = folder
        last = max(merged, default=-1)
        return parts, {n: f"{self.root}/batches/{n:012d}" for n in sorted(batches) if n > last}

    def _complete(self, kind: str) -> set[int]:
        return {int(f.split("/")[-2]) for f in self._list(f"{kind}/*/_SUCCESS")}

    def _list(self, pattern: str) -> list[str]:
        """Paths under the root in ascending order, on whatever storage Spark reads."""
        found = self._files(self.root).globStatus(self._path(f"{self.root}/{pattern}"))
        return sorted(f.getPath().toString() for f in found or [])

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

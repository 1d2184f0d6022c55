"""A lasting key for every row of a table, also where its ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.session import work_path


def keyed_rows(table: DataFrame) -> DataFrame:
    """``row`` (all columns of ``table``) and ``key``, which is different in every row.

    The key names the row's file and its place there, so rows that one job wrote
    are in their order.  Unlike a running number
    it stays the same when tasks run again or the cluster changes its size, and
    a table read straight from files needs no copy.  Any other is written first.
    """
    plan = table._jdf.queryExecution().analyzed()
    if plan.getClass().getSimpleName() != "LogicalRelation":
        store = work_path(table.sparkSession, "rows")
        table.write.parquet(store)
        table = table.sparkSession.read.schema(table.schema).parquet(store)
    columns = [F.col(f"`{c}`") for c in table.columns]
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("int")
    key = F.struct(part.alias("part"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return table.select(F.struct(*columns).alias("row"), key.alias("key"))

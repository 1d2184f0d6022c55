"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.functions.joins import bounded_broadcast
from reelgrid.llm import language, line_dedup, ngram_join, packing, queries, secret_scan
from reelgrid.llm.row_keys import keyed_rows
from reelgrid.session import work_path
from reelgrid.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, brought in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; null texts and those without a letter go.

    Where no document has a language label to learn from, all others stay.
    """
    return language.keep_identified(docs, language.train(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages; documents of which nothing else is left go."""
    return _counted(line_dedup.drop_repeated_passages(docs)).where(F.col("text").rlike(r"\S"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Every row is a document of its own, so others that share an id with a copy stay.
    """
    rows = keyed_rows(docs)
    # Ordered by id, then key; documents without an id come last.
    name = F.struct(F.col("row.doc_id").isNull().alias("nameless"), F.col("row.doc_id").alias("doc_id"), "key").alias("name")
    groups = ngram_join.jaccard_components(rows.select(name, "row.text"), words=5, percent=80, id_col="name")
    store = work_path(spark, "near-duplicates")
    groups.where("name != component_id").select("name.key").write.parquet(store)
    return rows.join(bounded_broadcast(spark.read.parquet(store)), "key", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return _counted(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    return packing.pack(docs, queries.tokenizer_definition("word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        place = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs

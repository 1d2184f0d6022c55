"""Every operator over its whole table, under production parameters.

Each function takes ``(spark, data_dir)`` and returns the full result.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm import (bpe, centroids, embedding_dups, fill_in_middle, language, licenses, line_dedup, ngram_join,
                          packing, secret_scan, top_k, url_filter, web_archives)
from reelgrid.session import work_path
from reelgrid.sources.tables import read_table

# Host and path lists as an acceptance policy would hold them; the longest fitting rule decides.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def tokenizer_definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that language models are measured on and never see."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in secret_scan.BASE_RULES]))
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES],
                        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that has not seen the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out()))
    return language.identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by quantised inner product, of every twentieth vector."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    best = top_k.top_k(vectors.where(F.col("id") % 20 == 0), vectors, k=20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL policy on every page."""
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors at a cosine of 0.9."""
    return embedding_dups.near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs at a Jaccard similarity of 0.85."""
    return ngram_join.jaccard_components(read_table(spark, data_dir, "documents"), words=4, percent=85)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_definition("word_bpe_49k.json"), capacity=4096)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), decoded=True)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of repeated passages."""
    return line_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents")).select("doc_id", "text")


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: how it was cut, and digests of the new text and of the one rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), seed=7)
    text, form = F.col("transformed"), F.col("form")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(text, 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restore(text, form), 256).alias("restored_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, and what the archives then hold of each."""
    pages = read_table(spark, data_dir, "pages")
    records = web_archives.read_records(web_archives.write_pages(pages, work_path(spark, "archives")), payloads=False)
    page = lambda name: web_archives.page_id(F.col(name)).cast(pages.schema["page_id"].dataType)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors in 40 clusters, with a digest of each one's centroid."""
    clustered = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=40, passes=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))

"""The corpus operators applied to the tables of one folder.

Every function takes a session and the folder that holds one Parquet table for each of
``documents``, ``pages`` and ``labels``, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import byte_bpe, edited_copies, html_text, language, line_runs, packing, repetition, simhash, token_alignment, toxicity, url_filter


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: str) -> Column:
    """A fixed third of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with later copies of runs of lines removed."""
    return line_runs.drop_repeated_runs(_table(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", byte_bpe.round_trip_column(F.col("text")).alias("r")).select("doc_id", "r.*")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page and every document.

    Pages bring their address and markup; documents have their source for a host.
    """
    docs, pages = _table(spark, folder, "documents"), _table(spark, folder, "pages")
    names, table = language.learn_languages(docs)
    host = F.nullif(F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1)), F.lit(""))
    path_code = F.regexp_extract("url", r"://[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1)
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    nothing = F.lit(None).cast("string")
    page_texts = pages.select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        html_text.main_text_column(F.col("html")).alias("text"),
        declared.alias("declared"),
        F.concat_ws("/", F.substring_index(host, ".", -1), path_code).alias("suffix"),
        host.alias("host"),
    )
    doc_texts = docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", nothing.alias("declared"), nothing.alias("suffix"), F.col("source").alias("host")
    )
    return language.identify_languages(page_texts.unionByName(doc_texts), ["doc_id", "page_id"], names, table)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, and how alike they are."""
    return edited_copies.compare_edited(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the address of every page."""
    return _table(spark, folder, "pages").select("page_id", url_filter.judge_url(F.col("url")).alias("r")).select("page_id", "r.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    grammar = toxicity_grammar(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity.toxicity_score(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def toxicity_grammar(docs: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """The grammar learned from the labels that are not held out."""
    return toxicity.learn(toxicity.sample_examples(docs, labels.where(~_held_out("doc_id"))))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", repetition.repetition_report(F.col("text")).alias("r")).select("doc_id", "r.*")


def aligned_tokenizations(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies cut every document, and how usual their links are in the corpus."""
    return token_alignment.alignment_statistics(_table(spark, folder, "documents"))

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before it kept, and the folder of source tables; ``run`` writes every step's result to
the cluster's shared folder and reads it again for the next one.

Documents without text, and those under 50 words, go in the first step.  Of documents that say
the same, one stays.  Texts of any length are processed whole.  Null ids, sources and other
columns are carried along, as are columns that the steps do not know.  An empty table passes
through every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import line_runs, packing, repetition, simhash, toxicity
from stockflow.llm.queries import toxicity_grammar
from stockflow.llm.staging import Staging


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without too much repetition and with enough words."""
    return docs.where(repetition.repetition_report(F.col("text"))["kept"])


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    grammar = toxicity_grammar(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), grammar) < toxicity.THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that also stand in an earlier place.

    Documents of which nothing is left go.
    """
    cut = line_runs.drop_repeated_runs(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    staging = Staging(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, sf_dir))
    return docs

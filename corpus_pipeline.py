"""From raw documents to token ids, in five stages.

Each stage works on what the one before it kept: toxic documents go, one
document of each near-duplicate group stays, documents that quote benchmark
items go, credentials are masked, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.llm.bpe import encode_texts
from trialflow.llm.contamination import remove_leaks
from trialflow.llm.credentials import mask_secrets
from trialflow.llm.near_duplicates import drop_near_duplicates
from trialflow.llm.queries import labelled_documents, vocabulary_path
from trialflow.llm.tables import free_name
from trialflow.llm.toxicity import fit_toxicity, score_toxicity
from trialflow.session import work_dir
from trialflow.sources.tables import read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = fit_toxicity(labelled_documents(docs, read_table(spark, sf_dir, "labels")))
    score = free_name(docs, "_toxicity")
    return score_toxicity(docs, model, out=score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and lengths brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``,
and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialflow.llm.bpe import encode_texts
from trialflow.llm.contamination import find_leaks
from trialflow.llm.credentials import secret_spans
from trialflow.llm.html_text import extract_text
from trialflow.llm.katz import katz_scores
from trialflow.llm.mixing import mix_sources
from trialflow.llm.near_duplicates import near_duplicate_groups
from trialflow.llm.neighbours import nearest_neighbours
from trialflow.llm.sharding import assign_shards
from trialflow.llm.toxicity import fit_toxicity, score_toxicity
from trialflow.llm.warc import read_archives, write_archives
from trialflow.llm.whitening import whiten_embeddings
from trialflow.session import work_dir
from trialflow.sources.tables import read_table


def _held_out(parts: int) -> str:
    """SQL condition for the documents that no model learns from."""
    return f"crc32(cast(doc_id as string)) % {parts} = 2"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a Katz model of six sevenths of them."""
    return katz_scores(read_table(spark, root, "documents"), f"not ({_held_out(7)})")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote benchmark items, with the share of the item quoted."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.expr("vec_id % 50 = 0"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and toxicity labels to learn from, without the held-out quarter."""
    labels = labels.where(f"not ({_held_out(4)})").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches 0.3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_documents(docs, read_table(spark, root, "labels")))
    scored = score_toxicity(docs, model, out="score")
    held_out = F.coalesce(F.expr(_held_out(4)), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal size."""
    shards = assign_shards(read_table(spark, root, "documents"), 16)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return encode_texts(read_table(spark, root, "documents"), vocabulary_path(), digests=True)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where they are."""
    found = secret_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "format")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding, a row for each."""
    white = whiten_embeddings(read_table(spark, root, "embeddings"))
    return white.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"), "n", "deviation", "identity_error"
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in a mix of all sources that has half as
    many words again as all documents; sources weigh 3, 1, 2 and so on by name."""
    docs = read_table(spark, root, "documents")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda words, piece: words + piece["words"])
    return mix_sources(docs, weights, share=1.5).select("doc_id", "size", "source_size", "target", taken.alias("taken"))

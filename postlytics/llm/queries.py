"""The operators applied to whole tables with the settings used in production.

Each function takes the session and the folder of tables and returns one row per
document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import language, near_duplicates, quality, toxicity
from postlytics.llm.licenses import scan_licenses
from postlytics.llm.mixing import mix_sources
from postlytics.llm.packing import packed_documents
from postlytics.llm.repeated_lines import drop_repeated_lines
from postlytics.llm.similar_vectors import link_similar_vectors
from postlytics.llm.tables import fold, read_table, stored
from postlytics.llm.token_alignment import aligned_documents
from postlytics.llm.warc import read_archives, write_archives
from postlytics.session import run_folder

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT, TOXIC_FROM = 3, 1, 0.7
QUALITY_FOLDS, QUALITY_HELD_OUT, GOOD_FROM = 5, 0, 0.3


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT, F.lit(False))
    model = language.fit(documents.filter(~held_out))
    return language.identify_languages(documents.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"),
                F.col("language.score").alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT, F.lit(False))
    model = toxicity.fit(documents, labels.filter(~held_out))
    return toxicity.score_toxicity(documents, model, into="score") \
        .select("doc_id", held_out.alias("held_out"), "score",
                (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    measured = stored(quality.measure(read_table(spark, data_dir, "documents")), "text_statistics")
    held_out = F.coalesce(fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit(measured.filter(~held_out).join(labels, "doc_id"))
    return quality.score(measured, model) \
        .select("doc_id", held_out.alias("held_out"), "score",
                (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"),
                                           words=3, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.93."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), capacity=4096)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that the sources have weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with size and digest of each payload."""
    archives = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archives)
    return read_archives(spark, archives).select(
        F.col("id").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document that cover at least 80% of a known text."""
    return scan_licenses(read_table(spark, data_dir, "documents"), coverage=0.8)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document at least five documents share, and a checksum of the rest."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"), documents=5, characters=40) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of two tokenizers on every document, and how common its token links are."""
    return aligned_documents(read_table(spark, data_dir, "documents"))

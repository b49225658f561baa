"""Prepare a table of documents for training a language model.

`STAGES` lists the steps in order. Each takes (spark, docs, data_dir) and returns
the documents that it keeps, with the same columns; the last returns where each
piece of the remaining documents stands in the training sequences. `run` writes
the result of each stage as Parquet and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import language, toxicity
from postlytics.llm.mixing import WORD, mix_sources
from postlytics.llm.near_duplicates import near_duplicates
from postlytics.llm.packing import packed_documents
from postlytics.llm.tables import fold, read_table, stored

TOXIC_FROM = 0.7
UNUSUAL = 0.001  # share of documents in known languages with unusually low scores


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in a language that none is labelled with.

    Three quarters of the labelled documents train the model. Nearly all of the others
    must score well above the limit, so short and odd texts in known languages stay. If no
    document has a language, all documents stay.
    """
    held_out = F.coalesce(fold("doc_id", 4) == 0, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    if not model.families.classes:
        return docs
    found = model.column(F.col("text"))
    known = docs.filter(held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usual = known.select(found["score"].alias("score")) \
        .agg(F.percentile_approx("score", UNUSUAL, 10_000)).first()[0]
    return docs.filter((found["language"] != language.UNDETERMINED)
                       & (found["score"] >= 0.75 * (usual or 0.0)))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of at least `TOXIC_FROM`."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(model.column(F.col("text")) < TOXIC_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are near duplicates if they share at least 80% of their five-word
    shingles. Texts alone decide, so different texts under one id all stay, and
    copies without an id are dropped too. Texts without words stay.
    """
    # The whole row is one column, so that no name of the table can clash.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("key"))
    has_words = F.coalesce(F.col("row.text").rlike(WORD), F.lit(False))
    worded, doc_id = keyed.filter(has_words), F.col("row.doc_id")
    texts = stored(worded.select("key", "row.text").dropDuplicates(["key"]), "texts")
    groups = near_duplicates(texts, id_col="key", words=5, percent=80).select("key", "component_id")
    # A null id counts as larger than all others.
    first = worded.groupBy("key").agg(
        F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"))).alias("first"))
    kept = first.join(groups, "key").groupBy("component_id") \
        .agg(F.min(F.struct("first", "key")).alias("kept")) \
        .select(F.col("kept.key").alias("kept_key"), F.col("kept.first.doc_id").alias("kept_id"))
    return worded.join(kept, (F.col("key") == F.col("kept_key")) & doc_id.eqNullSafe(F.col("kept_id")),
                       "left_semi").dropDuplicates(["key"]) \
        .unionByName(keyed.filter(~has_words)).select("row.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Only whole documents are taken: the one at which a source reaches its target is
    kept if that brings the source nearer to it. A source that would be left empty
    gives the document whose size is nearest to its target.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text", "source",
                       F.xxhash64("doc_id", "text").alias("key"))
    mixed = mix_sources(rows, id_col="key", carried=("document",)) \
        .filter("size > 0 and target > 0") \
        .withColumn("times", F.round(F.col("taken") / F.col("size")).cast("int"))
    empty = mixed.groupBy(F.col("row.document.source").alias("source")).agg(
        F.max("times").alias("most"),
        F.min(F.struct(F.abs(F.col("size") - F.col("target")), "key"))["key"].alias("only")) \
        .filter("most = 0").select("source", "only")
    return mixed.join(empty, F.col("row.document.source").eqNullSafe(F.col("source"))
                      & (F.col("key") == F.col("only")), "left") \
        .withColumn("times", F.when(F.col("only").isNotNull(), 1).otherwise(F.col("times"))) \
        .filter("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))) \
        .select("row.document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack them into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table below `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs

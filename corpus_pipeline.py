"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it stored, works on all of it, and returns the
columns it was given; the last returns where each piece of each document is packed.
Extra columns are carried along whatever their names. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import fertility, language, mixing, neardup, packing
from hirescope.session import new_work_dir, table_path

#: Certainty below which a text counts as being in none of the known languages.
LEAST_CERTAINTY = 0.3
#: Part of the tokens left after cleaning that goes into the mixture.
MIXED_SHARE = 0.9


def _carried(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, beside the columns that operators read."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang", "source")


def drop_foreign(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones are in."""
    found = language.identify(_carried(docs), language.learn_languages(docs), ["document"], only_texts=True)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)).select("document.*")


def drop_unruly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return fertility.rule_documents(_carried(docs), ["document"], only_texts=True).where("kept").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    grouped = neardup.group_documents(docs)
    copies = grouped.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = _carried(docs).select("document", "doc_id", F.xxhash64("text").alias("text_key"))
    same = (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return keyed.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text_key"]).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out text forms, languages and sources; no document is repeated."""
    return mixing.mix(_carried(docs), mixing.document_levels(), share=MIXED_SHARE).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", drop_foreign),
    ("quality rules", drop_unruly),
    ("near duplicates", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""Turn raw documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns what
it keeps; run() writes each result to the shared folder and hands it to the next
step. All steps but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.language import UNKNOWN, predict_languages, train_languages
from revscope.llm.near_copies import near_copies
from revscope.llm.packing import pack_documents
from revscope.llm.passages import cut_passages, shared_passages
from revscope.llm.quality import quality_rules
from revscope.llm.words import stored


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose ids are listed."""
    return docs.join(verdicts.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that have no letters or no likely language."""
    found = predict_languages(docs, train_languages(docs))
    return _only(docs, found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return _only(docs, quality_rules(docs).where("kept"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _only(docs, near_copies(docs).where("kept"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document; n_chars follows the text."""
    cut = cut_passages(docs, shared_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign what is left to training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_copies),
    ("shared passages", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

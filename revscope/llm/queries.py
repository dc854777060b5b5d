"""Each operator of this subpackage over its whole table, with production settings.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.bpe import encode_documents
from revscope.llm.language import predict_languages, train_languages
from revscope.llm.licenses import scan_licenses
from revscope.llm.packing import pack_documents
from revscope.llm.passages import shared_passages
from revscope.llm.quality import quality_rules
from revscope.llm.ranking import rank_documents
from revscope.llm.sharding import balanced_shards, text_size
from revscope.llm.toxicity import score_toxicity, train_toxicity
from revscope.llm.url_filter import filter_urls, page_aliases
from revscope.llm.vectors import near_vectors

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from labelled documents outside fold 1 of 3."""
    docs = _table(spark, folder, "documents")
    found = predict_languages(docs, train_languages(docs, _fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one."""
    return shared_passages(_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the bytes decoded from them.

    tokenizer_dir holds byte_bpe_50k.tiktoken; by default TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        coded = encode_documents(_table(spark, folder, "documents"), ranks.read())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 words, each with documents of different sources and no copies."""
    return pack_documents(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_rules(_table(spark, folder, "documents"))


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, linked and grouped."""
    return near_vectors(_table(spark, folder, "embeddings"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rule or as an alias of other pages."""
    pages = _table(spark, folder, "pages")
    return filter_urls(pages, URL_RULES, page_aliases(pages))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def score_toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside fold 0 of 5."""
    docs = _table(spark, folder, "documents")
    found = score_toxicity(docs, train_toxicity(docs, _table(spark, folder, "labels"), _fold(5) != 0))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 contiguous shards of all documents, of nearly equal size in bytes.

    text_crc32 tells whether a shard holds the text as it was. grown_shard is null,
    because shards that are cut by size move when their number changes.
    """
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = balanced_shards(sized, F.col("size"), 24, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def rank_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

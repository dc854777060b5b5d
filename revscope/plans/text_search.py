"""Searching reviews straight from a folder of delivered text files.

The files may lie in folders of any depth below the delivery root. For repeated
searches publish a store from the same reviews: it reads only what a key needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators import lookup
from revscope.session import prepare
from revscope.sources.lines import ingest_lines
from revscope.sources.text import scan_text_tree

BYTE_ORDER_MARK = "\ufeff"


def folder_reviews(spark: SparkSession, root: str, name_glob: str = "*.txt") -> DataFrame:
    """The reviews in all text files below ``root``, with the folder (relative to it) of their file.

    Byte-order marks at the start of a line are dropped, since joined files carry
    them anywhere; lines that don't give four fields are left out.
    """
    prepare(spark)
    files = scan_text_tree(spark, root, name_glob, relative=True)
    lines = files.select(
        F.regexp_extract("source_file", "^(.*)/[^/]*$", 1).alias("line_id"), F.ltrim("line", F.lit(BYTE_ORDER_MARK)).alias("line")
    )
    return ingest_lines(lines).withColumnRenamed("line_id", "folder")


def search_folder(spark: SparkSession, root: str, products=None, users=None, start=None, end=None, name_glob: str = "*.txt") -> DataFrame:
    """Reviews below ``root`` that match every given constraint, with their folder."""
    return lookup.search(folder_reviews(spark, root, name_glob), products, users, start, end)

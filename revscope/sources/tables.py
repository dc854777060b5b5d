"""Parquet tables of a review data folder, read with their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope import schema as S

_COLUMNS = {
    "reviews": S.REVIEWS,
    "review_lines": S.LINES,
    "review_cells": S.CELLS,
    "lookup_requests": S.REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, projected to the declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = _COLUMNS.get(name)
    if schema is None:
        return df
    return df.select(*[f.name for f in schema.fields])


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_cells")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")

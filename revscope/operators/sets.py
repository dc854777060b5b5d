"""Unions of lookup results and of posting lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_hits(*hits: DataFrame) -> DataFrame:
    """Concatenate lookup results, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b), hits)


def union_distinct_keys(*postings: DataFrame) -> DataFrame:
    """Merge posting lists of (product, user) keys into one set."""
    return reduce(lambda a, b: a.unionByName(b), [p.select("product_id", "user_name") for p in postings]).distinct()

"""Picking lookup keys from the data itself: the most frequent products and users.

Counts are partial-aggregated per task before the shuffle and the top rows
are taken with a per-task top-k, so only ``k`` keys ever reach the driver.
Ties go to the smallest key in binary order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The inclusive review-time range used by the range lookups' reports.
YEAR_2016 = (
    datetime(2016, 1, 1, 0, 0, 0, tzinfo=timezone.utc),
    datetime(2016, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
)

# A product id and a user name that occur in no review.
ABSENT_PRODUCT = "99999999"
ABSENT_USER = "nobody***"


def top_values(df: DataFrame, col: str, k: int, where: Column | None = None) -> list:
    """The ``k`` most frequent non-null values of ``col``, ties smallest first."""
    rows = df.where(F.col(col).isNotNull()) if where is None else df.where(F.col(col).isNotNull() & where)
    top = rows.groupBy(col).count().orderBy(F.col("count").desc(), F.col(col).asc()).limit(k)
    return [r[0] for r in top.collect()]


def top_value(df: DataFrame, col: str, where: Column | None = None):
    values = top_values(df, col, 1, where)
    return values[0] if values else None


def top_pair(df: DataFrame):
    """The most frequent product, then its most frequent non-null user."""
    product = top_value(df, "product_id")
    if product is None:
        return None, None
    return product, top_value(df, "user_name", F.col("product_id") == F.lit(product))


def product_probe_list(df: DataFrame) -> list:
    """The three most frequent products, an absent one, then the first again."""
    top = top_values(df, "product_id", 3)
    return top + [ABSENT_PRODUCT] + top[:1]


def user_probe_list(df: DataFrame) -> list:
    """The three most frequent non-null users, an absent one, then the first again."""
    top = top_values(df, "user_name", 3)
    return top + [ABSENT_USER] + top[:1]

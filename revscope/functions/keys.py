"""Packed product/user keys.

The wide-column source keys rows by the product id followed directly by the
user name; a user-first form joins them as ``user,product``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT_WIDTH = 8


def product_user_key(product: Column, user: Column) -> Column:
    """Product-first key: product id followed directly by the user name."""
    return F.concat(product, user)


def user_product_key(product: Column, user: Column) -> Column:
    """User-first key: user name, ',', product id."""
    return F.concat(user, F.lit(","), product)


def compose_key(reviews: DataFrame) -> DataFrame:
    """Both packed keys for every distinct (product, user) pair with a user."""
    pairs = reviews.where(F.col("user_name").isNotNull()).select("product_id", "user_name").distinct()
    return pairs.select(
        "product_id",
        "user_name",
        product_user_key(F.col("product_id"), F.col("user_name")).alias("gu_key"),
        user_product_key(F.col("product_id"), F.col("user_name")).alias("ug_key"),
    )


def split_key(keys: DataFrame, col: str = "row_key", width: int = PRODUCT_WIDTH) -> DataFrame:
    """Split product-first keys assuming a fixed-width product id.

    Keys shorter than ``width`` give the whole key as product and an empty user.
    Products of other widths are mis-split, which is inherent to the packed form.
    """
    key = F.col(col)
    return keys.select(
        key.alias(col),
        F.substring(key, 1, width).alias("product_id"),
        F.coalesce(F.expr(f"substr(`{col}`, {width + 1})"), F.lit("")).alias("user_name"),
    )


def swap_key(keys: DataFrame, col: str = "ug_key") -> DataFrame:
    """Turn ``user,product`` keys into ``product`` + ``user``, splitting at the last comma."""
    return keys.select(
        F.col(col).alias(col),
        F.regexp_replace(F.col(col), r"(?s)^(.*),([^,]*)$", "$2$1").alias("gu_key"),
    )

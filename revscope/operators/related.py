"""Products that share users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.session import written_once


def also_reviewed(pairs: DataFrame, products: list[str], k: int = 10) -> DataFrame:
    """For each given product, the ``k`` other products that most of its users reviewed too.

    ``pairs`` holds distinct (user_name, product_id) pairs, as a user index does. Ties go
    to the smaller product id. Returns product_id, rank, other_product_id and
    n_shared_users.

    A user's pairs meet only the given products that this user reviewed, so the join grows with
    the pairs and not with their square. Adaptive execution splits a user of very
    many products over several tasks, and shared users are summed per task before they are shuffled.
    """
    pairs = written_once(pairs.select("user_name", "product_id"), "related-pairs")
    named = pairs.where(F.col("product_id").isin(products) if products else F.lit(False))
    others = pairs.select("user_name", F.col("product_id").alias("other_product_id"))
    shared = (
        named.join(others, "user_name").where(F.col("product_id") != F.col("other_product_id"))
        .groupBy("product_id", "other_product_id").agg(F.count("*").alias("n_shared_users"))
    )
    best = Window.partitionBy("product_id").orderBy(F.col("n_shared_users").desc(), "other_product_id")
    ranked = shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "other_product_id", "n_shared_users")

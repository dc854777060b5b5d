"""Key statistics used to plan a store layout: hot keys and split points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.session import run_folder


def hot_keys_report(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most rows: rank, rows, distinct users and share of all rows.

    Counts are partial-aggregated before the shuffle, so a hot product costs
    one row per task; only the top ``k`` rows are ranked in a single task.
    """
    total = reviews.count()
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("user_name").alias("n_users")
    )
    top = per_product.orderBy(F.col("n_reviews").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_reviews").desc(), F.col("product_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "product_id",
        F.col("n_reviews").cast("long").alias("n_reviews"),
        F.col("n_users").cast("long").alias("n_users"),
        (F.col("n_reviews") / F.lit(float(total) if total else None)).cast("double").alias("share"),
    )


def approx_users_per_product(reviews: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct non-null users per product, from sketches of up to 2^precision registers.

    A sketch of few users takes a few bytes, so products with few reviews cost
    little memory and shuffle. Names get a leading sign because sketches skip
    empty strings.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("_"), F.col("user_name")), precision)
    return reviews.groupBy("product_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("n_users"))


def approx_range_boundaries(reviews: DataFrame, n: int = 12) -> DataFrame:
    """Split points cutting reviews into ``n`` equal ranges by (product, user).

    Boundary ``i`` is the key at rank ``ceil(i * rows / n)``. Rows are counted
    per key and the counts sorted over all tasks; one sum per task then gives
    each key its rank, so every row counts at any size.
    """
    key = [F.col("product_id").asc_nulls_first(), F.col("user_name").asc_nulls_first()]
    counts = reviews.groupBy("product_id", "user_name").agg(F.count(F.lit(1)).alias("rows"))
    path = run_folder(reviews.sparkSession, "key-counts")
    counts.repartitionByRange(*key).withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = reviews.sparkSession.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("rows").alias("in_part")).select(
        "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before"), F.sum("in_part").over(Window.partitionBy()).alias("total")
    )
    upto = F.sum("rows").over(Window.partitionBy("part").orderBy(*key)) + F.col("before")
    ranked = placed.join(parts, "part").withColumn("upto", upto)
    target = lambda i: F.ceil(i * F.col("total") / n)
    inside = F.filter(F.sequence(F.lit(1), F.lit(n - 1)), lambda i: (target(i) <= F.col("upto")) & (target(i) > F.col("upto") - F.col("rows")))
    return ranked.select(F.explode(inside).alias("boundary"), "product_id", "user_name")

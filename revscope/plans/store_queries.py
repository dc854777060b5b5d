"""Reports over published stores: growth, erasure, skipped data and related products.

Each function takes a session and the folder of the review tables. The ``*_SQL``
constants state the same results in plain SQL where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators import lookup
from revscope.operators.related import also_reviewed
from revscope.plans import params, skipping, store
from revscope.plans.line_queries import ACCEPTED_SQL
from revscope.plans.review_queries import NONBLANK_SQL, RANGE_2016_SQL
from revscope.session import prepare, run_folder
from revscope.sources.tables import read_lines, read_requests, read_reviews

REVIEW_COLS_SQL = "product_id, user_name, comment_time, comment_text"

GROW_SEARCH_STORE_SQL = (
    ACCEPTED_SQL + f", grown AS (SELECT {REVIEW_COLS_SQL} FROM reviews UNION ALL SELECT {REVIEW_COLS_SQL} FROM accepted) "
    "SELECT * FROM grown WHERE user_name IN (SELECT user_name FROM grown WHERE user_name <> '' GROUP BY user_name "
    f"ORDER BY count(*) DESC, user_name LIMIT 3) AND {RANGE_2016_SQL}"
)


def grow_search_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take each year's deliveries into a store of earlier reviews, then search it for three users in 2016."""
    prepare(spark)
    grown = store.build_review_store(read_reviews(spark, data_dir), run_folder(spark, "growing-store"))
    lines = read_lines(spark, data_dir)
    year = F.year("landed_at")
    for (landed,) in lines.select(year).distinct().orderBy(year).collect():
        grown = store.append_lines(grown, lines.where(year == landed))
    grown = store.merge_batches(grown)
    users = params.top_values(grown.scan("by_user"), "user_name", 3, F.col("user_name") != F.lit(""))
    return lookup.lookup_users_in_range(grown, users, *params.YEAR_2016)


ERASE_REVIEWS_JOB_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews LEFT JOIN (SELECT product_id AS p, user_name AS u FROM reviews WHERE user_name IS NOT NULL "
    "GROUP BY ALL ORDER BY count(*) DESC, p, u LIMIT 50) ON product_id = p AND user_name = u WHERE p IS NULL"
)


def erase_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews of a store after the 50 pairs with most reviews, and one unknown pair, were erased."""
    prepare(spark)
    reviews = read_reviews(spark, data_dir)
    built = store.build_review_store(reviews, run_folder(spark, "erasing-store"))
    pairs = reviews.where(F.col("user_name").isNotNull()).groupBy("product_id", "user_name").count()
    most = pairs.orderBy(F.col("count").desc(), "product_id", "user_name").limit(50).select("product_id", "user_name")
    unknown = spark.createDataFrame([(params.ABSENT_PRODUCT, params.ABSENT_USER)], "product_id string, user_name string")
    return store.erase_pairs(built, most.unionAll(unknown)).product_first()


def store_skipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and row groups that the lookup of each requested product and user reads."""
    prepare(spark)
    built = store.build_review_store(read_reviews(spark, data_dir), run_folder(spark, "probed-store"))
    return skipping.skipping_report(built, read_requests(spark, data_dir))


ALSO_REVIEWED_PRODUCTS_SQL = (
    f"WITH pairs AS (SELECT DISTINCT user_name, product_id FROM reviews WHERE {NONBLANK_SQL.format('user_name')}), "
    "shared AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_shared_users FROM pairs a JOIN pairs b USING (user_name) "
    "WHERE a.product_id <> b.product_id AND a.product_id IN (SELECT product_id FROM reviews GROUP BY product_id "
    "ORDER BY count(*) DESC, product_id LIMIT 20) GROUP BY ALL) "
    "SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n_shared_users DESC, other_product_id) AS rank, "
    "other_product_id, n_shared_users FROM shared QUALIFY rank <= 10"
)


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 20 busiest products and one unknown, the ten others that share most users with each."""
    prepare(spark)
    reviews = read_reviews(spark, data_dir)
    products = [*params.top_values(reviews, "product_id", 20), params.ABSENT_PRODUCT]
    return also_reviewed(store.user_index_pairs(reviews), products, 10)

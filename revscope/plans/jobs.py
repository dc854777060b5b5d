"""End-to-end review jobs that start from delivered raw lines.

Each job reads every line under the input folders (the ``review_lines``
table of a data folder), keeps the well-formed ones, writes the layout its
lookup needs into a fresh run folder, answers one lookup against that
layout, writes the answer as text lines and returns it. Lookup keys are
the most frequent ones among the accepted lines, ties going to the
smallest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators import groups, lookup
from revscope.plans import params, sinks, store
from revscope.plans.line_queries import ACCEPTED_SQL
from revscope.session import prepare, run_folder, written_once
from revscope.sources.lines import accepted_reviews, split_review_lines
from revscope.sources.tables import read_lines

RANGE_2016_SQL = (
    "comment_time BETWEEN TIMESTAMPTZ '2016-01-01 00:00:00+00' AND TIMESTAMPTZ '2016-12-31 23:59:59+00'"
)
TOP_PRODUCT_SQL = (
    "(SELECT product_id FROM accepted GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)"
)
TOP_USER_OF_TOP_PRODUCT_SQL = (
    "(SELECT user_name FROM accepted WHERE product_id = " + TOP_PRODUCT_SQL + " "
    "GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1)"
)
TOP_NONEMPTY_USERS_SQL = (
    "SELECT user_name FROM accepted WHERE user_name <> '' GROUP BY user_name "
    "ORDER BY count(*) DESC, user_name LIMIT {0}"
)
REVIEW_COLS_SQL = "product_id, user_name, comment_time, comment_text"


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed reviews of all well-formed lines, parsed once."""
    prepare(spark)
    return written_once(accepted_reviews(read_lines(spark, data_dir)), "accepted")


PAIR_RANGE_SEARCH_JOB_SQL = (
    ACCEPTED_SQL + f"SELECT {REVIEW_COLS_SQL} FROM accepted WHERE product_id = {TOP_PRODUCT_SQL} "
    f"AND user_name = {TOP_USER_OF_TOP_PRODUCT_SQL} AND {RANGE_2016_SQL}"
)


def pair_range_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay accepted lines out product-first, then fetch the busiest pair's 2016 reviews."""
    root = run_folder(spark, "pair-range-job")
    by_product = store.cluster_by_product(_accepted(spark, data_dir), f"{root}/by_product")
    product, user = params.top_pair(by_product)
    hits = lookup.search(by_product, products=[product], users=[user], start=params.YEAR_2016[0],
                         end=params.YEAR_2016[1])
    return sinks.emit_reviews(hits, f"{root}/out")


USER_FIRST_PAIR_RANGE_JOB_SQL = PAIR_RANGE_SEARCH_JOB_SQL


def user_first_pair_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay accepted lines out user-first, then fetch the busiest pair's 2016 reviews."""
    root = run_folder(spark, "user-first-job")
    by_user = store.cluster_by_user(_accepted(spark, data_dir), f"{root}/by_user")
    product, user = params.top_pair(by_user)
    hits = lookup.search(by_user, products=[product], users=[user], start=params.YEAR_2016[0],
                         end=params.YEAR_2016[1])
    return sinks.emit_reviews(hits, f"{root}/out")


DUAL_INDEX_SEARCH_JOB_SQL = (
    ACCEPTED_SQL + f"SELECT {REVIEW_COLS_SQL} FROM accepted WHERE product_id IN (SELECT product_id FROM "
    f"accepted GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 3) AND {RANGE_2016_SQL}"
)


def dual_index_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a two-copy store with its user index, then search a product list in 2016."""
    root = run_folder(spark, "dual-index-job")
    built = store.build_review_store(_accepted(spark, data_dir), f"{root}/store")
    products = params.product_probe_list(built.product_first())
    hits = lookup.search(built, products=products, start=params.YEAR_2016[0], end=params.YEAR_2016[1])
    return sinks.emit_reviews(hits, f"{root}/out")


USER_RANGE_SEARCH_JOB_SQL = (
    ACCEPTED_SQL + f"SELECT {REVIEW_COLS_SQL} FROM accepted WHERE user_name = ("
    + TOP_NONEMPTY_USERS_SQL.format(1)
    + f") AND {RANGE_2016_SQL}"
)


def user_range_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a store with its user index, then fetch one user's 2016 reviews from the user-first copy."""
    root = run_folder(spark, "user-range-job")
    built = store.build_review_store(_accepted(spark, data_dir), f"{root}/store")
    user = params.top_value(built.user_first(), "user_name", F.col("user_name") != F.lit(""))
    hits = lookup.search(built, users=[user] if user is not None else [], start=params.YEAR_2016[0],
                         end=params.YEAR_2016[1])
    return sinks.emit_reviews(hits, f"{root}/out")


UNINDEXED_PAIR_JOB_SQL = (
    ACCEPTED_SQL + "SELECT product_id, user_name, list({'comment_time': comment_time, 'comment_text': "
    "comment_text} ORDER BY comment_time NULLS FIRST, comment_text NULLS FIRST) AS reviews FROM accepted "
    f"WHERE product_id = {TOP_PRODUCT_SQL} AND user_name = {TOP_USER_OF_TOP_PRODUCT_SQL} "
    "GROUP BY product_id, user_name"
)


def unindexed_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accepted lines by pair with no layout and fetch the busiest pair's group."""
    root = run_folder(spark, "unindexed-job")
    reviews = _accepted(spark, data_dir)
    product, user = params.top_pair(reviews)
    group = lookup.lookup_unindexed(reviews, product, user)
    return sinks.emit_rows(group, f"{root}/out")


PACKED_STORE_LOOKUP_JOB_SQL = (
    ACCEPTED_SQL + "SELECT product_id, user_name, string_agg(time_text || ',' || comment_text, ';' ORDER BY "
    f"time_text || ',' || comment_text) AS payloads FROM accepted WHERE product_id = {TOP_PRODUCT_SQL} "
    "GROUP BY product_id, user_name"
)


def packed_store_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one packed string per pair plus a product directory, then fetch a product."""
    prepare(spark)
    root = run_folder(spark, "packed-job")
    fields = written_once(split_review_lines(read_lines(spark, data_dir)), "fields")
    packed_path = f"{root}/packed"
    store.write_clustered(written_once(groups.pack_text_by_pair(fields, ";", ","), "packed-pairs"), packed_path, ["product_id", "user_name"])
    packed = spark.read.parquet(packed_path)
    groups.key_directory(packed, "product_id").write.parquet(f"{root}/directory")
    product = params.top_value(fields, "product_id")
    hits = packed.where(F.col("product_id") == F.lit(product)) if product is not None else packed.where(F.lit(False))
    hits = hits.select("product_id", "user_name", "payloads")
    return sinks.emit_rows(hits, f"{root}/out")


USER_PRODUCTS_JOB_SQL = (
    ACCEPTED_SQL + "SELECT DISTINCT user_name, product_id FROM accepted WHERE user_name = ("
    + TOP_NONEMPTY_USERS_SQL.format(1)
    + ")"
)


def user_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user index from accepted lines and list one user's products."""
    root = run_folder(spark, "user-products-job")
    reviews = _accepted(spark, data_dir)
    index_path = f"{root}/user_index"
    store.write_user_index(store.user_index_pairs(reviews), index_path)
    user = params.top_value(reviews, "user_name", F.col("user_name") != F.lit(""))
    hits = lookup.products_of_user(spark.read.parquet(index_path), user)
    return sinks.emit_rows(hits, f"{root}/out")


DUAL_PACKED_SEARCH_JOB_SQL = (
    ACCEPTED_SQL + "SELECT user_name, product_id, string_agg(time_text || '-' || comment_text, ';' ORDER BY "
    "time_text || '-' || comment_text) AS payloads FROM accepted WHERE user_name IN ("
    + TOP_NONEMPTY_USERS_SQL.format(2)
    + ") GROUP BY user_name, product_id"
)


def dual_packed_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store packed per-pair reviews user-first beside a user index, then fetch a user list's packed rows."""
    prepare(spark)
    root = run_folder(spark, "dual-packed-job")
    fields = written_once(split_review_lines(read_lines(spark, data_dir)), "fields")
    packed_path = f"{root}/packed"
    packed = written_once(groups.pack_text_by_pair(fields, ";", "-"), "packed-pairs")
    store.write_clustered(packed, packed_path, ["user_name", "product_id"])
    store.write_user_index(store.user_index_pairs(packed), f"{root}/user_index")
    users = params.top_values(fields, "user_name", 2, F.col("user_name") != F.lit("")) + [params.ABSENT_USER]
    hits = spark.read.parquet(packed_path).where(F.col("user_name").isin(users)).select("user_name", "product_id", "payloads")
    return sinks.emit_rows(hits, f"{root}/out")

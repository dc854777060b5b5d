"""Reports over a folder of review tables, one function per report.

Each function takes a session and the folder holding ``reviews.parquet``
(and, where named, ``lookup_requests.parquet`` or ``review_cells.parquet``),
picks its lookup keys from the data, and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables named
like the files; the test suite checks each report against its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.keys import compose_key as _compose_key
from revscope.functions.keys import swap_key as _swap_key
from revscope.functions.payload import explode_packed as _explode_packed
from revscope.functions.payload import pack_payload as _pack_payload
from revscope.functions.payload import unpack_payload as _unpack_payload
from revscope.functions.text import is_nonblank
from revscope.operators import batch, filters, groups, lookup, order, quality, sets, stats
from revscope.operators.joins import join_probe_keys as _join_probe_keys
from revscope.operators.joins import join_user_index as _join_user_index
from revscope.plans import params, sinks, store
from revscope.session import checkpoint_ready, prepare, run_folder
from revscope.sources.tables import read_requests, read_reviews

# ---------------------------------------------------------------- SQL parts

# Matches a value holding a character that is not blank (see functions.text).
NONBLANK_SQL = (
    r"regexp_matches({0}, '[^\x{{0009}}-\x{{000D}}\x{{001C}}-\x{{0020}}\x{{1680}}"
    r"\x{{2000}}-\x{{2006}}\x{{2008}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{205F}}\x{{3000}}]')"
)
TOP_PRODUCT_SQL = (
    "(SELECT product_id FROM reviews GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)"
)
TOP_USER_OF_TOP_PRODUCT_SQL = (
    "(SELECT user_name FROM reviews WHERE product_id = " + TOP_PRODUCT_SQL + " AND user_name IS NOT NULL "
    "GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1)"
)
TOP_USER_SQL = (
    "(SELECT user_name FROM reviews WHERE user_name IS NOT NULL "
    "GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1)"
)
TOP3_PRODUCTS_SQL = "SELECT product_id FROM reviews GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 3"
TOP3_USERS_SQL = (
    "SELECT user_name FROM reviews WHERE user_name IS NOT NULL "
    "GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 3"
)
RANGE_2016_SQL = (
    "comment_time BETWEEN TIMESTAMPTZ '2016-01-01 00:00:00+00' AND TIMESTAMPTZ '2016-12-31 23:59:59+00'"
)
REVIEW_COLS_SQL = "product_id, user_name, comment_time, comment_text"
PAYLOAD_SQL = "strftime(comment_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' || comment_text"
TIME_TEXT_STRUCT_SQL = "{'comment_time': comment_time, 'comment_text': comment_text}"


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_ready(prepare(spark))
    return read_reviews(spark, data_dir)


# ------------------------------------------------------------ key functions

COMPOSE_KEY_SQL = (
    "SELECT DISTINCT product_id, user_name, product_id || user_name AS gu_key, "
    "user_name || ',' || product_id AS ug_key FROM reviews WHERE user_name IS NOT NULL"
)


def compose_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-first and user-first packed keys of every pair with a user."""
    return _compose_key(_reviews(spark, data_dir))


SWAP_KEY_SQL = (
    "SELECT DISTINCT user_name || ',' || product_id AS ug_key, product_id || user_name AS gu_key "
    "FROM reviews WHERE user_name IS NOT NULL"
)


def swap_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-first keys of all pairs turned back into product-first keys."""
    keys = _compose_key(_reviews(spark, data_dir)).select("ug_key").distinct()
    return _swap_key(keys, "ug_key")


PACK_PAYLOAD_SQL = f"SELECT product_id, user_name, {PAYLOAD_SQL} AS payload FROM reviews"


def pack_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's time and text packed as ``time,text``."""
    return _pack_payload(_reviews(spark, data_dir))


UNPACK_PAYLOAD_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE comment_time IS NOT NULL AND comment_text IS NOT NULL"
)


def unpack_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: pack every complete review, then split the payload back."""
    packed = _pack_payload(_reviews(spark, data_dir)).where(F.col("payload").isNotNull())
    return _unpack_payload(packed)


EXPLODE_PACKED_SQL = (
    "SELECT product_id, user_name, unnest(string_split(regexp_replace(" + PAYLOAD_SQL + ", "
    r"';([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\x0B\f\r][0-9]{2}:[0-9]{2}:[0-9]{2},)', chr(0) || '\1', 'g'), "
    "chr(0))) AS payload FROM reviews WHERE comment_time IS NOT NULL AND comment_text IS NOT NULL"
)


def explode_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: pack each pair's reviews into strings of limited size, then expand them again."""
    return _explode_packed(groups.pack_in_pages(_reviews(spark, data_dir)))


# ------------------------------------------------------------- aggregations

CONCAT_BY_PAIR_SQL = (
    f"SELECT product_id, user_name, string_agg(p, ';' ORDER BY p) AS payloads FROM "
    f"(SELECT product_id, user_name, {PAYLOAD_SQL} AS p FROM reviews) WHERE p IS NOT NULL "
    "GROUP BY product_id, user_name"
)


def concat_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's payloads in binary order joined with ';'."""
    return groups.concat_by_pair(_reviews(spark, data_dir))


USER_POSTINGS_SQL = (
    "SELECT user_name, list_sort(list(DISTINCT product_id)) AS products FROM reviews WHERE "
    + NONBLANK_SQL.format("user_name")
    + " GROUP BY user_name"
)


def user_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-blank user, the sorted products they reviewed."""
    return groups.user_postings(_reviews(spark, data_dir))


GROUP_BY_PRODUCT_SQL = (
    "SELECT product_id, list({'user_name': user_name, 'comment_time': comment_time, "
    "'comment_text': comment_text} ORDER BY user_name NULLS FIRST, comment_time NULLS FIRST, "
    "comment_text NULLS FIRST) AS reviews FROM reviews GROUP BY product_id"
)


def group_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's reviews of each product in one list, in user order."""
    return groups.group_by_product(_reviews(spark, data_dir))


GROUP_BY_PAIR_SQL = (
    f"SELECT product_id, user_name, list({TIME_TEXT_STRUCT_SQL} ORDER BY comment_time NULLS FIRST, "
    "comment_text NULLS FIRST) AS reviews FROM reviews GROUP BY product_id, user_name"
)


def group_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's reviews in one list, repeats kept."""
    return groups.group_by_pair(_reviews(spark, data_dir))


KEY_DIRECTORY_SQL = "SELECT DISTINCT product_id AS key FROM reviews WHERE product_id IS NOT NULL"


def key_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directory entry per product, written as its own table and read back."""
    reviews = _reviews(spark, data_dir)
    path = f"{run_folder(spark, 'key-directory')}/products"
    groups.key_directory(reviews, "product_id").write.parquet(path)
    return spark.read.parquet(path)


FIRST_GROUP_SQL = (
    "WITH k AS (SELECT product_id, user_name FROM reviews ORDER BY product_id, user_name NULLS FIRST LIMIT 1) "
    f"SELECT r.product_id, r.user_name, list({{'comment_time': r.comment_time, 'comment_text': r.comment_text}} "
    "ORDER BY r.comment_time NULLS FIRST, r.comment_text NULLS FIRST) AS reviews "
    "FROM reviews r JOIN k ON r.product_id = k.product_id AND r.user_name IS NOT DISTINCT FROM k.user_name "
    "GROUP BY r.product_id, r.user_name"
)


def first_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review group with the smallest product and user."""
    return groups.first_group(_reviews(spark, data_dir))


ORDERED_SCAN_SQL = (
    "SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, user_name NULLS FIRST, "
    f"comment_time NULLS FIRST, comment_text NULLS FIRST) AS pos, {REVIEW_COLS_SQL} FROM reviews"
)


def ordered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews in key order with their 1-based position."""
    return order.ordered_scan(_reviews(spark, data_dir))


HOT_KEYS_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, product_id) AS INTEGER) AS rank, product_id, "
    "n_reviews, n_users, n_reviews / (SELECT count(*) FROM reviews)::DOUBLE AS share FROM "
    "(SELECT product_id, count(*) AS n_reviews, count(DISTINCT user_name) AS n_users FROM reviews "
    "GROUP BY product_id) ORDER BY n_reviews DESC, product_id LIMIT 20"
)


def hot_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with most reviews, with user counts and share of all rows."""
    return stats.hot_keys_report(_reviews(spark, data_dir), 20)


def approx_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per product."""
    return stats.approx_users_per_product(_reviews(spark, data_dir))


def approx_range_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated split points for 12 equal ranges by product then user."""
    return stats.approx_range_boundaries(_reviews(spark, data_dir), 12)


# ------------------------------------------------------------------ layouts


ALL_REVIEWS_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews"
CLUSTER_BY_PRODUCT_SQL = ALL_REVIEWS_SQL
CLUSTER_BY_USER_SQL = ALL_REVIEWS_SQL


def cluster_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews clustered by product, user and time, and read them back."""
    reviews = _reviews(spark, data_dir)
    return store.cluster_by_product(reviews, f"{run_folder(spark, 'by-product')}/reviews")


def cluster_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews clustered by user, product and time, and read them back."""
    reviews = _reviews(spark, data_dir)
    return store.cluster_by_user(reviews, f"{run_folder(spark, 'by-user')}/reviews")


REVIEWS_IN_PERIOD_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE {RANGE_2016_SQL}"


def reviews_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review of 2016, both ends included, read from a time-clustered copy.

    The product- and user-led copies sort time last, so a scan by time alone
    opens all of their files; the time-led copy lets the pushed time filter
    skip every file and row group outside the period.
    """
    reviews = _reviews(spark, data_dir)
    by_time = store.cluster_by_time(reviews, f"{run_folder(spark, 'by-time')}/reviews")
    return filters.filter_time_range(by_time, *params.YEAR_2016)


BUILD_REVIEW_STORE_SQL = (
    "SELECT DISTINCT user_name, product_id FROM reviews WHERE " + NONBLANK_SQL.format("user_name")
)


def build_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a store (both copies and the user index) and return its index."""
    built = store.build_review_store(_reviews(spark, data_dir), run_folder(spark, "store"))
    return store.open_store(spark, built.root).index()


# ------------------------------------------------------------------ filters

FILTER_PRODUCT_WIDTH_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE length(product_id) = 8"


def filter_product_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose product id is 8 characters wide."""
    return filters.filter_product_width(_reviews(spark, data_dir), 8)


FILTER_NONBLANK_KEY_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE " + NONBLANK_SQL.format("user_name")


def filter_nonblank_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose user name is usable as an index key."""
    return filters.filter_nonblank_key(_reviews(spark, data_dir))


FILTER_TIME_RANGE_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE {RANGE_2016_SQL}"


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews written in 2016, both ends included."""
    return filters.filter_time_range(_reviews(spark, data_dir), *params.YEAR_2016)


FILTER_TEXT_CONTAINS_SQL = "SELECT user_name, product_id FROM reviews WHERE contains(comment_text, '很好')"


def filter_text_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product of every review whose text contains 很好 ("very good")."""
    return filters.filter_text_contains(_reviews(spark, data_dir), "很好")


EMIT_RESULTS_SQL = (
    f"SELECT line FROM (SELECT {PAYLOAD_SQL} AS line FROM reviews) WHERE line IS NOT NULL AND length(line) > 0"
)


def emit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every review as a ``time,text`` line and return the lines."""
    reviews = _reviews(spark, data_dir)
    return sinks.emit_results(reviews, f"{run_folder(spark, 'emit')}/lines")


# ------------------------------------------------------------------ lookups

LOOKUP_PAIR_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id = {TOP_PRODUCT_SQL} "
    f"AND user_name = {TOP_USER_OF_TOP_PRODUCT_SQL} AND " + NONBLANK_SQL.format(TOP_USER_OF_TOP_PRODUCT_SQL)
)


def lookup_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews of the busiest product by its most frequent user."""
    reviews = _reviews(spark, data_dir)
    product, user = params.top_pair(reviews)
    return lookup.lookup_pair(reviews, product, user)


LOOKUP_PAIR_IN_RANGE_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id = {TOP_PRODUCT_SQL} "
    f"AND user_name = {TOP_USER_OF_TOP_PRODUCT_SQL} AND {RANGE_2016_SQL}"
)
LOOKUP_USER_FIRST_IN_RANGE_SQL = LOOKUP_PAIR_IN_RANGE_SQL


def lookup_pair_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pair's reviews written in 2016."""
    reviews = _reviews(spark, data_dir)
    product, user = params.top_pair(reviews)
    return lookup.lookup_pair_in_range(reviews, product, user, *params.YEAR_2016)


def lookup_user_first_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair-in-range lookup read through a freshly written user-first layout."""
    reviews = _reviews(spark, data_dir)
    product, user = params.top_pair(reviews)
    by_user = store.cluster_by_user(reviews, f"{run_folder(spark, 'by-user')}/reviews")
    return lookup.lookup_user_first_in_range(by_user, user, product, *params.YEAR_2016)


LOOKUP_PRODUCT_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id = {TOP_PRODUCT_SQL}"


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews of the busiest product."""
    reviews = _reviews(spark, data_dir)
    return lookup.lookup_product(reviews, params.top_value(reviews, "product_id"))


LOOKUP_PRODUCTS_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id IN ({TOP3_PRODUCTS_SQL})"


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews of the three busiest products (plus an absent and a repeated id)."""
    reviews = _reviews(spark, data_dir)
    return lookup.lookup_products(reviews, params.product_probe_list(reviews))


LOOKUP_PRODUCTS_IN_RANGE_SQL = LOOKUP_PRODUCTS_SQL + f" AND {RANGE_2016_SQL}"


def lookup_products_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the three busiest products written in 2016: the flagship search."""
    reviews = _reviews(spark, data_dir)
    return lookup.lookup_products_in_range(reviews, params.product_probe_list(reviews), *params.YEAR_2016)


LOOKUP_USER_IN_RANGE_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE user_name = {TOP_USER_SQL} AND {RANGE_2016_SQL}"
)


def lookup_user_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent user's reviews of all products written in 2016."""
    reviews = _reviews(spark, data_dir)
    return lookup.lookup_user_in_range(reviews, params.top_value(reviews, "user_name"), *params.YEAR_2016)


LOOKUP_USERS_SQL = f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE user_name IN ({TOP3_USERS_SQL})"


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews by the three most frequent users (plus an absent and a repeated name)."""
    reviews = _reviews(spark, data_dir)
    return lookup.lookup_users(reviews, params.user_probe_list(reviews))


LOOKUP_USERS_IN_RANGE_SQL = LOOKUP_USERS_SQL + f" AND {RANGE_2016_SQL}"


def lookup_users_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by the three most frequent users written in 2016."""
    reviews = _reviews(spark, data_dir)
    return lookup.lookup_users_in_range(reviews, params.user_probe_list(reviews), *params.YEAR_2016)


PRODUCTS_OF_USER_SQL = (
    f"SELECT DISTINCT user_name, product_id FROM reviews WHERE user_name = {TOP_USER_SQL} AND "
    + NONBLANK_SQL.format(TOP_USER_SQL)
)


def products_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the most frequent user, read from a freshly built user index."""
    reviews = _reviews(spark, data_dir)
    user = params.top_value(reviews, "user_name")
    path = f"{run_folder(spark, 'user-index')}/user_index"
    store.write_user_index(store.user_index_pairs(reviews), path)
    return lookup.products_of_user(spark.read.parquet(path), user)


LOOKUP_UNINDEXED_SQL = (
    f"SELECT product_id, user_name, list({TIME_TEXT_STRUCT_SQL} ORDER BY comment_time NULLS FIRST, "
    f"comment_text NULLS FIRST) AS reviews FROM reviews WHERE product_id = {TOP_PRODUCT_SQL} "
    f"AND user_name = {TOP_USER_OF_TOP_PRODUCT_SQL} GROUP BY product_id, user_name"
)


def lookup_unindexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest pair's review group found without any layout or index."""
    reviews = _reviews(spark, data_dir)
    product, user = params.top_pair(reviews)
    return lookup.lookup_unindexed(reviews, product, user)


SEARCH_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id IN (SELECT product_id FROM reviews "
    "GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 5) AND user_name IN (SELECT user_name "
    "FROM reviews WHERE user_name IS NOT NULL GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 20) "
    "AND comment_time >= TIMESTAMPTZ '2016-01-01 00:00:00+00'"
)


def search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the five busiest products by the 20 most frequent users since 2016."""
    reviews = _reviews(spark, data_dir)
    products = params.top_values(reviews, "product_id", 5)
    users = params.top_values(reviews, "user_name", 20)
    return lookup.search(reviews, products=products, users=users, start=params.YEAR_2016[0])


UNION_HITS_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id = {TOP_PRODUCT_SQL} UNION ALL "
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE user_name = {TOP_USER_SQL}"
)


def union_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest product's reviews followed by the most frequent user's, duplicates kept."""
    reviews = _reviews(spark, data_dir)
    product = params.top_value(reviews, "product_id")
    user = params.top_value(reviews, "user_name")
    return sets.union_hits(lookup.search(reviews, products=[product]), lookup.search(reviews, users=[user]))


UNION_DISTINCT_KEYS_SQL = (
    f"SELECT product_id, user_name FROM reviews WHERE user_name IN ({TOP3_USERS_SQL}) UNION "
    f"SELECT product_id, user_name FROM reviews WHERE product_id = {TOP_PRODUCT_SQL} AND "
    + NONBLANK_SQL.format("user_name")
)


def union_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the three most frequent users merged with the busiest product's pairs."""
    reviews = _reviews(spark, data_dir)
    users = params.top_values(reviews, "user_name", 3)
    product = params.top_value(reviews, "product_id")
    by_users = reviews.where(F.col("user_name").isin(users)).select("product_id", "user_name")
    by_product = reviews.where((F.col("product_id") == F.lit(product)) & is_nonblank(F.col("user_name")))
    return sets.union_distinct_keys(by_users, by_product.select("product_id", "user_name"))


JOIN_USER_INDEX_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE user_name IN ({TOP3_USERS_SQL}) AND "
    + NONBLANK_SQL.format("user_name")
)


def join_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews fetched through the user index postings of the three most frequent users."""
    reviews = _reviews(spark, data_dir)
    users = params.top_values(reviews, "user_name", 3)
    postings = store.user_index_pairs(reviews).where(F.col("user_name").isin(users))
    return _join_user_index(reviews, postings)


JOIN_PROBE_KEYS_SQL = (
    f"SELECT {REVIEW_COLS_SQL} FROM reviews WHERE product_id IN (SELECT trim(k, ' ') FROM "
    "(SELECT unnest(string_split(products, ',')) AS k FROM lookup_requests WHERE products IS NOT NULL) "
    "WHERE trim(k, ' ') <> '')"
)


def join_probe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of every product named in the request table's product lists."""
    reviews = _reviews(spark, data_dir)
    return _join_probe_keys(reviews, read_requests(spark, data_dir), "product_id", "products")


BATCH_SEARCH_REQUESTS_SQL = (
    "WITH req AS (SELECT request_id, "
    "CASE WHEN products IS NULL THEN NULL ELSE list_filter(list_transform(string_split(products, ','), "
    "lambda x: trim(x, ' ')), lambda x: x <> '') END AS ps, "
    "CASE WHEN users IS NULL THEN NULL ELSE list_filter(list_transform(string_split(users, ','), "
    "lambda x: trim(x, ' ')), lambda x: x <> '') END AS us, range_start, range_end FROM lookup_requests) "
    "SELECT q.request_id, r.product_id, r.user_name, r.comment_time, r.comment_text FROM req q JOIN reviews r "
    "ON (q.ps IS NULL OR list_contains(q.ps, r.product_id)) "
    "AND (q.us IS NULL OR coalesce(list_contains(q.us, r.user_name), false)) "
    "AND (q.range_start IS NULL OR r.comment_time >= q.range_start) "
    "AND (q.range_end IS NULL OR r.comment_time <= q.range_end)"
)


def batch_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every request of the request table, grouped by request id."""
    reviews = _reviews(spark, data_dir)
    parsed = batch.parse_requests(read_requests(spark, data_dir)).checkpoint(eager=True)
    return batch.batch_search(reviews, parsed)


REQUEST_HIT_COUNTS_SQL = (
    "WITH hits AS (" + BATCH_SEARCH_REQUESTS_SQL + ") SELECT q.request_id, count(h.request_id) AS n_reviews, "
    "count(DISTINCT h.product_id) AS n_products, count(DISTINCT h.user_name) AS n_users "
    "FROM lookup_requests q LEFT JOIN hits h ON q.request_id = h.request_id GROUP BY q.request_id"
)


def request_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request of the request table: matching reviews, products and users (zeros included)."""
    reviews = _reviews(spark, data_dir)
    parsed = batch.parse_requests(read_requests(spark, data_dir)).checkpoint(eager=True)
    return batch.count_hits(reviews, parsed)


DUPLICATE_REVIEWS_REPORT_SQL = (
    "SELECT product_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct, sum(n - 1)::BIGINT AS n_repeated "
    "FROM (SELECT product_id, user_name, comment_time, comment_text, count(*) AS n FROM reviews "
    "GROUP BY ALL) GROUP BY product_id"
)


def duplicate_reviews_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, review rows, distinct rows and repeated copies."""
    return quality.duplicate_reviews_report(_reviews(spark, data_dir))


COPIED_TEXTS_REPORT_SQL = (
    "SELECT comment_text, count(*) AS n_reviews, count(DISTINCT user_name) AS n_users, "
    "count(DISTINCT product_id) AS n_products, min(comment_time) AS first_time, max(comment_time) AS last_time "
    "FROM reviews WHERE comment_text IS NOT NULL GROUP BY comment_text HAVING count(DISTINCT user_name) >= 2"
)


def copied_texts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts posted under several user names, to find copied reviews."""
    return quality.copied_texts_report(_reviews(spark, data_dir))


PAGE_PRODUCT_REVIEWS_SQL = (
    "WITH placed AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY user_name NULLS FIRST, "
    "comment_time NULLS FIRST, comment_text NULLS FIRST) AS n FROM reviews) "
    "SELECT product_id, (n - 1) // 100 + 1 AS page, list({'user_name': user_name, 'comment_time': comment_time, "
    "'comment_text': comment_text} ORDER BY n) AS reviews FROM placed GROUP BY ALL"
)


def page_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's reviews in numbered pages of 100."""
    return groups.page_by_product(_reviews(spark, data_dir))


PACKED_REVIEWS_IN_RANGE_SQL = (
    "WITH pieces AS (" + EXPLODE_PACKED_SQL + "), timed AS (SELECT product_id, user_name, timezone('UTC', try_strptime("
    r"regexp_replace(split_part(payload, ',', 1), '[\t\n\x0B\f\r]', ' '), '%Y-%m-%d %H:%M:%S')) AS comment_time, "
    f"substr(payload, strpos(payload, ',') + 1) AS comment_text FROM pieces) SELECT {REVIEW_COLS_SQL} FROM timed WHERE {RANGE_2016_SQL}"
)


def packed_reviews_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of 2016 found inside the packed strings of all pairs."""
    packed = groups.pack_in_pages(_reviews(spark, data_dir))
    return filters.filter_time_range(_unpack_payload(_explode_packed(packed)), *params.YEAR_2016)

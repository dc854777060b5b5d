"""Reports and jobs over a wide-column review table.

Each function takes a session and the folder holding ``review_cells.parquet``
(and ``reviews.parquet`` for the reconciliation). The jobs first make sure
the source table exists in the session catalog, registering the folder's
cells under a name derived from its path, and then scan it.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope import schema as S
from revscope.functions.cells import decode_cells as _decode_cells
from revscope.functions.cells import utf8_text
from revscope.functions.keys import split_key as _split_key
from revscope.operators import batch, wide
from revscope.plans import params, sinks, store
from revscope.session import prepare, run_folder, written_once
from revscope.sources.tables import read_cells, read_requests, read_reviews, table_path
from revscope.sources.wide import ensure_table as _ensure_table
from revscope.sources.wide import register_table, scan_wide_table as _scan_wide_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_cells(spark, data_dir)


def source_table_name(data_dir: str) -> str:
    """Catalog name under which a folder's cell table is registered."""
    return "review_cells_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _source_table(spark: SparkSession, data_dir: str) -> str:
    prepare(spark)
    name = source_table_name(data_dir)
    register_table(spark, name, table_path(data_dir, "review_cells"))
    return name


def _wide_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.wide_to_comments(_cells(spark, data_dir))


def decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with its key, qualifier and value decoded to text."""
    return _decode_cells(_cells(spark, data_dir))


def split_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and user recovered from each distinct row key, assuming 8-wide products."""
    keys = wide.list_row_keys(_cells(spark, data_dir))
    return _split_key(keys, "row_key", 8)


def list_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key of the wide table once."""
    return wide.list_row_keys(_cells(spark, data_dir))


def wide_column_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest ``user:u1`` value of every row."""
    return wide.wide_column_value(_cells(spark, data_dir), "user", b"u1")


def wide_to_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows of every row key under its current user name."""
    return _wide_reviews(spark, data_dir)


SCAN_WIDE_TABLE_SQL = "SELECT row_key, family, qualifier, version, value FROM review_cells"
ENSURE_TABLE_SQL = SCAN_WIDE_TABLE_SQL


def scan_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell version of the registered wide table, unchanged."""
    return _scan_wide_table(spark, table=_source_table(spark, data_dir))


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure the existing source table and a missing one; the rows of both afterwards."""
    existing = _ensure_table(spark, _source_table(spark, data_dir), S.CELLS)
    fresh_name = "review_cells_new_" + uuid.uuid4().hex[:12]
    fresh = _ensure_table(spark, fresh_name, S.CELLS, location=f"{run_folder(spark, 'tables')}/{fresh_name}")
    return existing.select(*S.CELL_COLUMNS).unionByName(fresh.select(*S.CELL_COLUMNS))


def index_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide reviews clustered by row key and read them back."""
    return store.index_wide_rows(_wide_reviews(spark, data_dir), f"{run_folder(spark, 'wide-index')}/reviews")


def lookup_wide_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide reviews under the row key holding most review cells."""
    layout = index_wide_rows(spark, data_dir)
    return wide.lookup_wide_row(layout, params.top_value(layout, "row_key"), prefix=False)


def lookup_wide_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide reviews of the three user names with most review cells, and one absent name."""
    layout = index_wide_rows(spark, data_dir)
    users = params.top_values(layout, "user_name", 3) + [params.ABSENT_USER]
    return wide.lookup_wide_users(layout, users)


def wide_text_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts per packed key on the typed side and on the wide side."""
    return wide.reconcile_counts(read_reviews(spark, data_dir), _wide_reviews(spark, data_dir))


def _scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_wide_table(spark, table=_source_table(spark, data_dir))


def wide_table_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay wide reviews out by row key, then fetch every key under the busiest product prefix."""
    root = run_folder(spark, "wide-search-job")
    cells = _scan_source(spark, data_dir)
    layout = store.index_wide_rows(wide.wide_to_comments(cells), f"{root}/by_row_key")
    keys = cells.select(utf8_text(F.col("row_key")).alias("row_key")).distinct()
    prefixes = keys.select(F.substring("row_key", 1, 8).alias("prefix"))
    key = params.top_value(prefixes, "prefix", F.length("prefix") == 8)
    hits = wide.lookup_wide_row(layout, key, prefix=key is not None and len(key) == 8)
    return sinks.emit_rows(hits, f"{root}/out")


def wide_table_key_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every cell and list each row key with its user and review count."""
    return wide.wide_key_summary(_scan_source(spark, data_dir))


def wide_table_packed_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each row key's review texts into one string, written clustered by row key."""
    root = run_folder(spark, "wide-packed-job")
    packed = wide.pack_wide_rows(wide.wide_to_comments(_scan_source(spark, data_dir)))
    path = f"{root}/packed"
    store.write_clustered(packed, path, ["row_key"])
    return spark.read.parquet(path)


def export_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reviews with a user and a text as wide cells, those with a shared row key to a table of their own."""
    prepare(spark)
    root = run_folder(spark, "wide-export")
    exported, aside = wide.exportable(read_reviews(spark, data_dir))
    aside.write.parquet(f"{root}/shared_keys")
    wide.reviews_to_cells(exported, time.time_ns() // 1_000_000).write.parquet(f"{root}/cells")
    return spark.read.schema(S.CELLS).parquet(f"{root}/cells")


def publish_wide_reviews(wide_reviews: DataFrame, root: str) -> wide.WideStore:
    """Write wide-table reviews once led by product and once led by user."""
    spark = wide_reviews.sparkSession
    rows = written_once(wide.as_reviews(wide_reviews), "wide-reviews")
    for name, keys in (("by_product", ["product_id", "user_name"]), ("by_user", ["user_name", "product_id"])):
        store.write_clustered(rows, f"{root}/{name}", keys)
    return wide.WideStore(*(spark.read.schema(rows.schema).parquet(f"{root}/{name}") for name in ("by_product", "by_user")))


def wide_request_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide reviews, then answer every request of the request table from them."""
    published = publish_wide_reviews(_wide_reviews(spark, data_dir), run_folder(spark, "wide-store"))
    no_time = {name: F.lit(None).cast("timestamp") for name in ("range_start", "range_end")}
    requests = written_once(batch.parse_requests(read_requests(spark, data_dir)).withColumns(no_time), "wide-requests")
    return batch.batch_matches(published, requests).select("request_id", "comment_text.row_key", "user_name", "comment_text.version", "comment_text.comment_text")

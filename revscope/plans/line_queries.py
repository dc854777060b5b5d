"""Reports over raw review lines: splitting, time parsing, ingest and maintenance.

Each function takes a session and the folder holding ``review_lines.parquet``
(plus ``reviews.parquet`` where an existing store is extended) and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.text import parse_time as _parse_time
from revscope.operators import filters, quality
from revscope.plans import maintenance
from revscope.plans.review_queries import NONBLANK_SQL
from revscope.plans.store import user_index_pairs
from revscope.session import prepare, run_folder, written_once
from revscope.sources import lines as L
from revscope.sources.tables import read_lines, read_reviews
from revscope.sources.text import select_by_glob

# Every line split by the ingest rule: one final CR, then trailing tabs, go.
LINE_FIELDS_SQL = (
    "line_fields AS (SELECT line_id, source_file, line_no, line, "
    r"string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f "
    "FROM review_lines)"
)
# Review time of a field: strict yyyy-M-d HH:mm:ss, read as UTC.
TIME_OF_SQL = (
    r"CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN timezone('UTC', try_strptime({0}, '%Y-%m-%d %H:%M:%S')) END"
)
# Accepted lines: exactly four fields, time parsed (null when invalid).
ACCEPTED_SQL = (
    "WITH " + LINE_FIELDS_SQL + ", accepted AS (SELECT line_id, source_file, f[1] AS product_id, "
    "f[2] AS user_name, f[3] AS time_text, f[4] AS comment_text, "
    + TIME_OF_SQL.format("f[3]")
    + " AS comment_time FROM line_fields WHERE len(f) = 4) "
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_lines(spark, data_dir)


FILTER_WELL_FORMED_SQL = "WITH " + LINE_FIELDS_SQL + " SELECT line_id, line FROM line_fields WHERE len(f) = 4"


def filter_well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that give exactly four fields, unchanged."""
    return L.filter_well_formed(_lines(spark, data_dir)).select("line_id", "line")


SPLIT_REVIEW_LINES_SQL = ACCEPTED_SQL + "SELECT line_id, product_id, user_name, time_text, comment_text FROM accepted"


def split_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four verbatim text fields of every well-formed line."""
    return L.split_review_lines(_lines(spark, data_dir))


PARSE_TIME_SQL = (
    ACCEPTED_SQL + "SELECT line_id, time_text, comment_time, epoch_ms(comment_time) AS epoch_ms FROM accepted"
)


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-formed line's time text, its UTC instant and epoch milliseconds."""
    fields = L.split_review_lines(_lines(spark, data_dir)).select("line_id", "time_text")
    return _parse_time(fields, "time_text").select("line_id", "time_text", "comment_time", "epoch_ms")


FILTER_TIME_SHAPE_SQL = (
    ACCEPTED_SQL + "SELECT line_id, time_text FROM accepted WHERE regexp_full_match(time_text, "
    r"'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\x0B\f\r][0-9]{2}:[0-9]{2}:[0-9]{2}')"
)


def filter_time_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines whose time text has the date-time shape."""
    return filters.filter_time_shape(_lines(spark, data_dir))


SCAN_TEXT_GLOB_SQL = (
    "SELECT line_id, source_file, line_no, line FROM review_lines "
    r"WHERE regexp_full_match(source_file, 'reviews/[^/]*/[^/]*\.txt')"
)


def scan_text_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the month-folder files matching ``reviews/*/*.txt``."""
    lines = select_by_glob(_lines(spark, data_dir), "reviews/*/*.txt")
    return lines.select("line_id", "source_file", "line_no", "line")


INGEST_REVIEW_FILES_SQL = (
    ACCEPTED_SQL + "SELECT line_id, product_id, user_name, comment_time, comment_text FROM accepted"
)


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every line into a typed review table and read the table back."""
    path = f"{run_folder(spark, 'ingest')}/reviews"
    L.ingest_lines(_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


QUARANTINE_BAD_LINES_SQL = (
    "WITH " + LINE_FIELDS_SQL + " SELECT line_id, source_file, line_no, line, "
    "CASE WHEN len(f) <> 4 THEN 'field_count' ELSE 'bad_time' END AS reason FROM line_fields "
    "WHERE len(f) <> 4 OR (" + TIME_OF_SQL.format("f[3]") + ") IS NULL"
)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside lines that cannot become valid reviews, with the reason."""
    root = run_folder(spark, "quarantine")
    return maintenance.quarantine_bad_lines(_lines(spark, data_dir), f"{root}/quarantine", f"{root}/reviews")


APPEND_REVIEW_FILES_SQL = (
    ACCEPTED_SQL + "SELECT product_id, user_name, comment_time, comment_text FROM reviews UNION ALL "
    "SELECT product_id, user_name, comment_time, comment_text FROM accepted"
)


def append_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a store from the typed reviews, then append every delivered file once."""
    lines = _lines(spark, data_dir)
    ledger_store = maintenance.ReviewLedgerStore(spark, run_folder(spark, "append-store"))
    ledger_store.create(read_reviews(spark, data_dir))
    return ledger_store.append_files(lines)


MERGE_USER_INDEX_SQL = (
    ACCEPTED_SQL + "SELECT DISTINCT user_name, product_id FROM (SELECT user_name, product_id FROM reviews "
    "UNION ALL SELECT user_name, product_id FROM accepted) WHERE " + NONBLANK_SQL.format("user_name")
)


def merge_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the typed reviews' pairs, then merge in the pairs of the delivered lines."""
    lines = _lines(spark, data_dir)
    index = maintenance.VersionedIndex(spark, f"{run_folder(spark, 'user-index')}/user_index")
    index.merge(user_index_pairs(read_reviews(spark, data_dir)))
    return index.merge(user_index_pairs(L.accepted_reviews(lines)))


LATE_LINES_REPORT_SQL = (
    "WITH timed AS (SELECT l.landed_at, a.comment_time, "
    "epoch_us(l.landed_at) - epoch_us(a.comment_time) AS delay FROM review_lines l JOIN ("
    + ACCEPTED_SQL
    + "SELECT line_id, comment_time FROM accepted) a USING (line_id) WHERE a.comment_time IS NOT NULL) "
    "SELECT strftime(comment_time AT TIME ZONE 'UTC', '%Y-%m') AS review_month, count(*) AS n_lines, "
    "count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_30d, "
    "count(*) FILTER (WHERE delay > 90 * 86400000000) AS late_90d, "
    "count(*) FILTER (WHERE delay > 365 * 86400000000) AS late_365d, "
    "max(floor(delay / 86400000000))::BIGINT AS max_delay_days FROM timed GROUP BY review_month"
)


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review month, accepted lines and how many landed 30, 90 and 365 days late."""
    return quality.late_lines_report(_lines(spark, data_dir))


RESENT_OVERLAP_REPORT_SQL = (
    "WITH resent AS (SELECT line_id, source_file, 'reviews/' || substr(source_file, 16) AS original_file, line "
    "FROM review_lines WHERE starts_with(source_file, 'reviews/resent/')), "
    "originals AS (SELECT DISTINCT source_file AS original_file, line FROM review_lines "
    "WHERE NOT starts_with(source_file, 'reviews/resent/')) "
    "SELECT r.source_file, r.original_file, count(*) AS n_lines, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM originals o WHERE o.original_file = r.original_file "
    "AND o.line = r.line)) AS n_matching FROM resent r GROUP BY r.source_file, r.original_file"
)


def resent_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-delivered file, its lines and how many repeat a line of the original delivery."""
    return quality.resent_overlap_report(_lines(spark, data_dir))


REPLACE_RESENT_FILES_SQL = (
    ACCEPTED_SQL + ", named AS (SELECT DISTINCT source_file, landed_at, starts_with(source_file, 'reviews/resent/') AS again, "
    "regexp_replace(source_file, '^reviews/resent/', 'reviews/') AS file FROM review_lines), "
    "newest AS (SELECT file, source_file FROM named QUALIFY row_number() OVER (PARTITION BY file ORDER BY landed_at DESC, again DESC) = 1) "
    "SELECT line_id, file, product_id, user_name, comment_time, comment_text FROM accepted JOIN newest USING (source_file)"
)


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed reviews of each file's newest delivery, written as a table."""
    newest = L.newest_deliveries(_lines(spark, data_dir))
    reviews = L.ingest_lines(newest.select(F.struct("line_id", "file").alias("line_id"), "line"))
    return written_once(reviews.select("line_id.line_id", "line_id.file", "product_id", "user_name", "comment_time", "comment_text"), "newest-reviews")

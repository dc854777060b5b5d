"""Schemas of the tables revscope reads and writes."""

from pyspark.sql import types as T

# Typed reviews: the logical table every lookup runs against.
REVIEWS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("comment_time", T.TimestampType()),
        T.StructField("comment_text", T.StringType()),
    ]
)
REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]

# Raw text lines of delivered review files.
LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Wide-column table export, one row per cell version.
CELLS = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("version", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)
CELL_COLUMNS = [f.name for f in CELLS.fields]

# Batch of search requests.
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("products", T.StringType()),
        T.StructField("users", T.StringType()),
        T.StructField("range_start", T.TimestampType()),
        T.StructField("range_end", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Reviews recovered from wide cells: no review time exists in that source.
WIDE_REVIEWS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("comment_text", T.StringType()),
    ]
)

# The user-to-product index.
USER_INDEX = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
    ]
)

"""Ingest of raw review lines.

A review line holds four tab-separated fields, with no header and no quoting:
product id, user name, review time text and review text. Ingest drops one
final carriage return, then trailing tabs, then splits on every tab; only
lines that give exactly four fields are reviews. Fields are kept verbatim.
Because trailing tabs are removed before splitting, a line whose text is
empty gives three fields and is dropped, while extra tabs after a text are
harmless and an empty user field is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import parse_review_time

FIELD_COUNT = 4


def line_fields(line: Column) -> Column:
    """The tab-separated fields of a raw line after the end-of-line clean-up.

    Built-in trims instead of regular expressions keep this cheap: it runs
    once per delivered line.
    """
    without_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.split(F.rtrim(without_cr, F.lit("\t")), "\t", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, i)


def is_well_formed(line: Column) -> Column:
    return F.size(line_fields(line)) == FIELD_COUNT


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Keep the lines that give exactly four fields, unchanged."""
    return lines.where(is_well_formed(F.col("line")))


def split_review_lines(lines: DataFrame) -> DataFrame:
    """The four positional fields of each well-formed line, as text."""
    fields = lines.select("line_id", line_fields(F.col("line")).alias("f"))
    return fields.where(F.size("f") == FIELD_COUNT).select(
        "line_id",
        field(F.col("f"), 0).alias("product_id"),
        field(F.col("f"), 1).alias("user_name"),
        field(F.col("f"), 2).alias("time_text"),
        field(F.col("f"), 3).alias("comment_text"),
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed reviews from raw lines: line_id, the fields, and a UTC review time.

    Time text that is not a real yyyy-M-d HH:mm:ss instant becomes a null
    time; the review is still kept.
    """
    return split_review_lines(lines).select(
        "line_id",
        "product_id",
        "user_name",
        parse_review_time(F.col("time_text")).alias("comment_time"),
        "comment_text",
    )


def accepted_reviews(lines: DataFrame) -> DataFrame:
    """Typed reviews in the four review columns, without the line id."""
    return ingest_lines(lines).drop("line_id")


def rejection_reason():
    """Why ``line`` cannot become a valid review, or null."""
    f = line_fields(F.col("line"))
    return (
        F.when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
        .when(parse_review_time(field(f, 2)).isNull(), F.lit("bad_time"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each raw line with the reason it cannot become a valid review, or null.

    ``field_count`` when the line does not give four fields, ``bad_time``
    when its time text is not a valid instant.
    """
    return lines.select("line_id", "source_file", "line_no", "line", rejection_reason().alias("reason"))


RESENT = "reviews/resent/"


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's newest delivery, with ``file``, the path of the original delivery.

    A source file below ``reviews/resent/`` delivers the file without that ``resent/``
    again. The delivery that landed last counts as a whole, the repeated one if both landed at once.
    """
    again = F.col("source_file").startswith(RESENT)
    named = lines.withColumn("file", F.when(again, F.concat(F.lit("reviews/"), F.substring("source_file", len(RESENT) + 1, 2**31 - 1))).otherwise(F.col("source_file")))
    deliveries = named.groupBy("file", "source_file").agg(F.max("landed_at").alias("landed"))
    newest = deliveries.groupBy("file").agg(F.max_by("source_file", F.struct("landed", F.col("source_file").startswith(RESENT))).alias("source_file"))
    return named.join(newest, ["file", "source_file"], "left_semi")

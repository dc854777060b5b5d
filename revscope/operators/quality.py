"""Delivery-quality reports over raw review lines.

Files arrive months after the reviews they hold, and some are delivered
again under ``reviews/resent/``. These reports size both effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import parse_review_time
from revscope.operators.joins import bounded_broadcast
from revscope.sources.lines import FIELD_COUNT, field, line_fields

RESENT_MARK = "reviews/resent/"


def late_lines_report(lines: DataFrame, thresholds_days: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Per month of review time: accepted lines and how many landed late.

    A line is late by ``d`` days when ``landed_at`` is more than ``d`` days
    after its review time. Lines without a valid time are not counted. The
    grouping key has few values and every task pre-aggregates, so the
    shuffle carries a handful of rows per task.
    """
    fields = lines.select("landed_at", line_fields(F.col("line")).alias("f")).where(F.size("f") == FIELD_COUNT)
    timed = fields.select("landed_at", parse_review_time(field(F.col("f"), 2)).alias("comment_time")).where(
        F.col("comment_time").isNotNull()
    )
    delay = F.unix_micros("landed_at") - F.unix_micros("comment_time")
    day = 86_400_000_000
    counts = [
        F.count(F.when(delay > F.lit(d * day), 1)).alias(f"late_{d}d") for d in thresholds_days
    ]
    return timed.groupBy(F.date_format("comment_time", "yyyy-MM").alias("review_month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        *counts,
        F.max(F.floor(delay / F.lit(day))).cast("long").alias("max_delay_days"),
    )


def resent_overlap_report(lines: DataFrame) -> DataFrame:
    """Per re-delivered file: its lines and how many equal a line of the original file.

    The original of ``reviews/resent/<month>/<file>`` is ``reviews/<month>/<file>``.
    Only lines of files that were delivered again are compared.
    """
    resent = lines.where(F.col("source_file").startswith(RESENT_MARK)).select(
        "line_id",
        "source_file",
        F.concat(F.lit("reviews/"), F.expr(f"substr(source_file, {len(RESENT_MARK) + 1})")).alias("original_file"),
        "line",
    )
    again = bounded_broadcast(resent.select("original_file").distinct())
    originals = (
        lines.where(~F.col("source_file").startswith(RESENT_MARK))
        .select(F.col("source_file").alias("original_file"), "line")
        .join(again, "original_file", "left_semi")
        .distinct()
        .withColumn("matched", F.lit(1))
    )
    # Originals are distinct on (file, line), so the left join keeps each resent line once.
    return (
        resent.join(originals, ["original_file", "line"], "left")
        .groupBy("source_file", "original_file")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count("matched").alias("n_matching"))
    )


def duplicate_reviews_report(reviews: DataFrame) -> DataFrame:
    """Per product: review rows, distinct rows, and rows that repeat an earlier identical row.

    Rows are first counted per identical row (partial-aggregated per task),
    so a product made mostly of copies costs one row per distinct review.
    """
    copies = reviews.groupBy("product_id", "user_name", "comment_time", "comment_text").agg(
        F.count(F.lit(1)).alias("n")
    )
    return copies.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.sum(F.col("n") - 1).cast("long").alias("n_repeated"),
    )


def copied_texts_report(reviews: DataFrame) -> DataFrame:
    """Texts posted under two or more user names, with their spread over users, products and time.

    Rows are first counted per text, user and product, so a text that very many
    rows share is grouped in parts. Null names count as rows but not as users.
    """
    posts = reviews.where(F.col("comment_text").isNotNull()).groupBy("comment_text", "user_name", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("comment_time").alias("first_time"), F.max("comment_time").alias("last_time")
    )
    return posts.groupBy("comment_text").agg(
        F.sum("n").alias("n_reviews"),
        F.countDistinct("user_name").alias("n_users"),
        F.countDistinct("product_id").alias("n_products"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ).where("n_users >= 2")

"""Row filters over typed reviews and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.keys import PRODUCT_WIDTH
from revscope.functions.text import as_instant, has_time_shape, is_nonblank
from revscope.sources.lines import split_review_lines


def filter_product_width(reviews: DataFrame, width: int = PRODUCT_WIDTH) -> DataFrame:
    """Reviews whose product id is exactly ``width`` characters long."""
    return reviews.where(F.length("product_id") == width)


def filter_nonblank_key(df: DataFrame, col: str = "user_name") -> DataFrame:
    """Rows whose key holds a non-blank character; null, empty and blank keys go."""
    return df.where(is_nonblank(F.col(col)))


def time_range_condition(start=None, end=None, col: str = "comment_time"):
    """Inclusive range on a time column; None leaves that side open."""
    start, end = as_instant(start), as_instant(end)
    if start is not None and end is not None and start > end:
        return F.lit(False)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return cond


def filter_time_range(reviews: DataFrame, start=None, end=None) -> DataFrame:
    """Reviews with start <= comment_time <= end; null times never match a bound."""
    return reviews.where(time_range_condition(start, end))


def filter_time_shape(lines: DataFrame) -> DataFrame:
    """Well-formed raw lines whose time field has the date-time shape."""
    fields = split_review_lines(lines)
    return fields.where(has_time_shape(F.col("time_text"))).select("line_id", "time_text")


def filter_text_contains(reviews: DataFrame, phrase: str) -> DataFrame:
    """User and product of every review whose text contains the literal phrase."""
    return reviews.where(F.col("comment_text").contains(F.lit(phrase))).select("user_name", "product_id")

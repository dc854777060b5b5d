"""Predicates and parsers for review fields.

All of these return Spark Columns, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blank in a key: Unicode space separators except
# the no-break spaces, U+0009..U+000D, U+001C..U+001F, U+2028 and U+2029.
# This is Java's Character.isWhitespace, which ``\p{javaWhitespace}`` matches.
BLANK_CHARS = frozenset(
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)

# Expected shape of review time text: four digits, '-', one or two digits,
# '-', one or two digits, one whitespace character, then HH:mm:ss.
TIME_SHAPE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\x0B\f\r][0-9]{2}:[0-9]{2}:[0-9]{2}"

# Text accepted as a review time: yyyy-M-d HH:mm:ss with a single space.
TIME_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Output format of review times.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_nonblank(col: Column) -> Column:
    """True when the value holds at least one non-blank character; null stays null."""
    return col.rlike(r"\P{javaWhitespace}")


def is_blank_value(value: str | None) -> bool:
    """Python form of the blank rule, for probe parameters."""
    return value is None or all(ch in BLANK_CHARS for ch in value)


def has_time_shape(col: Column) -> Column:
    """Whole-value match of the time shape; the calendar is not checked."""
    return col.rlike(r"\A" + TIME_SHAPE + r"\z")


def parse_review_time(col: Column) -> Column:
    """Parse yyyy-M-d HH:mm:ss text as a UTC instant; anything else gives null.

    The offset is appended so the result does not depend on the session zone,
    and ``try_to_timestamp`` rejects impossible dates such as 2016-02-30.
    """
    parsed = F.try_to_timestamp(F.concat(col, F.lit("+00:00")), F.lit("yyyy-M-d HH:mm:ssXXX"))
    return F.when(col.rlike(TIME_TEXT), parsed)


def parse_time(df, col: str = "time_text"):
    """Add ``comment_time`` (UTC) and ``epoch_ms`` parsed from a time-text column."""
    parsed = parse_review_time(F.col(col))
    return df.withColumn("comment_time", parsed).withColumn("epoch_ms", F.unix_millis(F.col("comment_time")))


def format_review_time(col: Column) -> Column:
    """Render a timestamp as yyyy-MM-dd HH:mm:ss in the session zone (UTC in jobs)."""
    return F.date_format(col, TIME_FORMAT)


def as_instant(value) -> datetime | None:
    """Turn a bound given as text or datetime into an aware UTC datetime.

    Text and naive datetimes are read as UTC.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)

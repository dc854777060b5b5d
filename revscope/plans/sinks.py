"""Text output of lookup results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.payload import payload
from revscope.session import prepare, written_once


def result_lines(hits: DataFrame, sep: str = ",") -> DataFrame:
    """One ``time,text`` line per review; null or empty lines are left out."""
    line = payload(F.col("comment_time"), F.col("comment_text"), sep)
    return hits.select(line.alias("line")).where(F.col("line").isNotNull() & (F.length("line") > 0))


def emit_results(hits: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write result lines as UTF-8 text files under ``path``; return the lines."""
    prepare(hits.sparkSession)
    lines = written_once(result_lines(hits, sep), "result-lines")
    lines.write.mode("errorifexists").text(path)
    return lines


def emit_reviews(hits: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write reviews as result lines under ``path``; return the reviews, which are looked up once."""
    prepare(hits.sparkSession)
    hits = written_once(hits, "hits")
    result_lines(hits, sep).write.mode("errorifexists").text(path)
    return hits


def emit_rows(df: DataFrame, path: str) -> DataFrame:
    """Write any result as tab-separated text lines, nested values as JSON; return the result, computed once."""
    prepare(df.sparkSession)
    df = written_once(df, "result-rows")
    rendered = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() in ("array", "struct", "map"):
            col = F.to_json(col)
        rendered.append(F.coalesce(col.cast("string"), F.lit("")))
    df.select(F.concat_ws("\t", *rendered).alias("line")).write.mode("errorifexists").text(path)
    return df

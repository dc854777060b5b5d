"""Structured Streaming jobs over landing folders of review lines and wide cells.

Delivered review lines land as Parquet files with the raw-line schema; cell
exports land as Parquet files with the cell schema. Every job keeps its
progress in a checkpoint folder, so stopping and restarting resumes
exactly: each landed file belongs to one committed micro-batch, and sinks
either keep a commit log (file sinks) or write per-batch folders that a
replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revscope import schema as S
from revscope.functions.text import is_nonblank
from revscope.operators import wide
from revscope.operators.filters import time_range_condition
from revscope.session import SESSION_CONF, prepare
from revscope.sources.lines import classify_lines, ingest_lines


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw review lines as files land, oldest files first."""
    reader = spark.readStream.schema(S.LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def cell_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Wide-table cells as export files land."""
    reader = spark.readStream.schema(S.CELLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _to_files(df: DataFrame, sink: str, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str, quarantine: str | None = None,
                 once: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append typed reviews (with line ids) to ``sink`` as lines land.

    With ``quarantine`` set, rejected lines and their reason go to their
    own file sink with its own checkpoint. ``once`` processes what has
    landed and stops; otherwise the query keeps running.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    prepare(spark)
    lines = line_stream(spark, landing, max_files_per_trigger)
    started = [_to_files(ingest_lines(lines), sink, checkpoint, once)]
    if quarantine:
        rejected = classify_lines(lines).where(F.col("reason").isNotNull())
        started.append(_to_files(rejected, quarantine, checkpoint.rstrip("/") + "-quarantine", once))
    return started


def start_product_watch(spark: SparkSession, landing: str, sink: str, checkpoint: str, products: Iterable[str],
                        start=None, end=None, once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Standing search: emit arriving reviews of watched products within a fixed range.

    No watermark applies: a line that lands long after its review time is
    still matched against the range.
    """
    prepare(spark)
    watched = sorted({p for p in products if p is not None})
    reviews = ingest_lines(line_stream(spark, landing, max_files_per_trigger)).drop("line_id")
    cond = (F.col("product_id").isin(watched) if watched else F.lit(False)) & time_range_condition(start, end)
    return _to_files(reviews.where(cond), sink, checkpoint, once)


def start_user_index(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                     once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the user index current: each new non-blank (user, product) pair is emitted once.

    The set of pairs seen so far is the streaming state; with the RocksDB
    state store provider it lives on local disk and in the checkpoint.
    """
    prepare(spark)
    pairs = (
        ingest_lines(line_stream(spark, landing, max_files_per_trigger))
        .where(is_nonblank(F.col("user_name")))
        .select("user_name", "product_id")
        .dropDuplicates(["user_name", "product_id"])
    )
    return _to_files(pairs, sink, checkpoint, once)


MONTHLY = "product_id string, month date, n_reviews bigint, latest_review timestamp, batch bigint"


def start_monthly_activity(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each product's review counts by month current, for ``monthly_activity`` to read.

    No watermark applies, so a line counts in the month it was written in however late it
    lands. The counts are the streaming state. Each micro-batch writes the months that it
    changed to a folder of its own, which a replay overwrites.
    """
    prepare(spark)
    reviews = ingest_lines(line_stream(spark, landing, max_files_per_trigger)).where(F.col("comment_time").isNotNull())
    counts = reviews.groupBy("product_id", F.trunc("comment_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.max("comment_time").alias("latest_review")
    )

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_activity(spark: SparkSession, sink: str) -> DataFrame:
    """The current counts: of each product and month, what the latest micro-batch wrote."""
    latest = F.max_by(F.struct("n_reviews", "latest_review"), "batch").alias("x")
    return spark.read.schema(MONTHLY).parquet(sink).groupBy("product_id", "month").agg(latest).select("product_id", "month", "x.*")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
WIDE_ROWS = "row_key binary, user_value binary, named_at bigint, version bigint, value binary"


def start_wide_reviews(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn arriving wide-table cells into review rows, for ``wide_reviews`` to read.

    Spark's join state keeps each row key's user names and review cells, so a micro-batch reads
    only new files, and a cell meets its name whichever comes first. Each version of ``user:u1``
    is written as well, with its time in ``named_at``: the newest decides which reviews count.
    """
    prepare(spark)
    cells = cell_stream(spark, landing, max_files_per_trigger)
    is_name = (F.col("family") == wide.USER_FAMILY) & (F.col("qualifier") == F.lit(bytearray(wide.USER_QUALIFIER)))
    names = cells.where(is_name & F.col("version").isNotNull()).select("row_key", F.col("value").alias("user_value"), F.col("version").alias("named_at"))
    comm = cells.where(F.col("family") == wide.REVIEW_FAMILY).select("row_key", F.col("qualifier").alias("user_value"), "version", "value")
    # A name that is written again must not repeat its reviews.
    found = comm.join(names.select("row_key", "user_value").dropDuplicates(), ["row_key", "user_value"])
    rows = found.unionByName(names, allowMissingColumns=True).select("row_key", "user_value", "named_at", "version", "value")
    # This store keeps the state on disk. A stream keeps the settings that it started with.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, SESSION_CONF[STATE_STORE])
    try:
        return _to_files(rows, sink, checkpoint, once)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def wide_reviews(spark: SparkSession, sink: str) -> DataFrame:
    """Current review rows, those under each row key's newest user name: decoded row key, user, version and text."""
    rows = spark.read.schema(WIDE_ROWS).parquet(sink)
    named = F.col("named_at").isNotNull()
    newest = rows.where(named).groupBy("row_key").agg(F.max_by("user_value", "named_at").alias("user_value"))
    return wide.decode_review_cells(rows.where(~named).join(newest, ["row_key", "user_value"]))

"""Globally ordered scans with positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.schema import REVIEW_COLUMNS
from revscope.session import checkpoint_ready

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def ordered_scan(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All rows in ascending key order (nulls first) with a 1-based position.

    The sort is range-partitioned across tasks and checkpointed to the shared
    checkpoint folder; each row's position is its partition's offset plus its
    index within the partition. Identical rows take consecutive positions in
    input order. The only single-task step is the running sum over one count
    per partition.
    """
    keys = keys or REVIEW_COLUMNS
    cols = df.columns
    checkpoint_ready(df.sparkSession)
    # A per-row tiebreak lets the range partitioner split runs of identical rows.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tied.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col("_tie")).drop("_tie")
    ordered = ordered.checkpoint(eager=True)
    indexed = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *cols,
    )
    counts = indexed.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return indexed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local + 1).alias("pos"), *cols
    )

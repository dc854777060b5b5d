"""Contiguous shards of nearly equal size, with DataFrame functions only.

Rows are ordered once by range. The sizes of the partitions before a row's own and
of the rows before it in that partition tell how many bytes lie before the row in
the whole table, and equal steps of that sum cut the shards. Each shard differs from
its equal share by less than its two outermost rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.words import stored

#: Bytes that each row adds to its text, for its length and its id.
ROW_BYTES = 8


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def balanced_shards(rows: DataFrame, size: Column, shards: int, *order: str) -> DataFrame:
    """Add `shard` (from 0) and `slot` (from 0, without gaps in each shard) to every row.

    Shards follow the columns in `order`, nulls first, and hold equal shares of
    `size`. Rows that are equal in all of these are told apart by their place in
    the input, so one value may fill several shards. Null and negative sizes count as 0; without
    any size all rows go to shard 0. A table of few large rows may leave shards
    empty. Columns named shard and slot are replaced.
    """
    ordered = [F.col(f"row.{name}").asc_nulls_first() for name in order]
    tied = rows.select(F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"), F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"), F.monotonically_increasing_id().alias("tie"))
    laid = stored(tied.repartitionByRange(*ordered, "tie").withColumn("part", F.spark_partition_id()), "shard-rows")

    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # over one row per partition
    earlier = every.rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = parts.select(
        "part", F.greatest(F.sum("bytes").over(every), F.lit(1)).alias("total"),
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("bytes", "rows")),
    )

    within = Window.partitionBy("part").orderBy(*ordered, "tie")
    placed = laid.withColumns({"upto": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)), "nth": F.row_number().over(within)})
    placed = placed.join(F.broadcast(before), "part")
    middle = (F.col("bytes_before") + F.col("upto") - F.col("size") / 2) / F.col("total")
    placed = placed.select("row", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int").alias("shard"), (F.col("rows_before") + F.col("nth")).alias("place"))
    placed = stored(placed, "shards")

    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name not in ("shard", "slot")]
    return placed.join(F.broadcast(first), "shard").select(*kept, "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder `shard=<n>` of its own, its files in the order of the slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

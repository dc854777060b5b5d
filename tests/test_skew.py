"""Hot keys: a third of all rows are copies of one review, or one product has many users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revscope.operators import lookup, order, stats
from revscope.plans import store


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up reviews: 20,000 copies of one review next to 40,000 ordinary rows.
    hot = spark.range(20000).select(
        F.lit("10000001").alias("product_id"), F.lit("h***t").alias("user_name"),
        F.lit("2016-01-01 00:00:00").cast("timestamp").alias("comment_time"), F.lit("same").alias("comment_text"),
    )
    rest = spark.range(40000).select(
        F.format_string("%08d", F.col("id") % 300).alias("product_id"),
        F.concat(F.lit("u"), (F.col("id") % 11000).cast("string")).alias("user_name"),
        F.lit("2016-02-01 00:00:00").cast("timestamp").alias("comment_time"),
        F.col("id").cast("string").alias("comment_text"),
    )
    return hot.unionByName(rest)


def test_copies_of_one_review_spread_over_files(spark, skewed, scratch):
    written = store.cluster_by_product(skewed, f"{scratch}/by_product", partitions=6)
    per_file = [r[1] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) == 6 and max(per_file) < 0.3 * sum(per_file)
    assert written.count() == skewed.count()


def test_time_copy_spreads_a_single_time_over_files(spark, skewed, scratch):
    # Every row here has one of two times, so only the tiebreak can cut them.
    written = store.cluster_by_time(skewed, f"{scratch}/by_time", partitions=6)
    per_file = [r[1] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) == 6 and max(per_file) < 0.3 * sum(per_file)
    assert written.count() == skewed.count()


def test_ordered_scan_spreads_copies(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scanned = order.ordered_scan(skewed)
        per_task = [r[1] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
        positions = sorted(r.pos for r in scanned.select("pos").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(per_task) < 0.5 * sum(per_task)
    assert positions == list(range(1, skewed.count() + 1))


def test_every_row_of_a_product_with_many_users(spark, scratch):
    # Made-up product reviewed by 11,000 users, ending with the last name in sort order.
    rows = spark.range(11000).select(
        F.lit("20000009").alias("product_id"), F.format_string("user%05d", "id").alias("user_name"),
        F.lit(None).cast("timestamp").alias("comment_time"), F.lit("t").alias("comment_text"),
    )
    built = store.build_review_store(rows, f"{scratch}/store", partitions=4)
    assert lookup.lookup_product(built, "20000009").count() == 11000
    assert lookup.lookup_pair(built, "20000009", "user10999").count() == 1
    assert built.index().where("product_id = '20000009'").count() == 11000


def test_range_boundaries_hold_when_one_key_is_hot(spark, skewed):
    rows = sorted((r.product_id.encode(), (r.user_name or "").encode()) for r in skewed.select(
        "product_id", "user_name").collect())
    n = 12
    bounds = sorted(stats.approx_range_boundaries(skewed, n).collect(), key=lambda r: r.boundary)
    assert [b.boundary for b in bounds] == list(range(1, n))
    total = len(rows)
    previous = None
    for b in bounds:
        key = (b.product_id.encode(), (b.user_name or "").encode())
        before = sum(1 for k in rows if k < key)
        at_or_before = sum(1 for k in rows if k <= key)
        # A sample of 5,000 keys keeps the rank error well inside 3% here.
        assert before <= b.boundary * total / n + 0.03 * total
        assert at_or_before >= b.boundary * total / n - 0.03 * total
        assert previous is None or previous <= key
        previous = key

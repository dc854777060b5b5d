"""Store layouts: they reopen unchanged, and lookups reach the scan as pushed filters."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revscope.operators import lookup
from revscope.plans import store
from revscope.sources.tables import read_reviews


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_store_reopens_with_the_same_rows(spark, mid_dir, scratch):
    reviews = read_reviews(spark, mid_dir)
    built = store.build_review_store(reviews, f"{scratch}/store")
    reopened = store.open_store(spark, built.root)
    expected = Counter(map(tuple, reviews.collect()))
    assert Counter(map(tuple, reopened.product_first().collect())) == expected
    assert Counter(map(tuple, reopened.user_first().collect())) == expected
    index = {tuple(r) for r in reopened.index().collect()}
    assert index == {tuple(r) for r in store.user_index_pairs(reviews).collect()}


def test_layout_keeps_products_in_few_files(spark, mid_dir, scratch):
    reviews = read_reviews(spark, mid_dir)
    written = store.cluster_by_product(reviews, f"{scratch}/by_product", partitions=8)
    ranges = (
        written.select(F.input_file_name().alias("f"), "product_id")
        .groupBy("f").agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
        .collect()
    )
    assert len(ranges) >= 4
    top = reviews.groupBy("product_id").count().orderBy(F.desc("count")).first()[0]
    covering = [r for r in ranges if r.lo <= top <= r.hi]
    assert len(covering) < len(ranges)


def test_lookup_filters_reach_the_parquet_scan(spark, mid_dir, scratch):
    reviews = read_reviews(spark, mid_dir)
    built = store.build_review_store(reviews, f"{scratch}/store")
    by_product = lookup.lookup_products_in_range(built, ["10037554", "10100040"], "2016-01-01", "2016-12-31 23:59:59")
    plan = _plan(by_product)
    assert "PushedFilters" in plan and "product_id" in plan and "comment_time" in plan
    by_user = lookup.search(built, users=["u"])
    assert "EqualTo(user_name,u)" in _plan(by_user)
    assert all("/by_user/" in f for f in by_user.inputFiles())


def test_times_are_stored_as_micros(spark, mid_dir, scratch):
    path = f"{scratch}/by_product"
    store.cluster_by_product(read_reviews(spark, mid_dir), path)
    files = [f for f in spark.read.parquet(path).inputFiles()]
    schema = pq.read_schema(files[0].replace("file://", ""))
    assert str(schema.field("comment_time").type).startswith("timestamp[us")


def test_lookups_open_only_the_bucket_of_their_key(spark, mid_dir, scratch):
    reviews = read_reviews(spark, mid_dir)
    built = store.build_review_store(reviews, f"{scratch}/store", buckets=8, partitions=8)
    hits = lookup.lookup_products(built, ["10037554"])
    assert Counter(map(tuple, hits.collect())) == Counter(map(tuple, lookup.lookup_products(reviews, ["10037554"]).collect()))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")  # one task for each file
    try:
        assert lookup.lookup_products(built, ["10037554"]).rdd.getNumPartitions() < built.product_first().rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert store.bucket_count(10) == 1 and store.bucket_count(store.ROWS_PER_BUCKET * 3) == 4
    assert store.file_count(70_000, 8) == 1 and store.file_count(1_400_000, 8) == 6
    assert store.file_count(10 * store.ROWS_PER_FILE, 8) == 10


def test_an_unfinished_store_does_not_open(spark, mid_dir, scratch):
    reviews = read_reviews(spark, mid_dir)
    # A build that stopped after its first copy: data written, no state.
    store.write_clustered(reviews, f"{scratch}/store/by_product", store.PRODUCT_FIRST)
    with pytest.raises(store.StoreNotPublished):
        store.open_store(spark, f"{scratch}/store")


def test_time_clustered_copy_answers_period_scans(spark, scratch):
    from datetime import datetime

    from revscope import schema as S
    from revscope.operators import filters

    # Made-up reviews: null times, a burst of identical rows at one second,
    # both period bounds exactly, and times on either side of the period.
    burst = [("p1", "hot", datetime(2016, 6, 1, 12, 0, 0), "same")] * 40
    odd = [
        ("p2", "a", None, "no time"),
        ("p2", "a", None, "no time"),
        ("p3", None, datetime(2016, 1, 1, 0, 0, 0), "first second"),
        ("p3", "b", datetime(2016, 12, 31, 23, 59, 59), "last second"),
        ("p4", "c", datetime(2015, 12, 31, 23, 59, 59), "before"),
        ("p4", "c", datetime(2017, 1, 1, 0, 0, 0), "after"),
    ]
    spread = [(f"p{i % 7}", f"u{i % 5}", datetime(2014 + i % 5, 1 + i % 12, 1 + i % 28), f"t{i}") for i in range(200)]
    reviews = spark.createDataFrame(burst + odd + spread, S.REVIEWS)
    start, end = datetime(2016, 1, 1, 0, 0, 0), datetime(2016, 12, 31, 23, 59, 59)

    written = store.cluster_by_time(reviews, f"{scratch}/by_time", partitions=6)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, reviews.collect()))

    period = filters.filter_time_range(written, start, end)
    expected = [r for r in burst + odd + spread if r[2] is not None and start <= r[2] <= end]
    assert Counter(map(tuple, period.collect())) == Counter(expected)
    assert "GreaterThanOrEqual(comment_time" in _plan(period)

    spans = sorted(
        (r.lo, r.hi)
        for r in written.where(F.col("comment_time").isNotNull())
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("comment_time").alias("lo"), F.max("comment_time").alias("hi"))
        .collect()
    )
    assert len(spans) >= 3
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(spans, spans[1:]))


def test_store_with_time_copy_answers_time_only_searches(spark, mid_dir, scratch):
    reviews = read_reviews(spark, mid_dir)
    built = store.build_review_store(reviews, f"{scratch}/store", with_time_copy=True)
    reopened = store.open_store(spark, built.root)
    assert reopened.tables == built.tables
    start, end = "2016-01-01", "2016-12-31 23:59:59"
    found = lookup.search(reopened, start=start, end=end)
    assert all("/by_time/" in f for f in found.inputFiles())
    assert "GreaterThanOrEqual(comment_time" in _plan(found)
    expected = lookup.search(reviews, start=start, end=end)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    keyed = lookup.search(reopened, products=["10037554"], start=start, end=end)
    assert all("/by_product/" in f for f in keyed.inputFiles())

"""Groupings, ordered scans and key statistics."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from revscope import schema as S
from revscope.operators import order, stats
from revscope.sources.tables import read_reviews

# Made-up reviews with null fields and non-ASCII names.
ROWS = [
    ("10000001", "b", datetime(2016, 1, 2), "x"),
    ("10000001", "b", None, "y"),
    ("10000001", "b", datetime(2016, 1, 1), None),
    ("10000001", None, datetime(2016, 1, 1), "n"),
    ("10000001", "a", datetime(2016, 1, 1), "z"),
    ("10000001", "a", datetime(2016, 1, 1), "z"),
    ("10000000", "😀", datetime(2016, 1, 1), "emoji"),
    ("10000000", "，", datetime(2016, 1, 1), "full-width comma"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(ROWS, S.REVIEWS)


def test_ordered_scan_positions_have_no_gaps(spark, mid_dir):
    reviews = read_reviews(spark, mid_dir)
    rows = order.ordered_scan(reviews).collect()
    assert sorted(r.pos for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.pos)
    keyed = [(r.product_id.encode(), r.user_name is not None, (r.user_name or "").encode()) for r in ordered]
    assert keyed == sorted(keyed)


def _sort_key(product, user):
    return (product.encode(), user is not None, (user or "").encode())


def test_range_boundaries_within_one_percent(spark, mid_dir):
    reviews = read_reviews(spark, mid_dir)
    keys = sorted((_sort_key(r.product_id, r.user_name) for r in reviews.collect()))
    n_rows, n = len(keys), 12
    bounds = sorted(stats.approx_range_boundaries(reviews, n).collect(), key=lambda r: r.boundary)
    assert [b.boundary for b in bounds] == list(range(1, n))
    previous = None
    for b in bounds:
        k = _sort_key(b.product_id, b.user_name)
        before = sum(1 for x in keys if x < k)
        at_or_before = sum(1 for x in keys if x <= k)
        assert before <= b.boundary * n_rows / n + 0.01 * n_rows
        assert at_or_before >= b.boundary * n_rows / n - 0.01 * n_rows
        assert previous is None or previous <= k
        previous = k


def test_range_boundaries_are_exact_ranks_on_a_skewed_table(spark):
    # Made-up reviews: one pair holds half of all rows.
    rows = [("5", "hot", None, None)] * 500 + [(str(i % 10), f"u{i}", None, None) for i in range(499)] + [("7", None, None, None)]
    keys = sorted(_sort_key(r[0], r[1]) for r in rows)
    bounds = stats.approx_range_boundaries(spark.createDataFrame(rows, S.REVIEWS), 12).collect()
    got = {b.boundary: _sort_key(b.product_id, b.user_name) for b in bounds}
    assert got == {i: keys[math.ceil(i * len(keys) / 12) - 1] for i in range(1, 12)}


def test_users_per_product_estimate(spark, mid_dir):
    reviews = read_reviews(spark, mid_dir)
    exact = {}
    for r in reviews.collect():
        if r.user_name is not None:
            exact.setdefault(r.product_id, set()).add(r.user_name)
    got = {r.product_id: r.n_users for r in stats.approx_users_per_product(reviews).collect()}
    for product, n in got.items():
        true = len(exact.get(product, ()))
        assert abs(n - true) <= max(2, 0.05 * true), product


def test_hot_keys_report(spark, mid_dir):
    reviews = read_reviews(spark, mid_dir)
    rows = stats.hot_keys_report(reviews, 5).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    total = reviews.count()
    assert math.isclose(rows[0].share, rows[0].n_reviews / total)
    assert rows[0].n_reviews >= rows[1].n_reviews

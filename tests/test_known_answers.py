"""Known answers for the classic lookups, on a made-up two-product sample.

Product A has 53 reviews under 51 (product, user) keys: user X wrote three,
fifty other users one each. Product B has 73 reviews; X and user Y wrote one
each there. The window W runs from 2016-05-29 02:48:22 to 2016-06-04 21:26:18.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from revscope import schema as S
from revscope.operators import lookup
from revscope.plans import store

A, B = "30000001", "30000002"
X, Y = "q***w", "r***8"
W = ("2016-05-29 02:48:22", "2016-06-04 21:26:18")
LOW, HIGH = datetime(2016, 5, 29, 2, 48, 22), datetime(2016, 6, 4, 21, 26, 18)


def _rows():
    rows = []
    early = datetime(2016, 3, 1)
    for i in range(50):
        when = early + timedelta(days=i)
        if i == 48:
            when = LOW + timedelta(hours=1)
        if i == 49:
            when = HIGH
        rows.append((A, f"a***{i:02d}", when, f"a text {i}"))
    rows += [
        (A, X, LOW + timedelta(days=1), "x first, in W"),
        (A, X, LOW + timedelta(days=2), "x second; in W"),
        (A, X, HIGH + timedelta(seconds=1), "x third - just after W"),
    ]
    for i in range(71):
        rows.append((B, f"b***{i:02d}", datetime(2016, 7, 23) + timedelta(days=i), f"b text {i}"))
    rows += [(B, X, datetime(2016, 12, 1), "x on B"), (B, Y, datetime(2016, 12, 2), "y on B")]
    return rows


@pytest.fixture(scope="module")
def sample(spark):
    # Made-up reviews shaped like a small two-product delivery.
    return spark.createDataFrame(_rows(), S.REVIEWS)


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory):
    return store.build_review_store(sample, str(tmp_path_factory.mktemp("known") / "store"))


def _texts(df):
    return sorted(r.comment_text for r in df.collect())


def test_unindexed_group(sample):
    groups = lookup.lookup_unindexed(sample, A, "a***00").collect()
    assert len(groups) == 1 and [g.comment_text for g in groups[0].reviews] == ["a text 0"]


def test_pair_and_pair_in_window(sample, built):
    for source in (sample, built):
        assert len(_texts(lookup.lookup_pair(source, A, X))) == 3
        assert _texts(lookup.lookup_pair_in_range(source, A, X, *W)) == ["x first, in W", "x second; in W"]
    assert _texts(lookup.lookup_user_first_in_range(built, X, A, *W)) == ["x first, in W", "x second; in W"]


def test_product_and_products_in_window(sample, built):
    product = lookup.lookup_product(built, A).collect()
    assert len(product) == 53 and len({(r.product_id, r.user_name) for r in product}) == 51
    in_w = _texts(lookup.lookup_products_in_range(built, [A], *W))
    assert in_w == ["a text 48", "a text 49", "x first, in W", "x second; in W"]
    assert lookup.lookup_products_in_range(sample, ["30000009", "30000008"], *W).count() == 0


def test_user_lookups(sample, built):
    assert {r.product_id for r in lookup.products_of_user(built, X).collect()} == {A, B}
    assert _texts(lookup.lookup_user_in_range(built, X, *W)) == ["x first, in W", "x second; in W"]
    both = _texts(lookup.lookup_users(built, [X, Y, X]))
    assert both == sorted(["x first, in W", "x second; in W", "x third - just after W", "x on B", "y on B"])

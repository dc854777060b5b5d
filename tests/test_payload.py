"""Packed keys and payloads: packing and unpacking round-trip texts with separators."""

from __future__ import annotations

from datetime import datetime

from revscope import schema as S
from revscope.functions.keys import compose_key, split_key, swap_key

# Made-up reviews whose texts hold the payload separators on purpose.
ROWS = [
    ("20000001", "a***b", datetime(2016, 5, 9, 2, 48, 22), "a, b; c - d"),
    ("20000001", "a***b", datetime(2016, 5, 9, 2, 48, 22), "a, b; c - d"),
    ("20000001", "a***b", datetime(2016, 1, 2, 3, 4, 5), "line separator and\nnewline"),
    ("20000001", "a***b", datetime(2016, 1, 2, 3, 4, 6), "tricky;2016-01-01 00:00:00,inside"),
    ("20000001", "a,b", datetime(2016, 1, 2, 3, 4, 5), "comma user"),
    ("2000000", "1x", datetime(2016, 1, 2, 3, 4, 5), "seven wide"),
    ("20000001", None, None, "no time"),
]


def test_keys(spark):
    reviews = spark.createDataFrame(ROWS, S.REVIEWS)
    keys = {(r.product_id, r.user_name): (r.gu_key, r.ug_key) for r in compose_key(reviews).collect()}
    # A 7-wide product and a name starting with a digit share a packed key.
    assert keys[("2000000", "1x")][0] == "20000001x"
    assert keys[("20000001", "a,b")] == ("20000001a,b", "a,b,20000001")
    swapped = {r.ug_key: r.gu_key for r in swap_key(compose_key(reviews)).collect()}
    assert swapped["a,b,20000001"] == "20000001a,b"
    split = {r.row_key: (r.product_id, r.user_name) for r in split_key(compose_key(reviews), "gu_key").withColumnRenamed(
        "gu_key", "row_key").collect()}
    assert split["20000001a***b"] == ("20000001", "a***b")
    short = spark.createDataFrame([("1234",)], "row_key string")
    assert split_key(short).first()[1:] == ("1234", "")

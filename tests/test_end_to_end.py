"""From delivered text files to answered lookups, as a data team runs it."""

from __future__ import annotations

from collections import Counter

from revscope.operators.lookup import search
from revscope.plans.store import build_review_store, open_store
from revscope.sources.lines import accepted_reviews
from revscope.sources.text import read_review_files


def test_text_files_to_store_to_lookup(spark, scratch):
    # A made-up delivery: two months, a re-delivered file and some damaged lines.
    files = {
        "2016-05/20000001_UTF-8_1": ["20000001\ta***b\t2016-05-02 10:00:00\tgood, fast",
                                     "20000001\tc***d\t2016-5-3 11:00:00\tok\t\t", "", "broken line"],
        "2016-06/20000002_UTF-8_1": ["﻿20000002\ta***b\t2016-06-01 09:00:00\tfine\r",
                                     "20000002\te***f\t2016-02-30 00:00:00\tbad date kept"],
        "resent/2016-05/20000001_UTF-8_1": ["20000001\ta***b\t2016-05-02 10:00:00\tgood, fast"],
    }
    for folder, rows in files.items():
        spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(
            f"{scratch}/delivery/reviews/{folder}"
        )
    lines = read_review_files(spark, f"{scratch}/delivery/reviews", name_glob="part-*")
    lines.write.parquet(f"{scratch}/lines")
    stored_lines = spark.read.parquet(f"{scratch}/lines")
    assert stored_lines.count() == sum(len(v) for v in files.values())

    reviews = accepted_reviews(stored_lines)
    store = open_store(spark, build_review_store(reviews, f"{scratch}/store").root)

    by_user = Counter((r.product_id, r.comment_text) for r in search(store, users=["a***b"]).collect())
    # The line reader drops the byte-order mark that starts the June file.
    assert by_user == Counter({("20000001", "good, fast"): 2, ("20000002", "fine"): 1})
    may = search(store, products=["20000001"], start="2016-05-01", end="2016-05-31 23:59:59").collect()
    assert sorted(r.user_name for r in may) == ["a***b", "a***b", "c***d"]
    assert search(store, users=["e***f"], start="2016-01-01").count() == 0
    assert search(store, users=["e***f"]).count() == 1

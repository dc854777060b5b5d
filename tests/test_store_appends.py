"""Batches appended to a published store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revscope.operators.lookup import search
from revscope.plans import store
from revscope.sources.tables import read_reviews
from tests.helpers import assert_same_bag


@pytest.mark.parametrize("buckets, with_user_copy", [(1, True), (4, False)])
def test_appended_reviews_are_found_like_the_first(spark, small_dir, scratch, monkeypatch, buckets, with_user_copy):
    reviews = read_reviews(spark, small_dir)
    late = F.coalesce(F.col("comment_time") >= "2016-06-01", F.lit(True))
    root = f"{scratch}/store"
    built = store.build_review_store(reviews.where(~late), root, with_user_copy, buckets=buckets, with_time_copy=True)

    def stop(*args, **changes):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(store.ReviewStore, "_published", stop)
        with pytest.raises(RuntimeError):
            store.append_reviews(built, reviews.where(late), "june")
    assert store.open_store(spark, root).product_first().count() == reviews.where(~late).count()

    store.append_reviews(built, reviews.where(late), "june")
    grown = store.append_reviews(built, reviews.where(late), "june")  # the same delivery again adds nothing
    assert_same_bag(grown.product_first().collect(), reviews.collect())
    assert_same_bag(grown.index().collect(), store.user_index_pairs(reviews).collect())
    top = [r[0] for r in reviews.groupBy("user_name").count().orderBy(F.desc("count")).limit(2).collect()]
    product = reviews.groupBy("product_id").count().orderBy(F.desc("count")).first()[0]
    for keys in ({"users": top}, {"products": [product]}, {"start": "2016-01-01", "end": "2016-12-31"}):
        assert_same_bag(search(grown, **keys).collect(), search(reviews, **keys).collect())

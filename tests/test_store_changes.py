"""Stores that grow, are merged and lose reviews, and reports about them."""

from __future__ import annotations

import glob
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revscope.operators.lookup import search
from revscope.operators.related import also_reviewed
from revscope.plans import store
from revscope.plans.skipping import skipping_report
from revscope.sources.lines import accepted_reviews
from revscope.sources.tables import read_lines, read_reviews
from tests.helpers import assert_same_bag


def test_deliveries_split_in_any_way_give_the_same_store(spark, small_dir, scratch, monkeypatch):
    reviews, lines = read_reviews(spark, small_dir), read_lines(spark, small_dir)
    expected = reviews.unionByName(accepted_reviews(lines))
    for parts in (1, 3):
        grown = store.build_review_store(reviews, f"{scratch}/{parts}")
        for part in range(parts):
            some = lines.where(F.pmod(F.hash("source_file"), F.lit(parts)) == part)
            for step in ("by_user", "user_index", "deliveries", "_published"):  # stop before each of these is written

                def stop(self, what=None, *args, stop_at=step, insert=store.ReviewStore._insert, **changes):
                    if what in (None, stop_at):
                        raise RuntimeError("stopped")
                    insert(self, what, *args)

                with monkeypatch.context() as patch:
                    patch.setattr(store.ReviewStore, "_published" if step == "_published" else "_insert", stop)
                    with pytest.raises(RuntimeError):
                        store.append_lines(grown, some)
                assert store.open_store(spark, grown.root).batches == grown.batches
            grown = store.append_lines(store.append_lines(grown, some), some)
            assert len(grown.batches) == part + 2
        for reopen in (lambda: grown, lambda: store.merge_batches(grown), lambda: store.open_store(spark, grown.root)):
            state = reopen()
            for copy in (state.product_first(), state.user_first()):
                assert_same_bag(copy.collect(), expected.collect())
            assert_same_bag(state.index().collect(), store.user_index_pairs(expected).collect())
        assert len(state.batches) == 2 and not state.replaced
        assert store.append_lines(state, lines).batches == state.batches


def _left_behind(root: str) -> list[dict]:
    """Every row of every data file below a folder, with its columns."""
    return [row for path in glob.glob(f"{root}/**/*.parquet", recursive=True) for row in pq.ParquetFile(path).read().to_pylist()]


def test_no_file_holds_erased_reviews(spark, small_dir, scratch):
    reviews = read_reviews(spark, small_dir)
    built = store.build_review_store(reviews, f"{scratch}/store", partitions=6, buckets=4, with_time_copy=True)
    pairs = reviews.where("user_name is not null").groupBy("product_id", "user_name").count().orderBy(F.desc("count")).limit(5)
    listed = {(r.product_id, r.user_name) for r in pairs.collect()}
    rows = [*listed, *list(listed)[:1], ("99999999", "nobody"), (next(iter(listed))[0], None)]
    erased = spark.createDataFrame(rows, "product_id string, user_name string")
    files = set(glob.glob(f"{scratch}/store/*/*/*.parquet"))
    after = store.erase_pairs(built, erased)
    untouched = files & set(glob.glob(f"{scratch}/store/*/*/*.parquet"))
    assert untouched and untouched != files
    left = [r for r in reviews.collect() if (r.product_id, r.user_name) not in listed]
    for state in (after, store.open_store(spark, built.root), store.erase_pairs(after, erased)):
        assert state.batches == after.batches and not state.replaced
        for copy in ("by_product", "by_user", "by_time"):
            assert_same_bag(state.read(copy).collect(), left)
        assert_same_bag(state.index().collect(), store.user_index_pairs(reviews).where(~F.concat_ws("|", "product_id", "user_name").isin(["|".join(p) for p in listed])).collect())
    found = _left_behind(f"{scratch}/store")
    assert found and not [r for r in found if (r.get("product_id"), r.get("user_name")) in listed]


def test_files_of_earlier_runs_are_left_to_their_owner(spark, small_dir, scratch, monkeypatch):
    reviews = read_reviews(spark, small_dir)
    built = store.build_review_store(reviews, f"{scratch}/store")
    product, user = reviews.where("user_name > ''").select("product_id", "user_name").first()
    monkeypatch.setattr(store, "RUN", "later")
    after = store.erase_pairs(built, spark.createDataFrame([(product, user)], "product_id string, user_name string"))
    assert len(after.replaced) == 3 and search(after, products=[product], users=[user]).isEmpty()
    assert after.product_first().count() == reviews.where(~((F.col("product_id") == product) & F.col("user_name").eqNullSafe(user))).count()
    assert all(glob.glob(urlparse(path).path) for path in after.replaced)


def test_skipping_report_keeps_its_laws(spark, small_dir, scratch):
    reviews = read_reviews(spark, small_dir)
    requests = [("20000001, x,,10037554", None), ("10037554", "a***b,  c d "), (None, ""), (None, "nobody***")]
    names = [r[0] for r in reviews.where("user_name > ''").select("user_name").distinct().limit(30).collect() if "," not in r[0]]
    table = spark.createDataFrame([*requests, (None, ",".join(names))], "products string, users string")
    built = store.build_review_store(reviews, f"{scratch}/store", partitions=12, buckets=4)
    rows = skipping_report(built, table).collect()
    assert {(r.kind, r.probe) for r in rows} == {("product", p) for p in ("20000001", "x", "10037554")} | {("user", u.strip(" ")) for u in ("a***b", "c d", "nobody***", *names)}
    counts = {"product": Counter(r.product_id for r in reviews.collect()), "user": Counter(r.user_name for r in reviews.collect())}
    for r in rows:
        assert r.n_matching == counts[r.kind][r.probe]
        assert (r.n_matching > 0) <= r.files_read <= r.row_groups_read <= r.row_groups_total and r.files_read <= r.files_total
    assert len({(r.kind, r.files_total, r.row_groups_total) for r in rows}) == 2
    assert min(r.files_read for r in rows) < rows[0].files_total > 4
    assert skipping_report(built, table.where("false")).count() == 0


def test_also_reviewed_products_equal_brute_force(spark):
    pairs = [(f"u{u}", f"p{p}") for u in range(40) for p in range(25) if (u * p) % 7 < 3] + [("all", f"p{p}") for p in range(25)]
    users = {p: {u for u, q in pairs if q == p} for _, p in pairs}
    got = also_reviewed(spark.createDataFrame(pairs, "user_name string, product_id string"), ["p1", "p7", "absent"], 6).collect()
    expected = []
    for p in ("p1", "p7"):
        shared = sorted((-len(users[p] & users[q]), q) for q in users if q != p and users[p] & users[q])
        expected += [(p, i, q, -n) for i, (n, q) in enumerate(shared[:6], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert also_reviewed(spark.createDataFrame(pairs, "user_name string, product_id string"), []).count() == 0

"""Appending delivered files, merging the user index and quarantining lines."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revscope import schema as S
from revscope.plans.maintenance import ReviewLedgerStore, VersionedIndex, quarantine_bad_lines
from revscope.plans.store import user_index_pairs

# Delivered lines below are made up for the tests.
T = "2016-05-29 02:48:22"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, f, i + 1, datetime(2017, 1, 1), line) for i, (f, line) in enumerate(rows)], S.LINES
    )


def test_append_loads_each_file_once(spark, scratch):
    base = spark.createDataFrame([("1", "a", datetime(2016, 1, 1), "old")], S.REVIEWS)
    ledger = ReviewLedgerStore(spark, f"{scratch}/store").create(base)
    wave1 = _lines(spark, [("reviews/2016-05/1.txt", f"1\ta\t{T}\tnew"), ("reviews/2016-05/1.txt", f"1\ta\t{T}\tnew")])
    after1 = Counter(r.comment_text for r in ledger.append_files(wave1).collect())
    assert after1 == Counter({"old": 1, "new": 2})
    wave2 = wave1.unionByName(_lines(spark, [("reviews/resent/2016-05/1.txt", f"1\tb\t{T}\tresent")]))
    after2 = Counter(r.comment_text for r in ledger.append_files(wave2).collect())
    assert after2 == Counter({"old": 1, "new": 2, "resent": 1})
    assert Counter(r.comment_text for r in ledger.append_files(wave2).collect()) == after2
    assert {(r.user_name, r.product_id) for r in ledger.index.read().collect()} == {("a", "1"), ("b", "1")}


def test_reading_the_store_never_gathers_a_batch_in_one_task(spark, scratch, capsys):
    base = spark.createDataFrame([("1", "a", datetime(2016, 1, 1), "old")], S.REVIEWS)
    ledger = ReviewLedgerStore(spark, f"{scratch}/store").create(base)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ledger named very many files
    try:
        for table in (ledger.reviews(), ledger.index.read()):
            table.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_an_uncommitted_batch_stays_invisible(spark, scratch):
    base = spark.createDataFrame([("1", "a", datetime(2016, 1, 1), "old")], S.REVIEWS)
    ledger = ReviewLedgerStore(spark, f"{scratch}/store").create(base)
    # A run that wrote its rows but stopped before recording them in the ledger.
    spark.createDataFrame([("1", "a", None, "orphan")], S.REVIEWS).write.parquet(f"{ledger.reviews_path}/batch=lost")
    assert [r.comment_text for r in ledger.reviews().collect()] == ["old"]
    lines = _lines(spark, [("reviews/2016-05/1.txt", f"1\ta\t{T}\tnew")])
    assert sorted(r.comment_text for r in ledger.append_files(lines).collect()) == ["new", "old"]


def test_index_merge_is_idempotent(spark, scratch):
    index = VersionedIndex(spark, f"{scratch}/index")
    reviews = spark.createDataFrame(
        [("1", "a", None, "x"), ("1", "a", None, "y"), ("2", " ", None, "z"), ("2", None, None, "w")], S.REVIEWS
    )
    first = {tuple(r) for r in index.merge(user_index_pairs(reviews)).collect()}
    assert first == {("a", "1")}
    more = spark.createDataFrame([("1", "a", None, "x"), ("3", "a", None, "x")], S.REVIEWS)
    second = index.merge(user_index_pairs(more)).collect()
    assert sorted(map(tuple, second)) == [("a", "1"), ("a", "3")]
    assert sorted(map(tuple, index.merge(user_index_pairs(more)).collect())) == [("a", "1"), ("a", "3")]


def test_quarantine_and_accepted_lines_partition_the_input(spark, scratch):
    lines = _lines(spark, [("f", f"1\ta\t{T}\tok"), ("f", ""), ("f", "1\ta\tjunk\tbad"), ("f", f"1\ta\t{T}\t")])
    quarantined = quarantine_bad_lines(lines, f"{scratch}/q", f"{scratch}/r")
    reasons = {r.line_id: r.reason for r in quarantined.collect()}
    assert reasons == {1: "field_count", 2: "bad_time", 3: "field_count"}
    accepted = spark.read.parquet(f"{scratch}/r")
    assert [r.comment_text for r in accepted.collect()] == ["ok"]
    assert set(reasons) | {0} == {r.line_id for r in lines.collect()}


@pytest.mark.parametrize("stops_in", ["stage", "_commit"])
def test_a_stopped_append_is_loaded_whole_by_the_next(spark, scratch, monkeypatch, stops_in):
    base = spark.createDataFrame([("1", "a", datetime(2016, 1, 1), "old")], S.REVIEWS)
    ledger = ReviewLedgerStore(spark, f"{scratch}/store").create(base)
    lines = _lines(spark, [("reviews/2016-05/1.txt", f"2\tb\t{T}\tnew")])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(ledger.index if stops_in == "stage" else ledger, stops_in, stop)
        ledger.append_files(lines)
    assert [r.comment_text for r in ledger.reviews().collect()] == ["old"]
    assert sorted(r.comment_text for r in ledger.append_files(lines).collect()) == ["new", "old"]
    assert {tuple(r) for r in ledger.index.read().collect()} == {("a", "1"), ("b", "2")}

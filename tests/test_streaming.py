"""Streaming jobs: files land in waves and each job restarts from its checkpoint."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from revscope import schema as S
from revscope.streaming import reviews as streams

# Landed lines and cells below are made up for the tests.
T = "2016-05-29 02:48:22"


def _land_lines(spark, folder, rows, start_id):
    df = spark.createDataFrame(
        [(start_id + i, "reviews/2016-05/1.txt", i + 1, datetime(2017, 1, 1), line) for i, line in enumerate(rows)],
        S.LINES,
    )
    df.coalesce(1).write.parquet(folder)


def _wait(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_ingest_survives_a_restart(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land_lines(spark, f"{landing}/a", [f"1\ta\t{T}\tone", "", f"1\tb\tjunk\ttwo"], 0)
    _wait(streams.start_ingest(spark, f"{landing}/*", sink, ckpt, quarantine=f"{scratch}/q"))
    _wait(streams.start_ingest(spark, f"{landing}/*", sink, ckpt, quarantine=f"{scratch}/q"))
    _land_lines(spark, f"{landing}/b", [f"2\tc\t2015-01-01 00:00:00\tlate but kept", f"1\ta\t{T}\tone"], 10)
    _wait(streams.start_ingest(spark, f"{landing}/*", sink, ckpt, quarantine=f"{scratch}/q"))
    got = sorted(r.line_id for r in spark.read.parquet(sink).collect())
    assert got == [0, 2, 10, 11]
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/q").collect()) == ["bad_time", "field_count"]


def test_user_index_emits_each_pair_once(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land_lines(spark, f"{landing}/a", [f"1\ta\t{T}\tx", f"1\ta\t{T}\ty", f"1\t \t{T}\tblank"], 0)
    _wait(streams.start_user_index(spark, f"{landing}/*", sink, ckpt))
    _land_lines(spark, f"{landing}/b", [f"1\ta\t{T}\tagain", f"2\ta\t{T}\tnew"], 10)
    _wait(streams.start_user_index(spark, f"{landing}/*", sink, ckpt))
    assert sorted(map(tuple, spark.read.parquet(sink).collect())) == [("a", "1"), ("a", "2")]


def test_product_watch(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land_lines(spark, f"{landing}/a", [f"1\ta\t{T}\tin", f"2\ta\t{T}\tother product", f"1\ta\t2017-01-01 00:00:00\tlate"], 0)
    window = ("2016-01-01", "2016-12-31 23:59:59")
    _wait(streams.start_product_watch(spark, f"{landing}/*", sink, ckpt, ["1"], *window))
    assert [r.comment_text for r in spark.read.parquet(sink).collect()] == ["in"]
    _land_lines(spark, f"{landing}/b", ["1\tb\t2016-03-01 00:00:00\tlanded a year late"], 10)
    _wait(streams.start_product_watch(spark, f"{landing}/*", sink, ckpt, ["1"], *window, max_files_per_trigger=1))
    assert sorted(r.comment_text for r in spark.read.parquet(sink).collect()) == ["in", "landed a year late"]


def _land_cells(spark, folder, cells):
    rows = [(bytearray(k.encode()), f, bytearray(q.encode()), v, bytearray(x.encode())) for k, f, q, v, x in cells]
    spark.createDataFrame(rows, S.CELLS).coalesce(1).write.parquet(folder)


def test_wide_stream_follows_later_user_versions(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"

    def after(*cells):
        _land_cells(spark, f"{landing}/{len(cells)}{cells[0][3]}", cells)
        streams.start_wide_reviews(spark, f"{landing}/*", sink, ckpt).awaitTermination()
        return sorted((r.row_key, r.user_name, r.version, r.comment_text) for r in streams.wide_reviews(spark, sink).collect())

    assert after(
        ("k1", "user", "u1", 1, "old"), ("k1", "comm", "old", 1, "by old"), ("k1", "comm", "new", 2, "by new"),
        ("k2", "comm", "x", 1, "no user yet"), ("k2", "info", "u1", 9, "x"), ("k2", "user", "u2", 9, "x"),
    ) == [("k1", "old", 1, "by old")]
    assert after(("k1", "user", "u1", 3, "new"), ("k2", "user", "u1", 1, "x")) == [("k1", "new", 2, "by new"), ("k2", "x", 1, "no user yet")]
    # An older name changes nothing, a newer version of the same name neither; new cells are added.
    assert after(("k1", "user", "u1", 2, "old"), ("k1", "comm", "new", 7, "more"), ("k2", "user", "u1", 5, "x")) == [
        ("k1", "new", 2, "by new"), ("k1", "new", 7, "more"), ("k2", "x", 1, "no user yet"),
    ]
    # A name without reviews hides those of the name before.
    assert after(("k1", "user", "u1", 8, "nobody")) == [("k2", "x", 1, "no user yet")]


def test_wide_stream_joins_names_and_cells_without_python(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land_cells(spark, f"{landing}/1", [("k", "comm", "a", 1, "by a"), ("k", "user", "u1", 1, "a"), ("k", "user", "u1", 2, "b"), ("k", "user", "u1", 3, "a")])
    query = streams.start_wide_reviews(spark, f"{landing}/*", sink, ckpt)
    query.awaitTermination()
    assert {o["operatorName"] for o in query.lastProgress["stateOperators"]} == {"symmetricHashJoin", "dedupe"}
    assert [tuple(r) for r in streams.wide_reviews(spark, sink).collect()] == [("k", "a", 1, "by a")]


def test_monthly_counts_take_late_lines(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    waves = [
        [f"1\ta\t{T}\tone", f"1\tb\t{T}\ttwo", "1\ta\tjunk\tno time", "too few", "2\tc\t2015-1-31 23:59:59\tlast second"],
        ["1\td\t2016-05-01 00:00:00\tlate, and first second", f"1\ta\t{T}\tone", "2\tc\t2015-02-01 00:00:00\tnext month"],
    ]
    for i, wave in enumerate(waves):
        _land_lines(spark, f"{landing}/{i}", wave, 10 * i)
        for _ in range(2):  # the second start finds nothing new
            streams.start_monthly_activity(spark, f"{landing}/*", sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted((r.product_id, str(r.month), r.n_reviews, str(r.latest_review)) for r in streams.monthly_activity(spark, sink).collect())
    assert got == [("1", "2016-05-01", 4, T), ("2", "2015-01-01", 1, "2015-01-31 23:59:59"), ("2", "2015-02-01", 1, "2015-02-01 00:00:00")]

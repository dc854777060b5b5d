"""Ingest rules for raw review lines, on lines built here (including damaged ones)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from revscope import schema as S
from revscope.operators.filters import filter_time_shape
from revscope.sources.lines import classify_lines, filter_well_formed, ingest_lines, split_review_lines
from revscope.sources.text import glob_regex, read_review_files, scan_text_tree, select_by_glob

T = "2016-05-29 02:48:22"
BOM = "﻿"


# Lines here are made up for the tests; many are damaged on purpose (stray tabs,
# carriage returns, byte-order marks, impossible times).


def _lines(spark, texts, path="reviews/2016-05/20000001_UTF-8_1.txt"):
    landed = datetime(2017, 1, 1, tzinfo=timezone.utc)
    rows = [(i, path, i + 1, landed, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, S.LINES)


def test_field_count_rules(spark):
    texts = [
        f"20000001\ta***b\t{T}\tfine",
        f"20000001\ta***b\t{T}\tfine",
        f"20000001\ta***b\t{T}\t",
        f"20000001\ta***b\t{T}\tfine\t\t",
        f"20000001\ta***b\t{T}\tx\ty",
        "",
        f"20000001\t\t{T}\tfine",
        f"20000001\ta***b\t{T}\t\"open quote",
        f"20000001\ta***b\t{T}\tstray cr\r",
        f"{BOM}20000001\ta***b\t{T}\tbom",
        f"20000001 a***b {T} spaces",
    ]
    kept = {r.line_id for r in filter_well_formed(_lines(spark, texts)).collect()}
    assert kept == {0, 1, 3, 6, 7, 8, 9}
    fields = {r.line_id: r for r in split_review_lines(_lines(spark, texts)).collect()}
    assert fields[3].comment_text == "fine"
    assert fields[6].user_name == ""
    assert fields[7].comment_text == '"open quote'
    assert fields[8].comment_text == "stray cr"
    assert fields[9].product_id == BOM + "20000001"


def test_only_one_final_carriage_return_is_dropped(spark):
    fields = split_review_lines(_lines(spark, [f"1\tu\t{T}\ttext\r\r"])).collect()
    assert fields[0].comment_text == "text\r"


def test_time_parsing_is_strict_and_utc(spark):
    times = [
        "2016-5-9 02:48:22",
        "2016-02-30 00:00:00",
        "junk",
        "2016-01-01 24:00:00",
        "2016-01-01 10:00:00.5",
        "2016/01/01 10:00:00",
        "2016-01-01  10:00:00",
        "2016-12-31 23:59:59",
    ]
    texts = [f"20000001\ta***b\t{t}\ttext" for t in times]
    got = {r.line_id: r.comment_time for r in ingest_lines(_lines(spark, texts)).collect()}
    assert got[0] == datetime(2016, 5, 9, 2, 48, 22)
    assert [got[i] for i in range(1, 7)] == [None] * 6
    assert got[7] == datetime(2016, 12, 31, 23, 59, 59)
    assert len(got) == len(times)


def test_time_parse_does_not_depend_on_session_zone(spark):
    lines = _lines(spark, [f"1\tu\t{T}\ttext"])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        micros = ingest_lines(lines).select(F.unix_micros("comment_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(datetime(2016, 5, 29, 2, 48, 22, tzinfo=timezone.utc).timestamp()) * 1_000_000


def test_time_shape_ignores_calendar(spark):
    texts = [f"1\tu\t{t}\tx" for t in ["2016-02-30 00:00:00", "junk", "2016-1-1\t00:00:00", "2016-01-01 00:00"]]
    got = {r.line_id for r in filter_time_shape(_lines(spark, texts)).collect()}
    assert got == {0}


def test_classify_gives_reason_for_every_rejected_line(spark):
    texts = [f"1\tu\t{T}\tok", "", f"1\tu\tjunk\ttext", f"1\tu\t{T}\t"]
    got = {r.line_id: r.reason for r in classify_lines(_lines(spark, texts)).collect()}
    assert got == {0: None, 1: "field_count", 2: "bad_time", 3: "field_count"}


def test_glob_selects_month_folders_only(spark):
    rows = [
        (0, "reviews/2016-05/1_UTF-8_1.txt", 1, datetime(2017, 1, 1), "a"),
        (1, "reviews/resent/2016-05/1_UTF-8_1.txt", 1, datetime(2017, 1, 1), "b"),
        (2, "reviews/2016-05/1_UTF-8_1.txt.bak", 1, datetime(2017, 1, 1), "c"),
        (3, "reviews/2016-06/2_UTF-8_1.txt", 2, datetime(2017, 1, 1), ""),
    ]
    lines = spark.createDataFrame(rows, S.LINES)
    assert {r.line_id for r in select_by_glob(lines, "reviews/*/*.txt").collect()} == {0, 3}
    assert {r.line_id for r in select_by_glob(lines, "reviews/2016-0[5]/?_UTF-8_1.txt").collect()} == {0}
    assert glob_regex("a.b") == r"\Aa\.b\z"


def test_text_files_round_trip(spark, scratch):
    texts = [f"20000001\ta***b\t{T}\tone", f"20000001\tc***d\t{T}\ttwo, with; separators - here"]
    for month, chunk in (("2016-05", texts[:1]), ("2016-06", texts[1:])):
        spark.createDataFrame([(t,) for t in chunk], "value string").coalesce(1).write.text(
            f"{scratch}/reviews/{month}/20000001_UTF-8_1"
        )
    read = scan_text_tree(spark, f"{scratch}/reviews", "part-*")
    assert sorted(r.line for r in read.collect()) == sorted(texts)


def test_review_files_get_exact_line_numbers(spark, scratch):
    # Made-up delivery: two month folders, one file large enough to be split.
    big = [f"20000001\tu{i}\t{T}\ttext {i}" for i in range(3000)]
    small = [f"20000002\ta***b\t{T}\tone", "", f"20000002\tc***d\t{T}\ttwo"]
    for folder, rows in (("2016-05/20000001_UTF-8_1", big), ("2016-06/20000002_UTF-8_1", small)):
        spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/reviews/{folder}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_review_files(spark, f"{scratch}/reviews", name_glob="part-*").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(r.source_file.split("/reviews/")[1].split("/")[0], []).append(r)
    big_rows = sorted(by_file["2016-05"], key=lambda r: r.line_no)
    assert [r.line_no for r in big_rows] == list(range(1, 3001))
    assert [r.line for r in big_rows] == big
    assert sorted((r.line_no, r.line) for r in by_file["2016-06"]) == list(enumerate(small, start=1))
    assert len({r.line_id for r in lines}) == len(lines)
    assert all(r.landed_at is not None for r in lines)

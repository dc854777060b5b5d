"""Searches from text files to hits, by function and from the command line."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from revscope import schema as S
from revscope.__main__ import main
from revscope.plans import jobs, store
from revscope.plans.text_search import folder_reviews, search_folder

# Made-up deliveries: marks at line starts, a short line, a bad time and a masked name.
FILES = {
    "reviews/2016-01/a.txt": "﻿1\tx***y\t2016-1-2 03:04:05\tgood\t\t\r\n﻿1\tb\t2016-01-03 00:00:00\tfine\nbroken line\n",
    "reviews/resent/2016-01/a.txt": "1\tx***y\t2016-01-02 03:04:05\tgood\n2\tx***y\t2016/01/02\tno time\n",
}


def _deliver(root: str) -> None:
    for name, text in FILES.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())


def test_search_over_nested_text_files(spark, scratch):
    _deliver(scratch)
    assert folder_reviews(spark, scratch).count() == 4
    hits = search_folder(spark, scratch, products="1", users=["x***y"], start="2016-01-01").collect()
    time = datetime(2016, 1, 2, 3, 4, 5)
    assert sorted(r.folder for r in hits) == ["reviews/2016-01", "reviews/resent/2016-01"]
    assert {(r.product_id, r.user_name, r.comment_text) for r in hits} == {("1", "x***y", "good")}
    assert {r.comment_time.replace(tzinfo=None) for r in hits} == {time}


def test_search_command_reads_folders_and_stores(spark, scratch, capsys):
    _deliver(f"{scratch}/delivery")
    assert main(["search", f"{scratch}/delivery", "--products", "1,3", "--users", "b", "--end", "2016-01-03"]) == 0
    printed = capsys.readouterr().out
    assert "fine" in printed and "good" not in printed
    reviews = folder_reviews(spark, f"{scratch}/delivery").select(*S.REVIEW_COLUMNS)
    store.build_review_store(reviews, f"{scratch}/store")
    assert main(["search", f"{scratch}/store", "--users", "x***y"]) == 0
    printed = capsys.readouterr().out
    assert "no time" in printed and "fine" not in printed


def test_packed_search_finds_names_of_only_blanks(spark, scratch):
    # Made-up lines whose most frequent user name is one space.
    lines = [(i, "reviews/2016-01/a.txt", i, datetime(2017, 1, 1), f"1\t \t2016-01-0{i} 00:00:00\tt{i}") for i in range(1, 4)]
    spark.createDataFrame(lines, S.LINES).write.parquet(f"{scratch}/review_lines.parquet")
    rows = jobs.dual_packed_search_job(spark, scratch).collect()
    assert [(r.user_name, r.product_id, r.payloads.count(";")) for r in rows] == [(" ", "1", 2)]

"""Text sinks, written to a fresh folder and read back."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from revscope import schema as S
from revscope.plans import sinks
from revscope.sources.wide import scan_wide_table

# Made-up reviews; one has no time and one no text, so they give no line.
ROWS = [
    ("1", "a", datetime(2016, 1, 2, 3, 4, 5), "a, b; c - d"),
    ("1", "a", datetime(2016, 1, 2, 3, 4, 5), "a, b; c - d"),
    ("1", "b", None, "no time"),
    ("2", "c", datetime(2016, 1, 1), None),
    ("2", "c", datetime(2016, 1, 1), "很好"),
]


def test_emitted_lines_are_written_as_utf8_text(spark, scratch):
    reviews = spark.createDataFrame(ROWS, S.REVIEWS)
    lines = sinks.emit_results(reviews, f"{scratch}/out")
    written = Counter(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert written == Counter(r.line for r in lines.collect())
    assert written == Counter({"2016-01-02 03:04:05,a, b; c - d": 2, "2016-01-01 00:00:00,很好": 1})


def test_cells_read_by_path(spark, mid_dir):
    cells = scan_wide_table(spark, path=f"{mid_dir}/review_cells.parquet")
    assert cells.columns == S.CELL_COLUMNS and cells.count() > 0

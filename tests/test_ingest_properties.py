"""The ingest rule on generated lines, against a plain-Python statement of the rule."""

from __future__ import annotations

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from revscope import schema as S
from revscope.sources.lines import classify_lines, ingest_lines

STRICT = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def expected_review(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.rstrip("\t").split("\t")
    if len(fields) != 4:
        return None
    product, user, time_text, text = fields
    when = None
    if STRICT.fullmatch(time_text):
        try:
            when = datetime.strptime(time_text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            when = None
    return product, user, when, text


# Generated lines are made up for the test and damaged at random.
pieces = st.sampled_from(
    ["\t", "\t", "\r", " ", "a", "***", "1", "20000001", "很好", "﻿", ",", ";", "-",
     "2016-05-09 02:48:22", "2016-5-9 2:48:22", "2016-02-30 00:00:00", "2016-12-31 23:59:60", "junk"]
)
line = st.lists(pieces, min_size=0, max_size=12).map("".join)


@settings(max_examples=6, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_generated_lines_follow_the_rule(spark, texts):
    rows = [(i, "reviews/2016-05/x.txt", i + 1, datetime(2017, 1, 1), t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, S.LINES)
    got = {r.line_id: (r.product_id, r.user_name, r.comment_time, r.comment_text)
           for r in ingest_lines(lines).collect()}
    want = {i: e for i, t in enumerate(texts) if (e := expected_review(t)) is not None}
    assert got == want
    reasons = {r.line_id: r.reason for r in classify_lines(lines).collect()}
    for i, t in enumerate(texts):
        e = expected_review(t)
        assert reasons[i] == ("field_count" if e is None else ("bad_time" if e[2] is None else None))

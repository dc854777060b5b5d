"""Wide-column cells: the current-user rule, decoding, and the wide reports."""

from __future__ import annotations

from collections import Counter

import pytest

from revscope import schema as S
from revscope.functions.keys import split_key
from revscope.plans import wide_queries
from revscope.sources.tables import read_cells, read_reviews
from revscope.sources.wide import ensure_table, register_table, scan_wide_table
from tests.helpers import assert_same_bag

def B(text: str) -> bytearray:
    return bytearray(text.encode())


# Made-up cells; the last value holds deliberately invalid UTF-8 bytes.
CELLS = [
    (B("20000001a***b"), "user", B("u1"), 2, B("a***b")),
    (B("20000001a***b"), "user", B("u1"), 1, B("old")),
    (B("20000001a***b"), "comm", B("a***b"), 1, B("first")),
    (B("20000001a***b"), "comm", B("a***b"), 2, B("err2, again")),
    (B("20000001a***b"), "comm", B("old"), 1, B("stray")),
    (B("20000002c***d"), "comm", B("c***d"), 1, B("orphan")),
    (B("20000003e***f"), "user", B("u1"), 1, B("e***f")),
    (B("20000004g***h"), "info", B("x"), 1, B("info only")),
    (B("20000005i***j"), "user", B("u1"), 1, B("i***j")),
    (B("20000005i***j"), "comm", B("i***j"), 7, bytearray(b"bad \xff\xe6 bytes")),
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, S.CELLS)


def _brute_force(cells_rows):
    """The wide rule written out in plain Python."""
    newest = {}
    for k, fam, q, ver, val in cells_rows:
        if fam == "user" and bytes(q) == b"u1" and (bytes(k) not in newest or ver > newest[bytes(k)][0]):
            newest[bytes(k)] = (ver, bytes(val))
    out = []
    for k, fam, q, ver, val in cells_rows:
        user = newest.get(bytes(k))
        if fam == "comm" and user is not None and bytes(q) == user[1]:
            out.append((_text(k), _text(user[1]), ver, _text(val)))
    return out


def _text(raw) -> str:
    return bytes(raw).decode("utf-8", "replace")


def test_wide_reports_on_table(spark, mid_dir):
    expected = _brute_force(read_cells(spark, mid_dir).collect())
    assert_same_bag(wide_queries.index_wide_rows(spark, mid_dir).collect(), expected)
    top = _most(Counter(r[0] for r in expected), 1)[0]
    assert_same_bag(wide_queries.lookup_wide_row(spark, mid_dir).collect(), [r for r in expected if r[0] == top])


def _most(counts: Counter, n: int) -> list:
    """The n most frequent keys, ties by smallest bytes."""
    return [k for k, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n]]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """The made-up cells and a few made-up reviews as a folder of tables."""
    folder = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame(CELLS, S.CELLS).write.parquet(f"{folder}/review_cells.parquet")
    reviews = [("20000001", "a***b", None, "t"), ("20000001", "a***b", None, "t"), ("2", None, None, "t"), ("2", "", None, None)]
    spark.createDataFrame(reviews, S.REVIEWS).write.parquet(f"{folder}/reviews.parquet")
    return folder


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_every_wide_report_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    cells = read_cells(spark, data_dir).collect()
    reviews = _brute_force(cells)
    keys = {_text(c.row_key) for c in cells}
    newest = {}
    for c in sorted((c for c in cells if c.family == "user" and bytes(c.qualifier) == b"u1"), key=lambda c: c.version):
        newest[_text(c.row_key)] = _text(c.value)
    per_key, per_user = Counter(r[0] for r in reviews), Counter(r[1] for r in reviews)
    typed = Counter(r.product_id + r.user_name for r in read_reviews(spark, data_dir).collect() if r.user_name is not None)
    texts = {}
    for key, user, _, text in reviews:
        texts.setdefault((key, user), []).append(text)
    prefix = _most(Counter(k[:8] for k in keys if len(k) >= 8), 1)[0]
    users = _most(per_user, 3)
    expected = {
        wide_queries.decode_cells: [(_text(c.row_key), c.family, _text(c.qualifier), c.version, _text(c.value)) for c in cells],
        wide_queries.list_row_keys: [(k,) for k in keys],
        wide_queries.split_key: [(k, k[:8], k[8:]) for k in keys],
        wide_queries.wide_column_value: list(newest.items()),
        wide_queries.lookup_wide_users: [r for r in reviews if r[1] in users],
        wide_queries.wide_text_reconcile: [(k, typed[k], per_key[k]) for k in typed.keys() | per_key.keys()],
        wide_queries.wide_table_search_job: [r for r in reviews if r[0].startswith(prefix)],
        wide_queries.wide_table_key_scan_job: [(k, newest.get(k), per_key[k]) for k in keys],
        wide_queries.wide_table_packed_index_job: [(*k, ";".join(sorted(t, key=str.encode))) for k, t in texts.items()],
    }
    for report, rows in expected.items():
        assert_same_bag(report(spark, data_dir).collect(), rows)


def test_tables_are_created_only_when_missing(spark, mid_dir, scratch):
    name = "cells_for_test_" + scratch.rsplit("-", 1)[-1].lower()
    register_table(spark, name, f"{mid_dir}/review_cells.parquet")
    before = ensure_table(spark, name).count()
    assert before == ensure_table(spark, name).count() == read_cells(spark, mid_dir).count()
    fresh = ensure_table(spark, name + "_new", S.CELLS, location=f"{scratch}/new_table")
    assert fresh.count() == 0 and fresh.schema == ensure_table(spark, name + "_new").schema
    assert scan_wide_table(spark, table=name).count() == before

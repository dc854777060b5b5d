"""Shards against a plain running sum, on small made-up rows with odd cases."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from revscope.llm.queries import shard_documents
from revscope.llm.sharding import balanced_shards, text_size, write_shards


def _expected(sizes: list[int], shards: int) -> list[int]:
    """Shard of each row in order: where the middle of its bytes falls."""
    total, before, out = max(sum(sizes), 1), 0, []
    for size in sizes:
        out.append(min(int((before + size / 2) / total * shards), shards - 1))
        before += size
    return out


def test_shards_follow_the_running_sum(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([1, 5, 9, 400]), "kept", 7) for i in range(500)]
    table = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "doc_id int, size long, part string, shard int").repartition(7)
    got = sorted(balanced_shards(table, F.col("size"), 6, "doc_id").collect())
    assert [(r.doc_id, r.size, r.part) for r in got] == [row[:3] for row in rows]
    assert [r.shard for r in got] == _expected([row[1] for row in rows], 6)
    for shard in range(6):
        assert [r.slot for r in got if r.shard == shard] == list(range(sum(r.shard == shard for r in got)))


def test_equal_and_null_rows_fill_several_shards(spark):
    rows = [(None, None)] * 3 + [("same", 10)] * 90
    got = balanced_shards(spark.createDataFrame(rows, "name string, size int"), F.col("size"), 9, "name").collect()
    assert sorted(sum(r.size or 0 for r in got if r.shard == s) for s in range(9)) == [100] * 9
    assert {r.shard for r in got if r.name is None} == {0}
    assert len({(r.shard, r.slot) for r in got}) == 93


def test_empty_table_and_rows_without_size(spark):
    none = spark.createDataFrame([], "name string, size int")
    assert balanced_shards(none, F.col("size"), 4, "name").columns == ["name", "size", "shard", "slot"]
    assert balanced_shards(none, F.col("size"), 4, "name").count() == 0
    flat = spark.createDataFrame([("a", 0), ("b", -3)], "name string, size int")
    assert {r.shard for r in balanced_shards(flat, F.col("size"), 4, "name").collect()} == {0}


def test_written_shards_hold_their_texts(spark, scratch):
    texts = [None, "", "é" * 50, *("word " * n for n in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    write_shards(balanced_shards(docs, text_size(F.col("text")), 3, "doc_id"), f"{scratch}/shards")
    sizes = []
    for shard in range(3):
        part = spark.read.parquet(f"{scratch}/shards/shard={shard}").orderBy("slot").collect()
        assert [r.text for r in part] == [texts[r.doc_id] for r in part]
        sizes.append(sum(len((r.text or "").encode()) + 8 for r in part))
    assert max(sizes) - min(sizes) < 2 * (200 + 8)


def test_all_documents_are_sharded(spark, small_dir, data_root):
    for folder in (small_dir, str(data_root / "odd")):
        docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = sorted(shard_documents(spark, folder).collect())
        assert [(r.doc_id, r.size, r.text_crc32) for r in rows] == [(k, len(v) + 8, zlib.crc32(v)) for k, v in sorted(docs.items())]
        assert [r.shard for r in rows] == _expected([r.size for r in rows], 24)
        assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}

"""Ranked search against scores computed for every document, on small made-up rows and whole tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from revscope.llm import ranking
from revscope.llm.queries import rank_for_items
from revscope.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> list[str]:
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def _best(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    counts = {d: Counter(_terms(t)) for d, t in docs if _terms(t)}
    total, length = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 100 - 75 + (75 * c.total() * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize(("cells", "block_terms"), [(1 << 23, 8192), (700, 20)])
def test_small_rows_equal_all_scores(spark, monkeypatch, cells, block_terms):
    """Also with few documents a table and few items a block."""
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block_terms)
    draw = random.Random(8)
    words = ["the", "The", "été", "ÉTÉ", "x1", "x-1", "of", "rare", "日本", *(f"w{i}" for i in range(40))]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([1, 3, 30, 200]))) for _ in range(150)]
    texts += [None, "", " .,;", texts[3], texts[3], "the" * 5000, "\x7f[rare]{of}"]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([1, 5, 12])))) for i in range(25)]
    items += [(100, None), (101, "unknown words"), (102, "rare rare RARE"), (103, "?"), (None, "x1")]
    table = spark.createDataFrame([(*d, 1, "a") for d in docs], "doc_id int, text string, item int, score string").repartition(5)
    got = rank_documents(table, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_best(docs, items), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a word")], "doc_id int, text string"), spark.createDataFrame([(1, "a word")], "item_id int, text string")
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0
    assert rank_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_whole_tables_equal_all_scores(spark, small_dir, data_root):
    for folder in (small_dir, str(data_root / "odd")):
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert sorted(map(tuple, rank_for_items(spark, folder).collect())) == sorted(_best(docs, items))

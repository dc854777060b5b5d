"""The best documents for each query text, by a search down two trees at once.

Documents and queries are vectors over the terms of the queries: of each document
how far a term's occurrences count, of each query the weights of its terms. A score is
their product. Both sides form trees whose nodes hold the largest value of every term
below them, so the product of two nodes is a bound for all scores between them. A pair
of nodes whose bound is under the weakest of the best scores that its queries have so
far is left out, with all documents and queries below it. Nothing else is left out,
hence the result is exact.

Queries come in blocks of a bounded vocabulary. The documents of a block are counted in
one pass and searched in a second one, in which each task keeps the best few of its own
documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from revscope.llm.quality import slices
from revscope.llm.words import stored

#: Distinct terms of the queries that are searched together, and values in a task's table of documents.
BLOCK_TERMS = 8192
CELLS = 1 << 23
#: Children of a node in the tree of documents and in that of queries.
DOC_FAN, QUERY_FAN = 16, 6
#: Letters and digits of terms in lower case, by byte; 0 ends a term. Bytes from 128 on belong to other letters.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 0 for b in (ord(chr(b).lower()) if b < 128 else b for b in range(256))], np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Terms of each text (null: none): the number of the text that each stands in, and the terms."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return np.zeros(0, np.int64), pa.array([], pa.large_string())
    letters = TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = letters > 0
    starts = np.append(True, ~inside[:-1])
    starts[ends[:-1][ends[:-1] < len(letters)]] = True
    starts = np.flatnonzero(starts & inside)
    offsets = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[inside]))
    return np.searchsorted(ends, starts, side="right") - 1, terms


def _ranges(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Of each document with a term: doc, n (its terms), the numbers of its terms in the vocabulary, and how often each occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                owner, terms = split_terms(batch.column(1))
                n = np.bincount(owner, minlength=batch.num_rows)
                known = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
                cells, times = np.unique((owner * len(vocabulary) + known)[known >= 0], return_counts=True)
                lists = _ranges(np.bincount(cells // max(len(vocabulary), 1), minlength=batch.num_rows))
                numbers, often = (pa.ListArray.from_arrays(lists, x.astype(np.int32)) for x in (cells % max(len(vocabulary), 1), times))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), numbers, often], names=["doc", "n", "terms", "times"]).filter(pa.array(n > 0))

    return docs.mapInArrow(counted, "doc bigint, n bigint, terms array<int>, times array<int>")


@dataclass
class Queries:
    """A node over the queries `first` to `last`, with the largest weight of each of their terms."""

    first: int
    last: int
    terms: np.ndarray
    most: np.ndarray
    below: list[Queries] = field(default_factory=list)


def query_tree(queries: list[dict[int, int]]) -> Queries:
    """Tree over queries, each given as the weights of its terms by number."""
    level = [Queries(i, i + 1, np.array(list(q), np.int64), np.array(list(q.values()), np.int64)) for i, q in enumerate(queries)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), QUERY_FAN):
            below = level[at : at + QUERY_FAN]
            terms, place = np.unique(np.concatenate([node.terms for node in below]), return_inverse=True)
            most = np.zeros(len(terms), np.int64)
            np.maximum.at(most, place, np.concatenate([node.most for node in below]))
            above.append(Queries(below[0].first, below[-1].last, terms, most, below))
        level = above
    return level[0]


class Best:
    """The k best documents of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries
        self.weakest = np.ones(queries, np.int64)  # a score of 0 is no match

    def offer(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.found[query][0], docs), np.append(self.found[query][1], scores)
        first = np.lexsort((docs, -scores))[: self.k]
        self.found[query] = docs[first], scores[first]
        if len(first) == self.k:
            self.weakest[query] = scores[first[-1]]


def search_trees(queries: Queries, docs: np.ndarray, table: np.ndarray, best: Best) -> None:
    """Offer every document that can be among the best to its queries.

    table has a row for each term and a column for each document. Neighbouring
    columns form the tree of documents.
    """
    levels = [table]
    while levels[-1].shape[1] > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], DOC_FAN), axis=1))

    def visit(node: Queries, level: int, columns: np.ndarray) -> None:
        bounds = node.most @ levels[level][node.terms[:, None], columns]
        near = bounds >= best.weakest[node.first : node.last].min()
        if not near.any():
            return
        columns = columns[near]
        if not level and not node.below:
            best.offer(node.first, docs[columns], bounds[near])
            return
        if level:
            columns = (columns[:, None] * DOC_FAN + np.arange(DOC_FAN)).ravel()
            columns = columns[columns < levels[level - 1].shape[1]]
        for below in node.below or [node]:
            visit(below, max(level - 1, 0), columns)

    visit(queries, len(levels) - 1, np.arange(levels[-1].shape[1]))


def _search_block(docs: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    """Best documents of each task for the queries of a block, as (item, doc, score)."""
    vocabulary = pa.array(sorted(set().union(*(terms for _, terms in block))), pa.large_string())
    counted = stored(count_terms(docs, vocabulary), "terms")
    total, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per term of the block
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    number = {term: i for i, term in enumerate(vocabulary.to_pylist())}
    queries = [(item, {number[t]: n * int(weights[number[t]]) for t, n in terms.items()}) for item, terms in block]
    queries.sort(key=lambda q: max(q[1], key=lambda t: (q[1][t], t)))  # queries with the same weightiest term are neighbours
    items, tree = [item for item, _ in queries], query_tree([q for _, q in queries])
    columns = max(1, CELLS // len(vocabulary))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for whole in batches:
            for at in range(0, whole.num_rows, columns):
                batch = whole.slice(at, columns)
                doc, n = (batch.column(i).to_numpy() for i in range(2))
                terms, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                owner = np.repeat(np.arange(len(doc)), pc.list_value_length(batch.column(2)).to_numpy())
                norm = 25 + 75 * n * total // length
                values = 1_000_000_000 * times // (1000 * times + 8 * norm[owner])
                weightiest = np.full(len(doc), -1)
                rising = np.argsort(weights[terms] * values, kind="stable")
                weightiest[owner[rising]] = terms[rising]  # the last one stays
                order = np.argsort(weightiest, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                table = np.zeros((len(vocabulary), len(doc)), np.int32)
                table[terms, place[owner]] = values
                search_trees(tree, doc[order], table, best)
        rows = [np.concatenate(x) for x in zip(*((np.full(len(d), item), d, s) for item, (d, s) in zip(items, best.found, strict=True)), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in rows], names=["item", "doc", "score"])

    return counted.mapInArrow(searched, "item bigint, doc bigint, score bigint")


def _blocks(items: Iterator[Row]) -> Iterator[list[tuple[int, Counter]]]:
    """Queries with a term, in blocks of BLOCK_TERMS distinct terms or little more."""
    block, seen = [], set()
    for row in items:
        terms = Counter(split_terms(pa.array([row.text], pa.string()))[1].to_pylist())
        if terms:
            block.append((row.item, terms))
            seen.update(terms)
        if len(seen) >= BLOCK_TERMS:
            yield block
            block, seen = [], set()
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, *, text: str = "text", key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """The k best documents for each row of `items`, as item_key, rank (from 1), key and score.

    Terms are runs of ASCII letters, digits and all other characters from code point 128 on; only
    A-Z are lower-cased. A term weighs the more, the fewer documents hold it, and its
    occurrences count the less, the more there are and the longer the document is.
    Equal scores go by the smaller key. Documents that share no weighty term with an
    item are left out, so items may have fewer than k rows or none, as null
    and empty texts do. Keys of documents are unique integers.
    """
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_key).alias("id"), F.col(text).alias("text")), "queries")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = [_search_block(texts, block, k) for block in _blocks(items.select("item", "text").toLocalIterator())]
    every = reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], "item bigint, doc bigint, score bigint")
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "id"), "item").select(F.col("id").alias(item_key), "rank", F.col("doc").alias(key), "score")

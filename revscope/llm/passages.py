"""Passages that documents share, by chaining common word runs.

Sampled runs of words that occur in several documents are seeds. A document's
seeds that point to the same other document are chained where they keep their
order, at a cost for the gaps between them; a Fenwick tree finds the best chain to
extend. Each chain is then aligned word by word, which bridges small edits and
finds where the passage begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.near_copies import edit_distance
from revscope.llm.quality import slices
from revscope.llm.words import compare_pairs, mixed, per_text, runs, stored

SEED_WORDS = 6
#: Of this many neighbouring runs one is a seed, so that any 15 equal words share one.
SEED_WINDOW = 10
SHORTEST_PASSAGE = 50
#: A chain loses this much of a seed's worth, one per word, for each word of a gap on either side.
GAP_COST = 0.12
#: Words of context handed to the alignment on both sides of a chain.
CONTEXT = 64
#: What an edit costs beyond a chain, in words, and how far an alignment may fall behind before it ends.
EDIT_COST = 3
LARGEST_DROP = 20
TRIPLE = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
#: Parts of a passage that stand in different documents join over as many words between them.
TOUCHING = 2
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def seeds(words: np.ndarray, size: int = SEED_WORDS, window: int = SEED_WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds: the least run of every window."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values = runs(words, size)
    order = mixed(values)
    span = min(window, len(values))
    least = np.lib.stride_tricks.sliding_window_view(order, span).argmin(axis=1) + np.arange(len(values) - span + 1)
    at = np.unique(least)
    return at, values[at]


class _Fenwick:
    """Best chain among those that end before a place."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def before(self, place: int) -> tuple[float, int]:
        found = 0.0, -1
        while place:
            found = max(found, self.best[place])
            place &= place - 1
        return found

    def add(self, place: int, chain: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], chain)
            place += place & -place


def chains(here: list[int], there: list[int], size: int = SEED_WORDS, gap_cost: float = GAP_COST) -> list[tuple[int, int, int, int]]:
    """Collinear chains of seeds as (start, end, start there, end there).

    A seed is worth its words. The gap cost is linear, so a chain's score plus the
    cost up to its end ranks all chains alike for every later seed. Seeds at one
    place never follow each other.
    """
    order = sorted(range(len(here)), key=lambda i: (here[i], -there[i]))
    rank = {place: i for i, place in enumerate(sorted(set(there)))}
    tree, score, back = _Fenwick(len(rank)), [0.0] * len(here), [-1] * len(here)
    for i in order:
        best, j = tree.before(rank[there[i]])
        gain = best - gap_cost * (here[i] + there[i])
        if j >= 0 and gain > 0:
            score[i], back[i] = size + gain, j
        else:
            score[i] = float(size)
        tree.add(rank[there[i]], (score[i] + gap_cost * (here[i] + there[i]), i))
    out, used = [], set()
    for i in sorted(range(len(here)), key=lambda i: -score[i]):
        if i in used:
            continue
        first = i
        while True:
            used.add(first)
            if back[first] < 0 or back[first] in used:
                break
            first = back[first]
        out.append((here[first], here[i] + size, there[first], there[i] + size))
    return out


def _chain_pairs(part: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
    """Chains of consecutive rows that belong to one pair of documents each."""
    doc, other, here, there = (part[c].tolist() for c in ("doc", "other", "place", "other_place"))
    out = []
    for start, stop in zip([0, *cuts], cuts, strict=False):
        out += [(doc[start], other[start], a, b, c, d) for a, b, c, d in chains(here[start:stop], there[start:stop])]
    return pd.DataFrame(out, columns=["a", "b", "a_from", "a_to", "b_from", "b_to"])


def _triples(words: np.ndarray) -> list[int]:
    """A number for every three consecutive words; equal ones have the same."""
    return (words[:-2] + words[1:-1] * TRIPLE[0] + words[2:] * TRIPLE[1]).tolist()


def reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many words of each text go on alike, over inserted, deleted and replaced words.

    Each edit must be made up for by two or three equal words. By the number of edits, the
    furthest place on each diagonal of the alignment is kept, as long as it is not
    too far behind the best.
    """
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    start = int(same.argmin()) if n else 0
    if not n or same[start]:
        return n, n
    a, b = a[start:], b[start:]
    # An edit costs more than two equal words bring in, so without three in a row nothing is gained.
    if set(_triples(a)).isdisjoint(_triples(b)):
        return start, start
    a, b = a.tolist(), b.tolist()
    front, edits, best, found = {0: 0}, 0, 0.0, (0, 0)
    while front:
        kept = {}
        for shift, i in front.items():
            j = i - shift
            while i < len(a) and j < len(b) and a[i] == b[j]:
                i, j = i + 1, j + 1
            gain = (i + j) / 2 - EDIT_COST * edits
            if gain > best:
                best, found = gain, (i, j)
            if gain >= best - LARGEST_DROP:
                kept[shift] = i
        front, edits = {}, edits + 1
        for shift, i in kept.items():
            for to, place in ((shift, i + 1), (shift + 1, i + 1), (shift - 1, i)):
                if place <= len(a) and place - to <= len(b) and place > front.get(to, -1):
                    front[to] = place
    return start + found[0], start + found[1]


def shared_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", *, shortest: int = SHORTEST_PASSAGE, similarity: float = 0.8) -> DataFrame:
    """Passages of at least `shortest` words that stand in an earlier document too.

    Returns key, start_word, end_word, n_words, and other_id, other_start,
    other_end: a document with a smaller key in which (most of) the passage
    stands, and where. Words are counted from 0 between ASCII white space and
    compared without case and outer punctuation; aligned parts agree to
    `similarity` by edits. Parts found in different documents join to one passage
    if they touch. Null, empty and short texts have none. Repeats within one
    document do not count. Keys are unique integers; other columns are left out.
    """

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                found = [seeds(w) for w in per_text(batch.column(1))]
                ids = np.repeat(batch.column(0).to_numpy(), [len(at) for at, _ in found])
                at, values = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(values.astype(np.int64))], names=["doc", "place", "seed"])

    def chained(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by document and other document; a pair may go on in the next part.
        rest = None
        for part in parts:
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            pair = part.doc.to_numpy(), part.other.to_numpy()
            cuts = np.flatnonzero((np.diff(pair[0]) != 0) | (np.diff(pair[1]) != 0)) + 1
            last = cuts[-1] if len(cuts) else 0
            rest = part.iloc[last:]
            yield _chain_pairs(part.iloc[:last], cuts)
        if rest is not None:
            yield _chain_pairs(rest, np.array([len(rest)]))

    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    drawn = stored(texts.mapInArrow(seeded, "doc bigint, place int, seed bigint"), "seeds")
    firsts = drawn.groupBy("seed").agg(F.min(F.struct("doc", "place")).alias("first"), F.max("doc").alias("last")).where("first.doc <> last").drop("last")
    hits = drawn.join(stored(firsts, "first-seeds"), "seed").where("doc <> first.doc").select("doc", "place", F.col("first.doc").alias("other"), F.col("first.place").alias("other_place"))
    links = hits.repartition("doc", "other").sortWithinPartitions("doc", "other", "place").mapInPandas(chained, "a bigint, b bigint, a_from int, a_to int, b_from int, b_to int")
    pairs = stored(links.withColumn("pair", F.xxhash64("a", "b", "a_from", "b_from", "a_to")), "chains")

    def aligned(a: np.ndarray, b: np.ndarray, pair: dict) -> dict | None:
        a_size, b_size = pair["a_to"] - pair["a_from"], pair["b_to"] - pair["b_from"]
        a_at, b_at = min(CONTEXT, pair["a_from"]), min(CONTEXT, pair["b_from"])
        a_end, b_end = a_at + a_size, b_at + b_size
        if edit_distance(a[a_at:a_end], b[b_at:b_end], int((1 - similarity) * max(a_size, b_size))) is None:
            return None
        before, after = reach(a[:a_at][::-1], b[:b_at][::-1]), reach(a[a_end:], b[b_end:])
        return {"doc": pair["a"], "other": pair["b"], "start": pair["a_from"] - before[0], "stop": pair["a_to"] + after[0], "other_start": pair["b_from"] - before[1], "other_stop": pair["b_to"] + after[1]}

    parts = compare_pairs(docs, pairs, aligned, "doc bigint, other bigint, start bigint, stop bigint, other_start bigint, other_stop bigint", text, key, CONTEXT)
    by_start = Window.partitionBy("doc").orderBy("start", "stop", "other")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached + TOUCHING, 0).otherwise(1)
    numbered = parts.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(by_start))
    longest = F.max(F.struct((F.col("stop") - F.col("start")).alias("n"), -F.col("other"), "other", "other_start", "other_stop")).alias("part")
    merged = numbered.groupBy("doc", "passage").agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), longest)
    return merged.withColumn("n_words", F.col("end_word") - F.col("start_word")).where(F.col("n_words") >= shortest).select(
        F.col("doc").alias(key), "start_word", "end_word", "n_words", F.col("part.other").alias("other_id"), F.col("part.other_start").alias("other_start"), F.col("part.other_stop").alias("other_end")
    )


def cut_passages(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without the given passages (key, start_word, end_word).

    What stands between the remaining words stays. Documents of which no word is
    left go; those without a passage stay as they are, null texts too.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, found in zip(texts, spans, strict=True):
            if found is not None and value is not None:
                starts = [m.start() for m in WORD.finditer(value)] + [len(value)]
                for start, stop in sorted(((x["start_word"], x["end_word"]) for x in found), reverse=True):
                    value = value[: starts[start]] + value[starts[stop] :]
            out.append(value)
        return pd.Series(out, dtype=object)

    spans = passages.groupBy(F.col(key).alias("doc")).agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    whole = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    joined = whole.join(spans, F.col(f"row.`{key}`") == F.col("doc"), "left")
    changed = joined.withColumn("left", cut(F.col(f"row.`{text}`"), "spans")).where(F.col("spans").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return changed.select(*(F.col("left").alias(name) if name == text else F.col(f"row.`{name}`") for name in docs.columns))

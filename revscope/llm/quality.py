"""Quality rules on word counts, symbols, repeated lines and repeated passages.

Repetition is measured on a suffix array of each document's words. Suffixes that
share a long prefix stand next to each other in it, and the longest common
prefixes of neighbours give every repeated passage, however long, at any place.
All documents of a batch are sorted together; words of different documents
never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text processed at a time, in bytes; one longer document is processed alone.
SLICE_BYTES = 2_000_000
SYMBOLS = r"[#*$%&|<>]"


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about SLICE_BYTES together."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: the number of the text that each stands in, and the words."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return owner.filter(real).to_numpy(), words.filter(real)


def suffix_array(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of many short texts, and the common prefix of each with the next one.

    Suffixes end with their text. Each pass doubles the length by which they are
    told apart and sorts only those that are still tied.
    """
    n = len(symbols)
    ends = np.searchsorted(owner, owner, side="right")  # where each symbol's text ends
    key = owner.astype(np.int64) * (int(symbols.max(initial=0)) + 1) + symbols
    order = np.argsort(key, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1

    def regroup(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank sorted suffixes by the first place of their group; return the places still tied."""
        new = np.ones(len(places), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.maximum.accumulate(np.where(new, places, 0))
        rank[order[places]] = first
        alone = new & np.append(new[1:], True)
        return places[~alone]

    tied = regroup(np.arange(n), key[order])
    levels, length = [(1, rank.astype(np.int32))], 1
    while len(tied):
        at = order[tied]
        after = np.where(at + length < ends[at], at + length, n)
        keys = rank[at] * (n + 1) + rank[after] + 1
        by = np.argsort(keys, kind="stable")
        order[tied] = at[by]
        tied = regroup(tied, keys[by])
        length *= 2
        levels.append((length, rank.astype(np.int32)))
    common = np.zeros(n, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    open_ = np.arange(max(n - 1, 0))
    for length, ranks in reversed(levels):
        a, b = left[open_] + common[open_], right[open_] + common[open_]
        fits = (a + length <= ends[left[open_]]) & (b + length <= ends[right[open_]])
        same = fits & (ranks[np.minimum(a, n)] == ranks[np.minimum(b, n)])
        common[open_[same]] += length
    return order, common


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in at least one of the given spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def repeated(symbols: np.ndarray, owner: np.ndarray, window: int, shortest: int, texts: int) -> dict[str, np.ndarray]:
    """Per text: words in windows that recur, words in recurring passages of at least `shortest` words, the longest of these."""
    n = len(symbols)
    if not n:
        return {k: np.zeros(texts, np.int64) for k in ("window_words", "passage_words", "longest")}
    order, common = suffix_array(symbols, owner)
    reach = np.zeros(n, np.int64)
    reach[order] = np.maximum(common, np.append(0, common[:-1]))
    count = lambda mask: np.bincount(owner[mask], minlength=texts)
    at, long = np.flatnonzero(reach >= window), np.flatnonzero(reach >= shortest)
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, owner, reach)
    return {"window_words": count(covered(at, reach[at], n)), "passage_words": count(covered(long, reach[long], n)), "longest": longest}


def _measure(batch: pa.RecordBatch, window: int, shortest: int) -> list[np.ndarray]:
    texts, n = batch.column(1), batch.num_rows
    owner, words = split_words(texts)
    symbols = words.dictionary_encode().indices.to_numpy()
    found = repeated(symbols, owner, window, shortest, n)
    lines = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    of, line = pc.list_parent_indices(lines), lines.flatten()
    real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(line)), 0)
    of, code = of.filter(real).to_numpy(), line.filter(real).dictionary_encode().indices.to_numpy()
    _, first = np.unique(of * (int(code.max(initial=0)) + 1) + code, return_index=True)
    count = lambda who, weights=None: np.bincount(who, weights, n).astype(np.int64)
    return [
        count(owner), count(owner, pc.utf8_length(words).to_numpy()), pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        count(of) - count(of[first]), found["window_words"], found["passage_words"], found["longest"],
    ]


def quality_rules(
    docs: DataFrame, text: str = "text", key: str = "doc_id", *, fewest_words: int = 10, window: int = 5, most_window_percent: int = 20,
    shortest_repeat: int = 10, most_repeat_share: float = 0.15, longest_repeat: int = 200,
) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    repeat_share, longest_repeat, base_failed and kept. A text fails at first if
    it has under `fewest_words` words, or over `most_window_percent` percent of
    them stand in `window`-word windows that occur twice. It also goes if
    repeated passages of `shortest_repeat` words or more cover over
    `most_repeat_share` of it, or one passage of over `longest_repeat` words
    recurs. Null and empty texts have no words and fail. Every input row gives a
    row, repeated ones too; other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "passage_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in _measure(batch, window, shortest_repeat))], names=[key, *names])

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"{x} bigint" for x in names))
    share = F.coalesce(F.col("passage_words") / F.nullif("n_words", F.lit(0)), F.lit(0.0))
    return (
        found.withColumn("repeat_share", share).drop("passage_words")
        .withColumn("base_failed", (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_window_percent * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("repeat_share") <= most_repeat_share) & (F.col("longest_repeat") <= longest_repeat))
    )

"""Language identification: known words first, shorter and shorter letter runs for the rest.

A word seen in training scores by its log frequency in each language. An unseen
word falls back to the longest letter n-grams of it that are known, so that new
forms are judged by their endings and letter pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits and number signs, which word characters include, but letters don't.
NUMBERS = "".join(c for c in map(chr, range(0x20000)) if c.isalnum() and not c.isalpha())
WORD = re.compile(rf"[^\W_{NUMBERS}]+")
#: Words and the few number signs that \d leaves out; unlike WORD, it takes hardly any time.
RUN = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Rows that a model learns from at most.
TRAINING_ROWS = 2_000
LONGEST_GRAM = 4
#: Words kept scored in each worker.
CACHED_WORDS = 200_000


@dataclass
class LanguageModel:
    """Log frequencies by language; tables[0] holds words, tables[n] letter n-grams."""

    languages: list[str]
    tables: list[dict[str, tuple[float, ...]]]

    def word(self, word: str) -> tuple[float, ...]:
        """Log frequency of a word in each language, by its longest known parts."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        marked = f" {word} "
        for n in range(len(self.tables) - 1, 0, -1):
            table = self.tables[n]
            found = [table[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in table]
            if found:
                return tuple(sum(logs) / len(found) for logs in zip(*found, strict=True))
        return (0.0,) * len(self.languages)


class _Words(dict):
    """Word to its row in a table of scores, filled on demand."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((CACHED_WORDS, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.scores[row] = self.model.word(word)
        return row

    def total(self, counts: Counter) -> np.ndarray:
        """Summed scores of the words of one text, CACHED_WORDS different ones at a time."""
        if len(self) + len(counts) > CACHED_WORDS:
            self.clear()
        todo, total = list(counts.items()), np.zeros(len(self.model.languages))
        for at in range(0, len(todo), CACHED_WORDS):
            if at:
                self.clear()
            words, n = zip(*todo[at : at + CACHED_WORDS], strict=True)
            total += np.array(n, float) @ self.scores[list(map(self.__getitem__, words))]
        return total


def count_words(text: str) -> Counter:
    """How often each lower-case word stands in a text. Only runs with a number sign in them are split by WORD."""
    counts = Counter(RUN.findall(text.lower()))
    for run in [x for x in counts if not x.isalpha()]:
        n = counts.pop(run)
        for word in WORD.findall(run):
            counts[word] += n
    return counts


def _table(counts: DataFrame, unit: str, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequencies of all units, relative to their mean over the languages."""
    by = counts.groupBy(unit).agg(*(F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)))
    units, *found = by.toArrow().columns
    if not len(units):
        return {}
    n = np.column_stack([x.to_numpy() for x in found]).astype(float)
    logs = np.log(n + 0.5) - np.log(n.sum(0) + 0.5 * len(n))
    return dict(zip(units.to_pylist(), map(tuple, (logs - logs.mean(1, keepdims=True)).tolist()), strict=True))


def train_languages(docs: DataFrame, learn: Column | None = None, text: str = "text", lang: str = "lang", key: str = "doc_id", *, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from at most about `rows` rows that have text and a language and fulfil `learn`.

    Rows are drawn by a hash of their key. Word and n-gram counts are made by
    Spark, and those of all words and n-grams of the drawn rows come to the driver.
    Without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & (F.lit(True) if learn is None else learn))
    there = labelled.count()
    parts = 1_000_000
    kept = labelled.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(parts)) < min(parts, math.ceil(parts * rows / max(there, 1))))
    words = (
        kept.select(F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    )
    languages = [row[0] for row in words.select("lang").distinct().orderBy("lang").collect()]
    tables = [_table(words, "word", languages)]
    for size in range(1, LONGEST_GRAM + 1):
        starts = words.where(F.length("word") + 2 >= size).select("lang", "n", "word", F.explode(F.sequence(F.lit(1), F.length("word") + 3 - size)).alias("at"))
        grams = starts.select("lang", "n", F.substring(F.concat(F.lit(" "), "word", F.lit(" ")), F.col("at"), F.lit(size)).alias("gram"))
        tables.append(_table(grams, "gram", languages))
    words.unpersist()
    return LanguageModel(languages, tables)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The likeliest language of every whole text, with its probability.

    Returns key, lang_pred and score. Texts that are null or have no letters, and
    all texts under a model without languages, get `und` and 0. The probability
    weighs the evidence by the root of the word count, since neighbouring words
    are no independent witnesses. Equal texts get equal answers, each row its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def judge(words: _Words, found: str | None) -> tuple[str, float]:
        counts = count_words(found or "")
        if not counts or not words.model.languages:
            return UNKNOWN, 0.0
        sums = words.total(counts)
        odds = np.exp((sums - sums.max()) / math.sqrt(counts.total()))
        best = int(np.argmax(sums))
        return words.model.languages[best], float(odds[best] / odds.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [judge(words, t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=[key, "lang_pred", "score"])

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")

"""Whole texts as arrays of word hashes, and pairs of documents brought together by their words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revscope.llm.quality import slices, split_words
from revscope.session import run_folder

#: Signs that are cut from both ends of a word before words are compared.
TRIMMED = ".,;:!?\"'()[]{}*#$%&|<>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once under the shared folder and read it back, which cuts its lineage."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text that each word stands in, and a 64-bit hash of its case-blind, trimmed form."""
    owner, words = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), TRIMMED)
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False) if len(plain) else np.zeros(0, np.uint64)
    return owner, hashes[coded.indices.to_numpy()]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each `size` consecutive words; texts of fewer words have one, over all of them."""
    size = max(1, min(size, len(hashes)))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : len(hashes) - size + 1 + i])
    return out


def per_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text in turn."""
    owner, hashes = word_hashes(texts)
    yield from np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts)))) if len(texts) else []


def compare_pairs(docs: DataFrame, pairs: DataFrame, compare: Callable[[np.ndarray, np.ndarray, dict], dict | None], schema: str, text: str, key: str, context: int = 0) -> DataFrame:
    """Call compare(words_a, words_b, pair) for every pair; rows of what isn't None.

    pairs has long columns `a` and `b` (keys of docs), `a_from`, `a_to`, `b_from`,
    `b_to` (the words needed of each, to which `context` words are added on both
    sides where the document has them) and `pair` (a unique id). Texts are hashed
    once for the join (the pairs have no size bound, so none are broadcast), and of each only what its pairs need goes on from there; a
    document in very many pairs is split by adaptive execution.
    """
    spans = ["a", "b", "a_from", "a_to", "b_from", "b_to"]
    sides = pairs.select("pair", *spans, F.explode(F.array(*(
        F.struct(F.col(s).alias("doc"), F.lit(i).alias("side"), F.greatest(F.col(f"{s}_from") - context, F.lit(0)).alias("start"), (F.col(f"{s}_to") + context).alias("stop"))
        for i, s in enumerate("ab")
    ))).alias("x")).select("pair", *spans, "x.*")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                words = [w.astype("<u4").tobytes() for w in per_text(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["doc", "words"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict | None = None
        for batch in batches:
            names = batch.schema.names
            for at in range(0, batch.num_rows, 500):
                out = []
                # Numbers come out of NumPy several times as fast as out of Arrow.
                columns = [c.to_pylist() if c.null_count or pa.types.is_binary(c.type) else c.to_numpy().tolist() for c in batch.slice(at, 500).columns]
                for values in zip(*columns, strict=True):
                    row = dict(zip(names, values, strict=True))
                    if row["side"] == 0 or held is None:  # documents may be given twice
                        held = row if row["side"] == 0 else None
                        continue
                    found = compare(np.frombuffer(held["words"], "<u4"), np.frombuffer(row["words"], "<u4"), row)
                    held = None
                    if found is not None:
                        out.append(found)
                yield pa.RecordBatch.from_pylist(out, schema=kind)

    kind = to_arrow_schema(StructType.fromDDL(schema))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    needed = F.expr("substring(words, cast(4 * start + 1 as int), cast(4 * (stop - start) as int))")
    joined = sides.hint("merge").join(texts.mapInArrow(hashed, "doc bigint, words binary"), "doc").select("pair", "side", *spans, needed.alias("words"))
    return joined.repartition("pair").sortWithinPartitions("pair", "side").mapInArrow(compared, schema)

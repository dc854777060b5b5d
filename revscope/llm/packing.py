"""Best-fit packing of documents into fixed-length sequences under conflicts.

Two documents of one source, or two copies of one text, do not share a
sequence. Documents are dealt at random into groups of bounded size, so that any
number of executors pack them side by side; within a group the longest piece
goes first, into the fullest sequence that has room for it and no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Pieces that are packed together in one group, on average.
GROUP_PIECES = 4096


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item, in the order given, for items no longer than the capacity.

    Open bins are kept sorted by what room they have left. The search starts at
    the tightest that fits and goes on to its successors until one has neither
    the item's source nor its cluster in its bitmaps. A null source or cluster
    conflicts with nothing, nor does one that occurs once.
    """
    bits: list[dict] = []
    for values in (sources, clusters):
        shared = [v for v, n in Counter(v for v in values if v is not None).items() if n > 1]
        bits.append({v: 1 << i for i, v in enumerate(shared)})
    room: list[tuple[int, int]] = []
    held: list[list[int]] = []
    out = []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        s, c = bits[0].get(source, 0), bits[1].get(cluster, 0)
        at = bisect_left(room, (length, -1))
        while at < len(room) and (held[room[at][1]][0] & s or held[room[at][1]][1] & c):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
            held[chosen][0] |= s
            held[chosen][1] |= c
        else:
            left, chosen = capacity, len(held)
            held.append([s, c])
        if left > length:
            insort(room, (left - length, chosen))
        out.append(chosen)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in what is missing of each text's number of words and hash of its words."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            key, source, length, cluster, texts = whole.slice(at, 1000).columns
            words = [(t or "").lower().split() for t in texts.to_pylist()]
            hashes = [xxhash.xxh3_64_intdigest(" ".join(w)) - (1 << 63) for w in words]
            filled = pc.coalesce(length, pa.array(map(len, words), pa.int64())), pc.coalesce(cluster, pa.array(hashes, pa.int64()))
            yield pa.RecordBatch.from_arrays([key, source, *filled], names=[*whole.schema.names[:4]])


def pack_documents(
    docs: DataFrame, length: Column | None = None, text: str = "text", key: str = "doc_id", source: str = "source", cluster: Column | None = None,
    *, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign every document to training sequences of `capacity` units.

    Returns one row per piece: key, piece (from 0), start and n_units (where the
    piece stands in its document), bin_id (unique), bin_offset (where it stands in
    the sequence). Units are words between white space unless `length` says
    otherwise. Longer documents are cut into full sequences and a last piece.
    `cluster` names copies; by default rows whose texts have the same words in
    the same case-blind order. Null and empty texts have no units and give no
    piece; a null source conflicts with nothing; repeated rows are packed each.
    """
    kind = docs.schema[key].dataType.simpleString()
    none = F.lit(None).cast("long")
    rows = docs.select(
        F.col(key), F.col(source).cast("string").alias("_source"), (none if length is None else length).cast("long").alias("_length"),
        (none if cluster is None else cluster).cast("long").alias("_cluster"), F.col(text).alias("_text"),
    )
    if length is None or cluster is None:
        rows = rows.mapInArrow(_measure, f"`{key}` {kind}, _source string, _length bigint, _cluster bigint")
    sized = rows.drop("_text").where("_length > 0").checkpoint()
    pieces = sized.select("*", F.posexplode(F.sequence(F.lit(0), F.col("_length") - 1, F.lit(capacity))).alias("piece", "start")).withColumn("n_units", F.least(F.col("_length") - F.col("start"), F.lit(capacity)))
    there = sized.agg(F.sum(F.ceil(F.col("_length") / capacity))).first()[0] or 0
    groups = max(1, round(there / group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_units", key, "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        none = lambda values: [None if pd.isna(v) else v for v in values]
        bins = best_fit(rows.n_units.tolist(), none(rows._source), none(rows._cluster), capacity)
        rows["bin_id"] = rows._group.astype("int64") * (1 << 32) + pd.Series(bins, dtype="int64")
        rows["bin_offset"] = rows.groupby("bin_id").n_units.cumsum() - rows.n_units
        return rows[[key, "piece", "start", "n_units", "bin_id", "bin_offset"]]

    dealt = pieces.drop("_length").withColumn("_group", F.pmod(F.xxhash64(key, "piece", F.lit("deal")), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, f"`{key}` {kind}, piece int, start bigint, n_units bigint, bin_id bigint, bin_offset bigint")

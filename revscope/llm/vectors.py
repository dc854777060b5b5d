"""Near-duplicate vectors, found by binary codes whose errors are known.

Vectors are turned by a random rotation and kept as the signs of their
coordinates, with one stored factor that makes the estimated cosine unbiased, and
as coarse levels that the signs of others are multiplied with. The estimate has a
known spread, so vectors are fetched and computed exactly only where the upper
confidence bound of a pair reaches the threshold. Random hyperplanes bring likely pairs
into common buckets; their number follows the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.graph import connected_components
from revscope.llm.words import stored

SIMILARITY = 0.9
#: Share of pairs exactly at the threshold that no bucket may bring together; closer pairs are lost far less.
MISSED = 0.02
#: Vectors that an average bucket holds, and how many one task compares with as many others.
BUCKET = 128
CHUNK = 2048
BLOCK = 512
#: Standard errors between an estimate and its confidence bound.
CERTAINTY = 4.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def normed(values: list[np.ndarray]) -> np.ndarray:
    """Vectors of one size, each of length one."""
    rows = np.stack(values)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and the correction factor of each."""
    return np.packbits(units >= 0, axis=1), np.abs(units).sum(axis=1) / math.sqrt(units.shape[1])


def coarse(units: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The same vectors in 16 levels, two to a byte, and the step between levels.

    Values are rounded up or down at random, so that products with them stay unbiased.
    """
    step = np.abs(units).max(axis=1) / 7
    levels = np.floor(units / step[:, None] + np.random.default_rng(seed).random(units.shape)) + 8
    levels = np.pad(levels.astype(np.uint8), ((0, 0), (0, units.shape[1] % 2)))
    return levels[:, ::2] << 4 | levels[:, 1::2], step


def upper_bounds(signs: np.ndarray, factor: np.ndarray, levels: np.ndarray, step: np.ndarray, size: int) -> np.ndarray:
    """The largest cosines that the codes of two sets of vectors of this size leave likely.

    A sign code times the other vector, divided by the code's factor, is the cosine on average. Its
    spread comes from the signs (known from the factor) and from the rounding to levels.
    """
    left = (np.unpackbits(signs, axis=1, count=size).astype("f4") * 2 - 1) / math.sqrt(size)
    right = np.stack([levels >> 4, levels & 15], axis=2).reshape(len(levels), -1)[:, :size].astype("f4") - 8
    by_signs = np.maximum(1 - factor**2, 0) / max(size - 1, 1)
    spread = np.sqrt(by_signs[:, None] + (step**2 / 4)[None, :])
    return ((left @ right.T) * step[None, :] + CERTAINTY * spread) / factor[:, None]


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest one that links lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", *, similarity: float = SIMILARITY, seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least `similarity` and group what hangs together.

    Returns key, n_links (other vectors linked directly), component_id (the smallest
    key reachable by links, itself included) and kept (key = component_id). Cosines
    are computed in double precision. Vectors that are null, empty or zero or that
    hold null or non-finite numbers link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once and counted each. Keys are unique
    integers; a row given twice is returned twice and counts as two vectors. Other
    columns are left out.

    Buckets compare codes, an eighth of the size of the vectors or less. Only vectors with a partner
    that may be near are then brought together whole, in the bucket where the two met first.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    valid = rows.where("v is not null and size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(v, x -> x <> 0)")
    known = stored(valid.groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    counted = known.agg(F.count("*"), F.max(F.size("v"))).first()
    bits = max(1, math.ceil(math.log2(max(counted[0], 1) / BUCKET))) if counted[0] > BUCKET else 0
    chance = (1 - math.acos(similarity) / math.pi) ** bits
    tables = 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - chance))

    place = ["size", "number", "bucket", "low", "high"]

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, planes = {}, {}
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                nodes, values = whole.slice(at, 2000).columns
                sizes = values.value_lengths().to_numpy()
                flat = np.split(values.flatten().to_numpy(), np.cumsum(sizes)[:-1])
                for size in np.unique(sizes):
                    mine = np.flatnonzero(sizes == size)
                    if size not in turns:
                        turns[size] = rotation(int(size), seed)
                        planes[size] = np.random.default_rng(seed + 1).standard_normal((int(size), tables * bits))
                    units = normed([flat[i] for i in mine]) @ turns[size]
                    sides = (units @ planes[size] > 0).reshape(len(mine), tables, bits)
                    keys = sides @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros((len(mine), tables), np.int64)
                    (signs, factor), (levels, step) = encode(units), coarse(units, seed + 2)
                    packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (signs, levels)]
                    yield pa.RecordBatch.from_arrays(
                        [nodes.take(pa.array(mine)), pa.array(np.full(len(mine), size, np.int32)), *packed, pa.array(factor), pa.array(step), pa.array(list(keys), pa.list_(pa.int64()))],
                        names=["node", "size", "signs", "levels", "factor", "step", "buckets"],
                    )

    def met(rows: pd.DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows that are near and meet in this bucket first, for some rows at a time."""
        number, low, high = (int(rows[c].iloc[0]) for c in ("number", "low", "high"))
        earlier, chunk = np.stack(rows.earlier.to_list()), rows.chunk.to_numpy()
        left, right = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
        for at in range(0, len(left), BLOCK):
            some = left[at : at + BLOCK]
            i, j = np.nonzero(near(some, right)) if len(right) else (np.zeros(0, int),) * 2
            a, b = some[i], right[j]
            if low == high:
                a, b = a[a < b], b[a < b]
            for table in range(number):
                apart = earlier[a, table] != earlier[b, table]
                a, b = a[apart], b[apart]
            yield a, b

    def undecided(rows: pd.DataFrame) -> pd.DataFrame:
        size, factor, step = int(rows["size"].iloc[0]), rows.factor.to_numpy(), rows.step.to_numpy()
        signs, levels = (np.stack([np.frombuffer(x, np.uint8) for x in rows[c]]) for c in ("signs", "levels"))
        some = np.zeros(len(rows), bool)
        for a, b in met(rows, lambda i, j: upper_bounds(signs[i], factor[i], levels[j], step[j], size) >= similarity):
            some[a] = some[b] = True
        return rows.loc[some, [*place, "chunk", "node", "earlier"]]

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        units, copies, nodes = normed(rows.v.to_list()), rows.copies.to_numpy(), rows.node.to_numpy()
        every = np.arange(len(rows))
        links, least = np.zeros(len(rows)), every
        for a, b in met(rows, lambda i, j: units[i] @ units[j].T >= similarity):
            links += np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
            least = smallest_reachable(np.append(a, every), np.append(b, least), len(rows))
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "links": links[some].astype("int64"), "least": nodes[least][some]})

    codes = "node bigint, size int, signs binary, levels binary, factor double, step double, buckets array<bigint>"
    coded = stored(known.select("node", "v").mapInArrow(prepared, codes), "codes")
    dealt = coded.select("*", F.posexplode("buckets").alias("number", "bucket")).withColumn("earlier", F.slice("buckets", F.lit(1), F.col("number"))).drop("buckets")
    sizes = coded.select("size", F.posexplode("buckets").alias("number", "bucket")).groupBy("size", "number", "bucket").count()
    full = stored(sizes.where("count > 1").withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int")).drop("count"), "buckets")
    # A bucket too large for one task is cut into chunks, and each pair of chunks is a task of its own.
    placed = dealt.join(full, ["size", "number", "bucket"]).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    groups = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    likely = stored(groups.groupBy(place).applyInPandas(undecided, "size int, number int, bucket bigint, low int, high int, chunk int, node bigint, earlier array<bigint>"), "undecided")
    whole = likely.join(known, "node")
    found = stored(whole.groupBy(place).applyInPandas(compared, "node bigint, links bigint, least bigint"), "links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    judged = known.join(links, "node", "left").join(components, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    members = valid.join(judged, "v").select("id", "n_links", "component_id").distinct()
    every_row = vectors.select(F.col(key).alias("row_key")).join(members, F.col("row_key") == F.col("id"), "left")
    component = F.coalesce("component_id", F.col("row_key").cast("long"))
    return every_row.select(F.col("row_key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("row_key") == component).alias("kept"))

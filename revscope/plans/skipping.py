"""How much of a published store its lookups read.

Parquet files end with the smallest and largest value of each column in each row
group. A lookup reads the row groups whose bounds leave room for its key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.joins import probe_keys
from revscope.plans.store import ReviewStore
from revscope.session import written_once

#: Probes that are compared with the bounds at once.
PROBES_PER_PASS = 100_000
#: The copy and the column that a lookup of each kind uses.
LOOKUPS = {"product": ("by_product", "product_id"), "user": ("by_user", "user_name")}
COUNTS = "place int, files bigint, row_groups bigint"
REPORT = "kind string, probe string, n_matching bigint, files_read bigint, files_total bigint, row_groups_read bigint, row_groups_total bigint"


def _bounds(path: str, column: str) -> list[tuple[bytes, bytes] | None]:
    """Smallest and largest value of a text column in each row group; None if it has no values.

    Values too long for the footer rule nothing out.
    """
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        footer = pq.ParquetFile(file).metadata
    at = footer.schema.names.index(column)
    out = []
    for i in range(footer.num_row_groups):
        group = footer.row_group(i)
        stats = group.column(at).statistics
        if stats is not None and stats.has_min_max:
            out.append((stats.min.encode(), stats.max.encode()))
        elif stats is not None and stats.null_count == group.num_rows:
            out.append(None)
        else:
            out.append((b"", b"\xff"))
    return out


def groups_read(files: DataFrame, column: str, probes: list[str]) -> DataFrame:
    """Files and row groups that may hold each probe, by its place in the sorted list.

    ``files`` has a column file. Row groups are counted per task; place -1 stands for the whole copy.
    """
    sorted_probes = [p.encode() for p in probes]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, opened = Counter(), Counter()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bounds = _bounds(path, column)
                places = Counter(p for b in bounds if b for p in range(bisect_left(sorted_probes, b[0]), bisect_right(sorted_probes, b[1])))
                read += places + Counter({-1: len(bounds)})
                opened.update({-1, *places})
        yield pa.RecordBatch.from_pylist([{"place": p, "files": opened[p], "row_groups": n} for p, n in read.items()], schema=kind)

    kind = pa.schema([("place", pa.int32()), ("files", pa.int64()), ("row_groups", pa.int64())])
    return files.mapInArrow(counted, COUNTS).groupBy("place").agg(F.sum("files").alias("files"), F.sum("row_groups").alias("row_groups"))


def skipping_report(store: ReviewStore, requests: DataFrame) -> DataFrame:
    """For each product and user that requests name, what its lookup matches and reads.

    Returns kind, probe, n_matching (reviews), and files and row groups read and in total.
    """
    parts = [store.spark.createDataFrame([], REPORT)]
    for kind, (copy, column) in LOOKUPS.items():
        reviews = store.scan(copy)
        files = written_once(reviews.select("file").distinct(), "store-files")
        probes = written_once(probe_keys(requests, f"{kind}s", column), "probes")
        matching = reviews.join(probes, column, "left_semi").groupBy(F.col(column).alias("probe")).agg(F.count("*").alias("n"))
        values = (row[0] for row in probes.toLocalIterator())
        while some := sorted(islice(values, PROBES_PER_PASS), key=str.encode):
            counts = written_once(groups_read(files, column, some), "groups-read")
            whole = counts.where("place = -1").first()
            named = store.spark.createDataFrame(list(enumerate(some)), "place int, probe string")
            rows = named.join(counts, "place", "left").join(matching, "probe", "left")
            totals = {name: F.lit(whole[name] if whole else 0) for name in ("files", "row_groups")}
            found = {name: F.coalesce(name, F.lit(0)) for name in ("n", "files", "row_groups")}
            parts.append(rows.select(F.lit(kind), "probe", found["n"], found["files"], totals["files"], found["row_groups"], totals["row_groups"]))
    return reduce(DataFrame.unionAll, parts)

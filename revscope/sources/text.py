"""Review text files: reading files by glob, and selecting lines by path glob.

Review files live under nested month folders such as
``reviews/2016-05/<product>_UTF-8_1.txt``; re-delivered files sit under
``reviews/resent/``. A glob's ``*`` matches any run of characters except
``/``, ``?`` one such character and ``[...]`` a character class; the whole
path must match.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.operators.joins import bounded_broadcast


def glob_regex(glob: str) -> str:
    """A Java regex that matches exactly the paths the glob matches."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            close = glob.find("]", i + 2 if glob[i + 1 : i + 2] in ("!", "^") else i + 1)
            if close < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : close]
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = close
        else:
            out.append(re.escape(ch))
        i += 1
    return r"\A" + "".join(out) + r"\z"


def select_by_glob(lines: DataFrame, glob: str, path_col: str = "source_file") -> DataFrame:
    """The lines of every file whose path matches the glob, verbatim."""
    return lines.where(F.col(path_col).rlike(glob_regex(glob)))


def scan_text_glob(spark: SparkSession, glob: str) -> DataFrame:
    """Read every line of the text files matching a path glob.

    Returns ``source_file`` (the file path) and ``line``. Spark expands the glob
    itself, so nested folders are matched by writing them into the glob, e.g.
    ``reviews/*/*.txt``. Lines split on LF, CRLF or CR.
    """
    return spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def _path_below(root: str):
    """The path of a row's file relative to ``root``."""
    path = F.col("_metadata.file_path")
    below = root.split("://")[-1].removeprefix("file:").rstrip("/") + "/"
    return F.substring(path, F.instr(path, below) + len(below), F.length(path))


def scan_text_tree(spark: SparkSession, root: str, name_glob: str = "*.txt", relative: bool = False) -> DataFrame:
    """Read every matching text file under a folder tree, at any depth.

    ``source_file`` is the file's full path, or its path below ``root``.
    """
    path = _path_below(root) if relative else F.col("_metadata.file_path")
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .text(root)
        .select(path.alias("source_file"), F.col("value").alias("line"))
    )


def read_review_files(spark: SparkSession, paths, recursive: bool = True, name_glob: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Delivered review text files as raw lines: line_id, source_file, line_no, landed_at, line.

    ``source_file`` is the file's full path, or its path below ``root`` (the
    folder that holds ``reviews/``), by which files keep their names when the
    folder moves. ``landed_at`` is the file's modification time. Line numbers are exact even
    when a large file is split over many tasks: each split knows its byte
    offset in the file, so a line's number is its index within the split
    plus the line counts of the file's earlier splits. Only one small row per
    split is aggregated for the offsets, and that table is broadcast when its
    size allows. Ids come from ``monotonically_increasing_id`` over the fixed
    file splits, so a recomputed partition gets the same ids. ``line_id`` is
    unique within one read; write the result once to keep the ids.

    Spark's line reader drops a UTF-8 byte-order mark at the very start of a
    file, so a product id on a file's first line never carries one here;
    tables of raw lines keep the mark as delivered.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    file_path = F.col("_metadata.file_path") if root is None else _path_below(root)
    raw = reader.text(paths).select(
        F.col("value").alias("line"),
        file_path.alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    blocks = raw.groupBy("source_file", "block_start").agg(
        F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "source_file", "block_start", "first_id",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    numbered = raw.join(bounded_broadcast(offsets), ["source_file", "block_start"])
    return numbered.select(
        "line_id",
        "source_file",
        (F.col("before") + F.col("line_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "landed_at",
        "line",
    )

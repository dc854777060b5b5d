"""Cheapest repair of conversations whose turns are missing, repeated, cut or in a wrong order.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant. Turns may be kept (K), given another role (R), deleted (D), or
inserted without text (I). Every way to end a conversation is one whole number: its
high digits are the cost, and its low digits spell the edits from the left, one
digit each, with zeros after the last. The smaller number is thus the cheaper way
and, among equally cheap ones, the first in the alphabet, so that plain minima over
the turns, from the last to the first, settle everything.

Turns are sorted once per conversation and then streamed, so a task holds one letter
per turn of a conversation but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revscope.llm.words import stored

DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, RENAME: 3}
#: Added to the cost of a truncated turn that stays.
TRUNCATED_COST = 3
DIGIT_BITS = 3
#: The role that may follow each last role by insertion or renaming; "" is the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


@lru_cache(maxsize=10_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best edits.

    initials has one character per turn, the first of its role (a blank if it has
    none); faults has b (blank), d (duplicate), t (truncated) or - for each turn.
    """
    audit_bits = DIGIT_BITS * (3 * len(initials) + 2)  # never more than two insertions in one place
    letters = (1 << audit_bits) - 1
    digit = {letter: i << (audit_bits - DIGIT_BITS) for i, letter in enumerate("DIKR", 1)}
    never = (100 * (len(initials) + 1)) << audit_bits

    def put(letter: str, rest: int, extra: int = 0) -> int:
        """The number of an edit followed by those of `rest`."""
        spelt = rest & letters
        return rest - spelt + (spelt >> DIGIT_BITS) + digit[letter] + ((COST[letter] + extra) << audit_bits)

    def with_insertions(best: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            best = {last: min(rest, put(INSERT, best[NEXT[last]])) for last, rest in best.items()}
        return best

    best = with_insertions({"": 0, "a": 0, "s": never, "u": never})
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        now = {}
        for last in NEXT:
            ways = [put(DELETE, best[last])]
            if fault in "t-":
                extra = TRUNCATED_COST * (fault == "t")
                ways.append(put(RENAME, best[NEXT[last]], extra))
                if initial == NEXT[last] or (last, initial) == ("", "s"):
                    ways.append(put(KEEP, best[initial], extra))
            now[last] = min(ways)
        best = with_insertions(now)
    spelt = best[""] & letters
    digits = (spelt >> at & (1 << DIGIT_BITS) - 1 for at in range(audit_bits - DIGIT_BITS, -1, -DIGIT_BITS))
    return best[""] >> audit_bits, "".join("DIKR"[d - 1] for d in digits if d)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _report(turns: Iterator[tuple]) -> tuple:
    """What is wrong with one conversation, and its best edits; turns are (id, turn, initial, fault)."""
    initials, faults = [], []
    first = last = None
    distinct = 0
    for _, turn, initial, fault in turns:
        initials.append(initial or " ")
        faults.append(fault)
        if turn is not None and turn != last:
            first = turn if first is None else first
            last, distinct = turn, distinct + 1
    roles, found = "".join(initials), "".join(faults)
    gaps = last - first + 1 - distinct if distinct else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:], strict=False))
    return gaps, found.count("b"), found.count("d"), found.count("t"), illegal, *cheapest_edits(roles, found)


def _turns(turns: DataFrame, key: str) -> DataFrame:
    """Turns as (conv, turn, role, text); null roles and texts are one blank."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select(F.col(key).alias("conv"), F.col("turn").cast("long").alias("turn"), role, text)


def audit_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation.

    turns has the key, turn, role and text. Turns follow each other by turn (nulls
    first), role and text. A turn is blank without a character other than white
    space, or else a duplicate if an earlier one has its role and text, or else
    truncated if it doesn't end with a full stop, exclamation or question mark.
    Returns the key, gaps (numbers missing between the first turn and the last),
    the turns of each fault, illegal (neighbours whose roles can't follow each
    other), cost and audit (the letters of the edits). Rows with a null key are
    one conversation.
    """
    schema = StructType([turns.schema[key]]).add("x", StructType.fromDDL(REPORT))
    schema = StructType([schema[0], *schema[1].dataType.fields])
    rows = _turns(turns, key).repartition("conv")
    same = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("nth") > 1, "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-")
    )
    marked = rows.withColumn("nth", F.row_number().over(same)).sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "nth")
    kind = to_arrow_schema(schema)

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0))
        yield from _batches(((conv, *_report(rows)) for conv, rows in groups), kind)

    return stored(marked.select("conv", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).mapInArrow(audited, schema), "audits")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits; the first row holds their letters."""
    letters = iter(next(rows)[-1])
    last = ""
    for *_, role, text in rows:
        while (letter := next(letters)) == INSERT:
            last = NEXT[last]
            yield ROLES[last], ""
        if letter != DELETE:
            last = role[:1] if letter == KEEP else NEXT[last]
            yield role if letter == KEEP else ROLES[last], text
    for _ in letters:
        last = NEXT[last]
        yield ROLES[last], ""


def repair_conversations(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of each conversation after the edits of its audit, as key, turn (from 0), role and text.

    Conversations of which nothing is left have no rows. The turns of a conversation
    stand one after the other in one partition.
    """
    schema = StructType([turns.schema[key]]).add("turn", "long").add("role", "string").add("text", "string")
    edits = audits.select(F.col(key).alias("conv"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(_turns(turns, key).withColumn("kind", F.lit(1)))
    laid = both.repartition("conv").sortWithinPartitions("conv", "kind", F.col("turn").asc_nulls_first(), "role", "text")
    kind = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0))
        yield from _batches(((conv, i, *turn) for conv, rows in groups for i, turn in enumerate(_edited(rows))), kind)

    return laid.mapInArrow(repaired, schema)


def conversation_digests(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of `role:text`, as key and sha256."""
    schema = StructType([turns.schema[key]]).add("sha256", "string")
    kind = to_arrow_schema(schema)

    def digest(rows: Iterator[tuple]) -> str:
        lines = hashlib.sha256()
        for _, i, role, text in rows:
            lines.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        return lines.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv, digest(rows)) for conv, rows in groupby(_rows(batches), itemgetter(0))), kind)

    return repair_conversations(turns, audits, key).mapInArrow(hashed, schema)


def conversation_report(turns: DataFrame, listed: DataFrame, key: str = "conv_id") -> DataFrame:
    """Audit and repaired digest of every conversation in `listed`, also of those without a turn in `turns`."""
    audits = audit_conversations(turns, key)
    found = audits.join(conversation_digests(turns, audits, key).withColumnRenamed(key, "of"), F.col(key).eqNullSafe(F.col("of")), "left").drop("of")
    found = listed.select(F.col(key).alias("of")).distinct().join(found, F.col("of").eqNullSafe(F.col(key)), "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(F.col("of").alias(key), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", nothing).alias("repaired_sha256"))

"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece has exactly one token that can end its encoding. Storing
that last token for each prefix gives the whole encoding by walking back from
the end, makes appends exact (earlier prefixes never change) and lets an edit
reuse everything before it and everything after the point where old and new
prefixes end alike again.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as Unicode defines it, without the ASCII separators 1C to 1F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, words, numbers, other signs and white space, each match a piece of its own.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
SPLIT = regex.compile(PIECES.format(L=r"\p{L}", N=r"\p{N}", S=SPACE))
#: The same for Latin text, where letters and numbers are few enough to list and the plain engine is faster.
SPLIT_LATIN = re.compile(PIECES.format(L="A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", N="0-9\u00b2\u00b3\u00b9\u00bc-\u00be", S=SPACE))
BEYOND_LATIN = re.compile("[^\0-\u024f]")
#: Pieces kept encoded in each worker, and the longest piece that is kept.
CACHED_PIECES = 300_000
CACHED_CHARS = 48


class Vocabulary:
    """Tokens with their ranks, and the merge that makes each of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self._meets: dict[tuple[int, int], bool] = {}
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            for cut in range(len(token) - 1, 0, -1):
                left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if left < rank and right < rank and self._boundary_holds(left, right):
                    self.merges[left, right] = rank
                    self.parts[rank] = left, right
                    break

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def meets(self, left: int, right: int) -> bool:
        """Whether BPE can leave these two tokens side by side."""
        pair = left, right
        known = self._meets.get(pair)
        if known is None:
            if len(self._meets) > 1_000_000:
                self._meets.clear()
            known = self._meets[pair] = self._boundary_holds(left, right)
        return known

    def _boundary_holds(self, left: int, right: int) -> bool:
        """Undo the merges next to the boundary, latest first, and look for an earlier merge across it."""
        before = float("inf")
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if left > right:
                before = left
                if left not in self.parts:
                    return True
                left = self.parts[left][1]
            else:
                before = right + 1  # of equal merges the left one comes first
                if right not in self.parts:
                    return True
                right = self.parts[right][0]


class PrefixTable:
    """The bytes of one piece with the last token of each of their prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b"", known: dict[bytes, int] | None = None):
        """known: last tokens of prefixes that other pieces have had; new ones are added to it."""
        self.vocabulary, self.piece, self.last = vocabulary, piece, []
        if known is None:
            self.piece = b""
            self.append(piece)
            return
        for end in range(1, len(piece) + 1):
            token = known.get(prefix := piece[:end])
            if token is None:
                token = known[prefix] = self._last_token(end)
            self.last.append(token)

    def append(self, more: bytes) -> None:
        """Extend the piece; what is stored for its prefixes stays as it is."""
        begin = len(self.piece)
        self.piece += more
        for end in range(begin + 1, len(self.piece) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put new bytes in place of [start, stop); return how many prefixes were computed anew."""
        old, old_length = self.last, len(self.piece)
        self.piece = self.piece[:start] + new + self.piece[stop:]
        self.last = old[:start]
        shift, alike = len(self.piece) - old_length, 0
        for end in range(start + 1, len(self.piece) + 1):
            self.last.append(self._last_token(end))
            was = end - shift
            alike = alike + 1 if was > stop and old[was - 1] == self.last[-1] else 0
            if alike > self.vocabulary.longest:  # no later prefix looks back further than this
                self.last += old[was:]
                return end - start
        return len(self.piece) - start

    def _last_token(self, end: int) -> int:
        ranks, meets, piece, last = self.vocabulary.ranks, self.vocabulary.meets, self.piece, self.last
        for start in range(end - 1, max(0, end - self.vocabulary.longest) - 1, -1):
            token = ranks.get(piece[start:end])
            if token is not None and (meets(last[start - 1], token) if start else end == 1 or token in self.vocabulary.parts):
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def ids(self) -> list[int]:
        """The tokens of the whole piece, read back from its end."""
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class _Pieces(dict):
    """Piece to its token ids as little-endian 32-bit integers, filled on demand."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.prefixes: dict[bytes, int] = {}

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.vocabulary.ranks.get(raw)
        short = len(piece) <= CACHED_CHARS
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, raw, self.prefixes if short else None).ids()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if short:
            if len(self) >= CACHED_PIECES:
                self.clear()
            if len(self.prefixes) >= CACHED_PIECES:
                self.prefixes.clear()
            self[piece] = packed
        return packed


class Encoder:
    """Encodes whole texts to packed token ids and decodes them to bytes."""

    def __init__(self, ranks_file: bytes):
        self.vocabulary = Vocabulary.parse(ranks_file)
        self.pieces = _Pieces(self.vocabulary)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, (SPLIT if BEYOND_LATIN.search(text) else SPLIT_LATIN).findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> Encoder:
    return Encoder(ranks_file)


def encode_documents(docs: DataFrame, ranks_file: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every whole text, and the bytes that they decode to.

    ranks_file is the content of a rank file (about a megabyte), sent to each
    executor once. Returns key, n_tokens, token_ids (little-endian unsigned
    32-bit integers) and decoded. A null text counts as empty and has no tokens;
    repeated rows each give a row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                packed = [encoder.encode(t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary()), pa.array(map(encoder.decode, packed), pa.binary())],
                    names=[key, "n_tokens", "token_ids", "decoded"],
                )

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, token_ids binary, decoded binary")

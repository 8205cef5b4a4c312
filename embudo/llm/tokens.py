"""Byte-level BPE: encodes texts into token ids and decodes them again.

A byte string has exactly one valid encoding, and any run of tokens in it is itself the
encoding of its bytes. So the encoding of every prefix ends with one certain token: the one
that fits on the encoding of what stands before it. A table of these last tokens is filled
from left to right. It gives the encoding of any prefix, grows when bytes are appended, and
after an edit it is filled again only up to where it agrees with the old one.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import text_bytes

# Texts are split into these pieces first, and no token crosses from one to the next.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters behind a piece that can decide where it ends.
LOOK_AHEAD = 3
# Pieces, and pairs of tokens, that a task remembers.
REMEMBERED = 400_000
# What comes before the first token of a piece, and the factor that makes one number of two ids.
START, PAIR = -1, 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: in each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Known(dict):
    """Results of a function, computed when first asked for."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = found = self.function(key)
        return found


class Encoder:
    """Encodes and decodes by a table of ranks, in which every single byte is a token."""

    def __init__(self, ranks: Mapping[bytes, int], pieces: str = PIECES):
        self.ranks, self.pattern = dict(ranks), pieces
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.endings = {token[i:] for token in self.ranks for i in range(len(token))}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(pieces)
        self.known = _Known(self.pack_piece)
        self.pairs = _Known(lambda pair: self.fits(*divmod(pair, PAIR)))
        self.merges: dict[bytes, list[tuple[float, bytes, bytes]]] = {}

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern)

    def steps(self, piece: bytes) -> list[tuple[float, bytes, bytes]]:
        """How a short piece is merged, lowest rank first: for each step the rank of the next merge, the first and the last part."""
        if piece not in self.merges:
            parts, found = [piece[i : i + 1] for i in range(len(piece))], []
            while True:
                ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.ranks]
                rank, i = min(ranked, default=(inf, 0))
                found.append((rank, parts[0], parts[-1]))
                if not ranked:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.merges[piece] = found
        return self.merges[piece]

    def fits(self, before_id: int, token_id: int) -> bool:
        """Whether a token can follow another, or stand at the start of a piece after ``START``: no merge joins them first."""
        before, token = b"" if before_id == START else self.tokens[before_id], self.tokens[token_id]
        right = self.steps(token)
        if right[-1][1] != token:
            return False
        if not before:
            return True
        left, i, j = self.steps(before), 0, 0
        while True:
            (own, _, last), (next_own, first, _) = left[i], right[j]
            across = self.ranks.get(last + first, inf)
            if across < own and across <= next_own:
                return False
            if own == next_own == inf:
                return True
            if own <= next_own:
                i += 1
            else:
                j += 1

    def pack_piece(self, piece: str) -> bytes:
        body = piece.encode()
        ids = [self.ranks[body]] if body in self.ranks else LastTokens(self, body).ids()
        return struct.pack(f"<{len(ids)}I", *ids)

    def pack(self, pieces: list[str]) -> bytes:
        """The ids of all pieces, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.pack(self.split.findall(text)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class LastTokens:
    """The last token of every prefix of one piece; ``last[i]`` is the id of the one that ends at ``i``."""

    def __init__(self, encoder: Encoder, piece: bytes = b""):
        self.encoder, self.piece, self.last = encoder, b"", [START]
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.replace(len(self.piece), len(self.piece), more)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Puts ``new`` in place of the bytes from ``start`` to ``end``."""
        ranks, pairs, endings = self.encoder.ranks, self.encoder.pairs, self.encoder.endings
        piece, shift, old = self.piece[:start] + new + self.piece[end:], len(new) - (end - start), self.last
        self.piece, self.last, alike = piece, old[: start + 1], 0
        last = self.last
        for at in range(start + 1, len(piece) + 1):
            for begin in range(at - 1, -1, -1):
                token = ranks.get(piece[begin:at])
                if token is not None:
                    if pairs[last[begin] * PAIR + token]:
                        break
                elif piece[begin:at] not in endings:
                    raise ValueError("the ranks lack a single byte")
            last.append(token)
            if at - shift > end:
                # A token depends on those that end within the longest token's length before it.
                alike = alike + 1 if token == old[at - shift] else 0
                if alike == self.encoder.longest:
                    last += old[at - shift + 1 :]
                    return

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes; of all by default."""
        at, found = len(self.piece) if end is None else end, []
        while at:
            found.append(self.last[at])
            at -= len(self.encoder.tokens[self.last[at]])
        return found[::-1]


class EncodedText:
    """A text and its encoding, kept exact while the text changes."""

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text = encoder, text
        self.pieces = encoder.split.findall(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Puts ``new`` in place of the characters from ``start`` to ``end``; only pieces near them are split again."""
        bounds = np.cumsum([0, *map(len, self.pieces)])
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        first = max(0, int(np.searchsorted(bounds, start - LOOK_AHEAD, "right")) - 1)
        later, fresh = {int(b) + shift: i for i, b in enumerate(bounds) if b >= end}, []
        for match in self.encoder.split.finditer(self.text, int(bounds[first])):
            if match.start() in later and match.start() >= start + len(new):
                self.pieces[first:] = fresh + self.pieces[later[match.start()] :]
                return
            fresh.append(match.group())
        self.pieces[first:] = fresh

    def ids(self) -> list[int]:
        return np.frombuffer(self.encoder.pack(self.pieces), "<u4").tolist()


def encode_texts(docs: DataFrame, encoder: Encoder, text: str = "text") -> DataFrame:
    """``(doc, ids)``: the token ids of every text, as little-endian unsigned 32-bit integers one after the other.

    ``doc`` holds the row's other columns; the text itself can be decoded from the ids. Null
    and empty texts have no ids. The ranks are sent to the executors once; a vocabulary has
    a fixed size.
    """
    sent = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = sent.value
            ids = [encoder.pack(encoder.split.findall(t.decode())) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc", "ids"])

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc")
    rows = docs.select(others, F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, rows.select("doc", F.lit(b"").alias("ids")).schema)


def decode_texts(encoded: DataFrame, encoder: Encoder) -> DataFrame:
    """``(doc, ids, decoded)``: adds the UTF-8 bytes that the ids stand for, which are empty without ids."""
    sent = encoded.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [sent.value.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bodies, pa.binary())], ["doc", "ids", "decoded"])

    rows = encoded.select("doc", "ids")
    return rows.mapInArrow(run, rows.select("*", F.lit(b"").alias("decoded")).schema)

"""Removes passages that other documents already hold, by content-defined chunks.

A gear hash rolls over the bytes of a text and ends a chunk where its upper bits are
zero. The ends depend on the last sixteen bytes alone, so the same passage is cut alike
wherever it stands, and an insertion changes only the chunks it touches. Chunks are short,
so passages are compared: the shortest runs of neighbouring chunks that reach a least
length, by digest. The first document with a passage keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import merge, pieces, text_bytes
from embudo.llm.stored import stored

REACH = 16  # bytes that the rolling hash covers
END_BITS = 5  # a chunk can end at one byte in 32
LEAST_CHUNK = 8
# Shortest passage that is compared and taken out, in bytes: some twelve words.
LEAST_RUN = 64
GEAR = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 16, 256, np.uint16)
GEAR[0] = 0


def chunk_ends(texts: list[bytes], end_bits: int = END_BITS) -> list[np.ndarray]:
    """Where the chunks of each text end, at one byte in ``2 ** end_bits``. No end splits a character."""
    gap = bytes(REACH)
    body = np.frombuffer(gap + gap.join([*texts, b""]), np.uint8)
    rolled, reach = GEAR[body], 1
    while reach < REACH:
        rolled[reach:] += rolled[:-reach] << np.uint16(reach)
        reach *= 2
    possible = np.flatnonzero((rolled[:-1] >> np.uint16(16 - end_bits) == 0) & (body[1:] & 0xC0 != 0x80)) + 1
    ends, at = [], REACH
    for text in texts:
        a, b = np.searchsorted(possible, (at + 1, at + len(text)))
        own = possible[a:b] - at
        own = own[np.diff(own, prepend=0) >= LEAST_CHUNK]
        ends.append(np.append(own, len(text)) if text else own)
        at += len(text) + REACH
    return ends


def passage_bounds(ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of chunks of at least ``least`` bytes, from every chunk on and up to every chunk.

    Any longer run is the union of such runs inside it."""
    bounds = np.append(0, ends)
    after = np.searchsorted(bounds, bounds + least)
    before = np.searchsorted(bounds, bounds - least, "right") - 1
    at = np.arange(len(bounds))
    pairs = np.concatenate([(at * len(bounds) + after)[after < len(bounds)], (before * len(bounds) + at)[before >= 0]])
    first, last = np.divmod(np.unique(pairs), len(bounds))
    return bounds[first], bounds[last]


def _passages(docs: DataFrame, least: int) -> DataFrame:
    """``(id, copy, start, end, digest)`` of every shortest passage of ``(id, copy, text)`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(2))
            for a, b in pieces(texts):
                part = texts[a:b]
                starts, ends = zip(*[passage_bounds(e, least) for e in chunk_ends(part)])
                digests = [xxhash.xxh3_128_digest(t[i:j]) for t, s, e in zip(part, starts, ends) for i, j in zip(s.tolist(), e.tolist())]
                rows = pa.array(np.repeat(np.arange(a, b), [len(e) for e in ends]))
                columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
                columns += [pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, ends)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.binary())], ["id", "copy", "start", "end", "digest"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, copy long, start int, end int, digest binary")


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", least_run: int = LEAST_RUN) -> DataFrame:
    """``(id, copy, spans)`` of the documents with passages that an earlier one holds.

    Earlier means a smaller id, or an earlier place in the same text. ``copy`` is a
    checksum of the text that tells rows with one id apart; rows equal in both count as one
    document. ``spans`` are in bytes of the UTF-8 text. Each is made up of passages of at least
    ``least_run`` bytes that one earlier place holds in one piece.
    """
    body = F.col(f"`{text}`")
    passages = _passages(docs.where(body.isNotNull()).select(F.col(f"`{key}`").alias("id"), F.xxhash64(body).alias("copy"), body.alias("text")), least_run)
    place = F.struct("id", "copy", "start")
    first = passages.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "passages")
    # A passage that overlaps its first occurrence is part of what stays.
    apart = "not (id <=> first.id and copy = first.copy and start < first.start + end - start)"
    later = passages.join(first, "digest").where(place > F.col("first")).where(apart)
    found = later.groupBy("id", "copy").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[{"start": a, "end": b} for a, b in merge([(s["start"], s["end"]) for s in spans])] for spans in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(runs, batch.schema.field(2).type)], batch.schema.names)

    return found.mapInArrow(run, found.schema)


def _cut(text: str | None, spans: list | None) -> str | None:
    if not text or not spans:
        return text
    body, at, kept = text.encode(), 0, []
    for span in spans:
        kept.append(body[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, body[at:]]).decode()


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_run: int = LEAST_RUN) -> DataFrame:
    """``(doc, text, spans)`` of every document: the input row, its text without repeated passages, and what was cut out.

    Of equal documents the first stays whole and the others lose all their text, unless it
    is shorter than ``least_run``. Null and empty texts stay as they are, and have no spans.
    """
    spans = stored(repeated_spans(docs, key, text, least_run), "passages")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(F.col(f"`{text}`")).alias("copy"))
    match = F.col(f"doc.`{key}`").eqNullSafe(F.col("id")) & (rows["copy"] == spans["copy"])
    cut = F.udf(lambda body, spans: _cut(body, spans), "string", useArrow=True)(F.col(f"doc.`{text}`"), "spans")
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    return rows.join(spans, match, "left").select("doc", cut.alias("text"), F.coalesce("spans", none).alias("spans"))

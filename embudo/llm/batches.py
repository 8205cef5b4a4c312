"""Helpers for functions that work on Arrow batches of documents inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that one numpy step holds at a time; the arrays it builds are some 30 times as large.
PIECE_BYTES = 1_000_000


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(texts: list, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts of about ``limit`` characters; a longer text has its own run."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``(doc)``: each input row as a struct.

    Operators add their findings next to ``doc``, so input columns keep their names
    whatever they are, and no join is needed to bring them back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined into one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out

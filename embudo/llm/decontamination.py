"""Finds passages of benchmark texts in training documents and removes them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import merge, text_bytes, whole_rows
from embudo.llm.stored import stored
from embudo.session import materialize

# Digits, letters and every byte of a non-ASCII character make words; A-Z count as a-z.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WINDOW = 10
# Bytes of windows that are sent to the executors at once; a larger set is sent in several slices.
SLICE_BYTES = 32_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(window, items)``: every run of ``window`` words of the items, with the items that hold it.

    An item of fewer words is one window; one without words, or a null text, has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, found = [], []
            for name, body in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words = words_of(body)
                for i in range(max(1, len(words) - window + 1) if words else 0):
                    items.append(name)
                    found.append(b" ".join(words[i : i + window]))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(items, pa.string())], ["window", "item"])

    named = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text"))
    return named.mapInArrow(run, "window binary, item string").groupBy("window").agg(F.collect_set("item").alias("items"))


class WindowScanner:
    """Looks up the windows of a document in a set of benchmark windows."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.windows = windows
        self.sizes = sorted({w.count(b" ") + 1 for w in windows})
        self.known = dict.fromkeys((word for w in windows for word in w.split()), True)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans of the windows that occur, and their items.

        Only windows made of benchmark words alone are looked up."""
        known = np.fromiter(map(self.known.get, words, repeat(False)), bool, len(words))
        total = np.concatenate([[0], np.cumsum(known)])
        spans, items = [], set()
        for size in self.sizes:
            if size > len(words):
                break
            for i in np.flatnonzero(total[size:] - total[:-size] == size).tolist():
                found = self.windows.get(b" ".join(words[i : i + size]))
                if found is not None:
                    spans.append((i, i + size))
                    items.update(found)
        return merge(spans), items


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``(doc, n_words, spans, items)`` of every document; ``doc`` holds the whole input row.

    ``spans`` are the word positions that lie inside an occurrence of a benchmark window,
    ``items`` the ids, as strings, of the items with such a window. A null text has no words.
    An item with a null id marks words but is not listed. An empty benchmark marks nothing.
    Repeated items and documents are treated alike.

    The windows are measured before they are broadcast. If they exceed ``slice_bytes``, the
    documents pass through one scan per slice of the set, without a shuffle. What a scan found is
    written before the next one starts, so executors hold one slice at a time.
    """
    windows = stored(benchmark_windows(benchmark, item, item_text, window), "decontamination")
    size = windows.agg(F.sum(F.length("window") + F.length(F.concat_ws(",", "items")) + 64)).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    context = docs.sparkSession.sparkContext
    no_spans = F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans")
    no_items = F.expr("cast(array() as array<string>)").alias("items")
    found = whole_rows(docs).select("doc", F.lit(0).cast("long").alias("n_words"), no_spans, no_items)
    for i in range(slices):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(slices)) == i) if slices > 1 else windows
        sent = context.broadcast({bytes(r["window"]): list(r["items"]) for r in part.toLocalIterator()})
        found = found.mapInArrow(_scan(sent, text), found.schema)
        if i + 1 < slices:
            found = materialize(found)
            sent.destroy()
    return found


def _scan(sent, text: str):
    """A pass over Arrow batches that adds the findings of one broadcast slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(sent.value)
        for batch in batches:
            counts, spans, items = [], [], []
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for body, (old_spans, old_items) in zip(text_bytes(batch.column("doc").field(text)), before):
                words = words_of(body)
                new_spans, new_items = scanner.scan(words)
                if old_spans:
                    new_spans = merge([*new_spans, *((s["start"], s["end"]) for s in old_spans)])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in new_spans])
                items.append(sorted(new_items.union(old_items)))
            fields = {f.name: f.type for f in batch.schema}
            new = {"n_words": counts, "spans": spans, "items": items}
            columns = [pa.array(new[n], t) if n in new else batch.column(n) for n, t in fields.items()]
            yield pa.RecordBatch.from_arrays(columns, names=list(fields))

    return run


def without_spans(text: str | None, spans: list) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if not text or not spans:
        return text
    body = text.encode()
    folded, bounds, at = body.translate(FOLD), [], 0
    for token in folded.split():
        at = folded.index(token, at)
        bounds.append((at, at + len(token)))
        at += len(token)
    out, at = [], 0
    for start, end in ((s["start"], s["end"]) for s in spans):
        out.append(body[at : bounds[start][0]])
        at = bounds[end - 1][1]
    return b"".join([*out, body[at:]]).decode()


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", whole: bool = True, **options) -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    ``whole`` drops every document that holds a passage; otherwise only the words of the
    passages are cut out of the text. Documents without a passage stay as they are.
    """
    found = find_contamination(docs, benchmark, text, **options)
    if whole:
        return found.where(F.size("spans") == 0).select("doc.*")
    kept = F.udf(lambda body, spans: without_spans(body, spans), "string")(F.col(f"doc.`{text}`"), "spans")
    return found.select(*[kept.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])

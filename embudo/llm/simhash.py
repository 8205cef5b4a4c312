"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most
four bits, then either one segment is equal in both, or every segment differs and two of
them differ in exactly one bit each. The first case is found by the segment's value. For
the second, each segment is read as a noisy word of the binary Golay code of length 23,
whose 4096 codewords lie so that every word has exactly one of them within three bits. A
segment's nearest codeword is then within four bits of any segment one bit away. So one
side of the join looks up its nearest codewords, and the other is filed under all
codewords within four bits: one or six for a segment. Every pair found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import text_bytes, whole_rows
from embudo.llm.components import connected_components
from embudo.llm.stored import stored
from embudo.session import materialize

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and length
MAX_BITS = 4
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; without words it is zero."""
    words = text.lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())]
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = np.array(hashes[i : i + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a long that holds the 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message; by syndrome, the up to six errors of at most
    four bits (the lightest first) and how many there are."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    checks = np.array([remainder(m << 11) for m in range(4096)], np.int64)
    single = [remainder(1 << i) for i in range(23)]
    errors, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= single[i]
            errors[syndrome, counts[syndrome]] = sum(1 << i for i in bits)
            counts[syndrome] += 1
    return checks, errors, counts


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages of the codewords within four bits of each 23-bit word, the nearest first
    (six columns), and how many of the columns count."""
    checks, errors, counts = _golay()
    syndrome = (words & 2047) ^ checks[words >> 11]
    return (words[:, None] ^ errors[syndrome]) >> 11, counts[syndrome]


def keys(bits: np.ndarray, filed: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of the lookup keys of fingerprints, or of those they are filed under."""
    rows, found = [], []
    parts = [(bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    every = np.arange(len(bits))
    for family, part in enumerate(parts):
        rows.append(every)
        found.append(part | family << 24)
    decoded = [codewords(part) for part in parts]
    for family, (i, j) in enumerate(combinations(range(3), 2), start=len(parts)):
        (a, many_a), (b, many_b) = decoded[i], decoded[j]
        for x in range(6 if filed else 1):
            for y in range(6 if filed else 1):
                at = np.flatnonzero((many_a > x) & (many_b > y))
                rows.append(at)
                found.append(a[at, x] << 12 | b[at, y] | family << 24)
    return np.concatenate(rows), np.concatenate(found)


def _keyed(distinct: DataFrame, filed: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for i in range(0, len(bits), 5000):
                part = bits[i : i + 5000]
                rows, found = keys(part.view(np.uint64), filed)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[rows])], ["key", "fingerprint"])

    return distinct.mapInArrow(run, "key long, fingerprint long")


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(u, v)`` of distinct fingerprints that differ in at most ``max_bits`` bits (0 to 4)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")
    near = F.expr(f"u < v and bit_count(u ^ v) <= {max_bits}")
    lookup = _keyed(distinct, False).withColumnRenamed("fingerprint", "u")
    filed = _keyed(distinct, True).withColumnRenamed("fingerprint", "v")
    # The planner takes the keys to be as few as the fingerprints, and would send all of them through the driver.
    return lookup.join(filed.hint("merge"), "key").where(near).select("u", "v")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fingerprint, component)``: one row per input row with the smallest id it is linked to.

    Two rows are linked if their fingerprints differ in at most ``max_bits`` bits; links
    chain. Words are separated by white space, A-Z count as a-z. Fewer words than a
    shingle make one shingle; null texts and texts without words have the fingerprint
    zero and are linked like any other. Rows with a null id take part, but name no
    component unless all ids in it are null. Repeated rows are linked to each other. Copies share a
    fingerprint and are matched once, however many they are.
    """
    prints = materialize(fingerprints(docs, id_column, text_column, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    linked = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    # These tables grow with the documents. Without the hints, those just below the session's limit would be sent
    # through the driver, where each takes several times its size.
    of = distinct.join(linked.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("group")
    )
    named = of.groupBy("group").agg(F.min("id").alias("component"))
    # Written first, so that adaptive execution can split the rows of a fingerprint with very many copies.
    named = stored(of.drop("id").join(named.hint("merge"), "group").drop("group"), "simhash")
    return prints.join(named.hint("merge"), "fingerprint").select("id", "fingerprint", "component")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row of each group of near duplicates: that of the smallest ``doc_id``.

    Rows with one ``doc_id`` but different texts are different documents. A row without a
    ``doc_id`` stays only if its group has no other.
    """
    named = whole_rows(docs).select(
        "doc", F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("copy")
    )
    key = F.struct("unnamed", "id", "copy").alias("key")
    first = near_duplicates(named.select(key, "doc.text"), "key", "text", shingle, max_bits).select("component").distinct()
    # Plain columns without nulls, so that the last step finds equal rows where the join has put them.
    parts = lambda unnamed, name, copy: [F.coalesce(unnamed, F.lit(True)).alias("unnamed"), F.coalesce(name.cast("string"), F.lit("")).alias("id"), F.coalesce(copy, F.lit(0)).alias("copy")]
    first = first.select(*parts(*[F.col(f"component.{c}") for c in ("unnamed", "id", "copy")]))
    rows = named.select("doc", *parts(F.col("unnamed"), F.col("id"), F.col("copy")))
    return rows.join(first.hint("merge"), ["unnamed", "id", "copy"], "left_semi").dropDuplicates(["unnamed", "id", "copy"]).select("doc.*")

"""Groups spelling variants of words, found through an index of variable-length grams.

A gram is as long as it must be to be rare: it starts with three letters and takes in more
while it is frequent among the words. Two words one edit apart have all grams in common that
the edit does not touch. So for each place that an edit can have, a word is filed under its
rarest gram before that place and its rarest gram behind it, each with its distance to
that end of the word. The other word has the same two grams there. Words that meet are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import text_bytes
from embudo.llm.stored import stored

SHORTEST, LONGEST = 3, 6
# A gram is frequent if it makes up more than this part of all grams of its length, so at most 50,000 of each length are.
FREQUENT = 2e-5
LETTERS = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """``(word, n)``: how often each run of at least ``least_length`` Latin letters occurs; A-Z count as a-z. Null texts have none."""

    def counted(held: Counter[str]) -> pa.RecordBatch:
        words = {word: n for word, n in held.items() if len(word) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for body in text_bytes(batch.column(0)):
                held.update(LETTERS.findall(body.lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that occur so often that they are made longer, with their counts. At most 50,000 of each length."""
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("size")
    grams = words.select("word", sizes).where(F.length("word") >= F.col("size"))
    grams = grams.select("size", F.explode(F.expr("transform(sequence(1, length(word) - size + 1), i -> substr(word, i, size))")).alias("gram"))
    counts = stored(grams.groupBy("size", "gram").agg(F.count("*").alias("n")), "spelling")
    totals = counts.groupBy("size").agg((F.sum("n") * FREQUENT).alias("least"))
    found = counts.join(F.broadcast(totals), "size").where("n > least")
    return {r["gram"]: r["n"] for r in found.select("gram", "n").toLocalIterator()}


def filed_under(word: str, frequent: dict[str, int]) -> set[tuple]:
    """What a word is filed under: for each place of an edit, the rarest gram that ends before it and the rarest that starts behind it.

    A word one edit away has one of them too. Edits that remove or replace a letter leave one
    letter fewer than the word has; for the others, that the other word has one more, all letters stay.
    """
    size = len(word)
    # For each place, the rarest gram behind it; those cut short by the word's end count only if there is no other.
    behind, ending = [(0, 0, "", 0)] * (size + 1), {}
    for start in range(size - 1, -1, -1):
        end = start + SHORTEST
        while end - start < LONGEST and end < size and word[start:end] in frequent:
            end += 1
        gram = word[start:end]
        short = max(0, SHORTEST - len(gram))
        own = (short, frequent.get(gram, 0), gram, size - start)
        behind[start] = own if start == size - 1 else min(behind[start + 1], own)
        if not short and (gram not in frequent or end - start == LONGEST):
            ending.setdefault(end, []).append((own[1], gram, start))
    found, before = set(), None
    for place in range(size + 1):
        before = min([*ending.get(place, ()), *([before] if before else [])], default=None)
        left = before or word[:place]
        found.add((left, behind[place], size))
        if place < size:
            found.add((left, behind[place + 1], size - 1))
    return found


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: all pairs of distinct words that are one edit apart, in both directions."""
    sent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, keys = [], []
            for word in batch.column(0).to_pylist():
                under = {xxhash.xxh64_intdigest(repr(k)) - (1 << 63) for k in filed_under(word, sent.value)}
                keys += under
                held += [word] * len(under)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(held, pa.string())], ["key", "word"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = set(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            near = [pair for pair in met if one_edit_apart(*pair)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in near], pa.string()) for i in (0, 1)], ["a", "b"])

    filed = stored(words.select("word").mapInArrow(file, "key long, word string"), "spelling")
    met = filed.withColumnRenamed("word", "a").join(filed.withColumnRenamed("word", "b"), "key").where("a < b").select("a", "b")
    near = stored(met.mapInArrow(compare, "a string, b string").distinct(), "spelling")
    return near.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(near.select(F.col("b").alias("word"), F.col("a").alias("near")))


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of a ``(word, n)`` table.

    ``form`` is the most frequent word one edit away (of several, the first in code-point
    order) if it occurs ``ratio`` times as often or more, else null. ``root`` is where the
    forms lead in the end, the word itself if it has none. Rows of one word are added up, and null words left out.
    """
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "spelling")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.order") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "spelling")
    # Every round doubles how many forms ahead a word looks.
    ahead = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        ahead = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return found.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Language identification of whole and mixed-language texts.

Each word is scored by how likely its letter trigrams are in every learned language. The
word's script leaves only the languages written in it. A Viterbi pass then labels the
words of a text, paying a penalty for every change of language, so that a passage in
another language becomes a span of its own and single look-alike words do not.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import pieces, whole_rows

UNKNOWN = "und"
BUCKETS = 1 << 15  # hashed trigrams
SWITCH_PENALTY = 12.0
# Least share of a text's letters in scripts of learned languages for its language to count as known.
KNOWN_SHARE = 0.5
# A word's lead of one language over another counts this much at most, in natural logarithms.
WORD_LIMIT = 6.0
# Characters of the texts whose paths are searched side by side; this bounds a task's memory.
PATH_CHARACTERS = 8_000_000

# First code point of each script's main ranges. A letter outside them is of no named script.
SCRIPT_STARTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1780, "Khmer"),
    (0x1800, "Mongolian"), (0x18B0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, "other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB07, "other"), (0x20000, "Han"), (0x323B0, "other"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form if it belongs to words, else 0; its script."""
    folded = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            low = char.lower()
            folded[code] = ord(low) if len(low) == 1 else code
    starts = np.array([start for start, _ in SCRIPT_STARTS])
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], np.uint8)
    return folded, names[np.searchsorted(starts, np.arange(sys.maxunicode + 1), "right") - 1]


@dataclass
class Words:
    """The words of several texts in one row of arrays."""

    trigrams: np.ndarray  # hashed, one for each letter
    first: np.ndarray  # index of each word's first letter among the letters
    start: np.ndarray  # character at which each word starts in its text
    end: np.ndarray
    text: np.ndarray  # index of each word's text
    script: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Words are runs of letters and the marks on them."""
    folded, scripts = _characters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], folded[codes], [0]]).astype(np.uint64)
    at = np.flatnonzero(letters)
    mixed = letters[at - 1] * np.uint64(0x9E3779B1) + letters[at] * np.uint64(0x85EBCA6B) + letters[at + 1] * np.uint64(0xC2B2AE35)
    trigrams = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int64)
    first = np.flatnonzero(letters[at - 1] == 0)
    last = np.flatnonzero(letters[at + 1] == 0)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(begins, at[first] - 1, "right") - 1
    return Words(trigrams, first, at[first] - 1 - begins[text], at[last] - begins[text], text, scripts[codes[at[first] - 1]])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability of each trigram (rows) in each language
    written: np.ndarray  # whether a language (column) is written in a script (row)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trigram frequencies of each language over all documents with a text and a language.

    What reaches the driver is one number for each trigram bucket and language, whatever
    the number of documents. A language counts as written in a script that holds at least
    a hundredth of its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in sorted(set(names)):
                own = [t for n, t in zip(names, texts) if n == name]
                counts = held.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for a, b in pieces(own):
                    words = split_words(own[a:b])
                    counts[:BUCKETS] += np.bincount(words.trigrams, minlength=BUCKETS)
                    counts[BUCKETS:] += np.bincount(words.script, minlength=len(SCRIPTS))
        for name, counts in held.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(counts[some])], ["lang", "bucket", "n"]
            )

    named = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    counted = named.where("lang is not null and text is not null").mapInArrow(run, "lang string, bucket long, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    if languages:
        counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    seen, scripts = counts[:BUCKETS], counts[BUCKETS:]
    scores = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= np.maximum(1, 0.01 * scripts.sum(0)))


def word_scores(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log score of each word in each language, 0 for the best, and whether any language is written in its script."""
    sums = np.add.reduceat(model.scores[words.trigrams], words.first, axis=0)
    allowed = model.written[words.script]
    known = allowed.any(1)
    allowed = allowed | ~known[:, None]
    sums = np.where(allowed, sums, -np.inf)
    scores = np.maximum(sums - sums.max(1, keepdims=True), -WORD_LIMIT)
    scores[~known] = 0
    return np.where(allowed, scores, -2 * WORD_LIMIT).astype(np.float32), known


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of the words of several texts, held one text after the other.

    All texts advance together, one word a step, the longest first."""
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    counts = counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays = np.ones(scores.shape, bool)
    best = np.zeros(len(scores), np.int16)
    for step, n in enumerate(active):
        at, now = begins[:n] + step, total[:n]
        top = now.argmax(1)
        changed = now[np.arange(n), top] - penalty
        best[at], stays[at] = top, now >= changed[:, None]
        total[:n] = np.maximum(now, changed[:, None]) + scores[at]
    label = total.argmax(1)
    path = np.zeros(len(scores), np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = begins[:n] + step, label[:n]
        path[at] = now
        label[:n] = np.where(stays[at, now], now, best[at])
    return path


def _label_together(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple[str, float, float, list]]:
    """``(language, share, known share, spans)`` of texts whose paths are searched side by side."""
    out = [(UNKNOWN, 0.0, 0.0, [])] * len(texts)
    parts, scores, known = [], [], []
    for a, b in pieces(texts):
        words = split_words(texts[a:b])
        if len(words.first):
            some, has = word_scores(words, model)
            parts.append(((words.text + a).astype(np.int32), words.start.astype(np.int32), words.end.astype(np.int32)))
            scores.append(some)
            known.append(has)
    if not parts:
        return out
    text, start, end = (np.concatenate(x) for x in zip(*parts))
    path = best_path(np.concatenate(scores), np.bincount(text, minlength=len(texts)), penalty)
    width = len(model.languages)
    cell, size, total = text * width + path, end - start, len(texts) * width
    letters = np.bincount(cell, size, total).reshape(-1, width)
    familiar = np.bincount(cell, size * np.concatenate(known), total).reshape(-1, width)
    for i in np.flatnonzero(letters.sum(1)):
        top = (familiar if familiar[i].any() else letters)[i].argmax()
        out[i] = (model.languages[top], float(familiar[i, top] / letters[i].sum()), float(familiar[i].sum() / letters[i].sum()), [])
    turns = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(path, prepend=-1))
    for a, b in zip(turns, [*turns[1:], len(text)]):
        out[text[a]][3].append({"lang": model.languages[path[a]], "start": int(start[a]), "end": int(end[b - 1])})
    return out


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[list, list, list, list]:
    """Main language, its share of the letters, that of all learned scripts, and the spans of each text."""
    # Marks belong to words, but a text of marks and other signs alone has none.
    full = [t if t and any(map(str.isalpha, t)) else "" for t in texts]
    langs, shares, known, spans = [UNKNOWN] * len(full), [0.0] * len(full), [0.0] * len(full), [[] for _ in full]
    if not model.languages:
        return langs, shares, known, spans
    for a, b in pieces(full, PATH_CHARACTERS):
        for i, (lang, share, familiar, found) in enumerate(_label_together(full[a:b], model, penalty), start=a):
            langs[i], shares[i], known[i], spans[i] = lang, share, familiar, found
    return langs, shares, known, spans


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc, lang_pred, score, known_share, lang_spans)`` of every document; ``doc`` holds the whole input row.

    ``score`` is the share of the text's letters that stand in spans of ``lang_pred`` and in
    a script that a learned language uses; it is 0 if no letter does. ``known_share`` is the share
    of letters in such scripts in spans of any language. ``lang_spans`` are the spans in characters. Ties go to the language that comes first by name. A text that is
    null or has no letters is ``und`` with score 0 and no spans; so is every text if nothing
    was learned. Empty tables give empty results and repeated rows equal ones.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, shares, known, spans = label_texts(batch.column(0).field(text).to_pylist(), sent.value, penalty)
            kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(known, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "lang_pred", "score", "known_share", "lang_spans"])

    rows = whole_rows(docs)
    schema = rows.select(
        "doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known_share"),
        F.expr("cast(array() as array<struct<lang: string, start: int, end: int>>)").alias("lang_spans"),
    ).schema
    return rows.mapInArrow(run, schema)


def with_known_language(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = KNOWN_SHARE) -> DataFrame:
    """The documents, with their own columns, that have letters, at least the share ``least`` of them in scripts of learned languages."""
    found = identify_languages(docs, model, text)
    return found.where((F.col("known_share") > 0) & (F.col("known_share") >= least)).select("doc.*")

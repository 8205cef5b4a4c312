"""The corpus jobs against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
import xxhash

from embudo.llm import jobs
from embudo.llm.language import best_path

URLS = [
    None, "", "no scheme", "https://example.com/en/a?b#c", "http://WWW.Example.com/en/", "x://example.com", "https://example.com/english",
    "https://shop.net/es/1", "https://net/fr/", "https://shop.net/de/", "https://a.org/x", "https://planet/es/", "a?u=b://c.com/d://e", "https://b.org?x=/en/#y",
]


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(400)]
    found = {i: " ".join(rng.choices(words, k=rng.randint(1, 120))) for i in range(80)}
    for i in range(80, 110):  # near and exact copies
        found[i] = found[i - 80] + (" one more" if i % 3 else "")
    found[110] = "Before. " + " ".join(found[3].split()[:30]).upper() + " after"
    return found | {200: None, 201: "", 202: " \t\n", 203: "123 !?", 204: "Ünïcode ÄB\u00a0c", 205: "word " * 3000, -7: "a b"}


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    rng = np.random.default_rng(3)
    path = tempfile.mkdtemp(prefix="embudo-test-")
    docs = [(i, t, None if i % 7 == 0 else ("en", "de")[i % 2], "s", 0) for i, t in texts.items()]
    items = [("a", texts[3]), ("b", " ".join(texts[5].split()[:4])), ("c", None), ("d", " ; "), ("10", texts[3]), ("9", texts[7])]
    vectors = [(i, v) for i, v in enumerate(rng.normal(0, 1, (160, 6)).astype(np.float32).tolist())]
    vectors[100:110] = [(i, vectors[0][1]) for i in range(100, 110)]
    vectors += [(200, None), (250, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (300, [math.nan] * 6), (350, [math.inf] * 6)]
    pages = [(i, url, None) for i, url in enumerate(URLS)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "benchmark": (items, "item_id string, text string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_contaminated_documents(spark, folder, texts):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for row in jobs.read(spark, folder, "benchmark").collect():
        words = re.findall(word, lowered(row["text"] or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(row["item_id"])
    rows = jobs.benchmark_contamination(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts) and sum(r["contaminated"] for r in rows) >= 4
    for row in rows:
        words, hit, items = re.findall(word, lowered(texts[row["doc_id"]] or "")), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= names
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(words), len(hit), len(items), digest, bool(hit))


def test_fingerprint_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
        runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    changed = True
    while changed:
        lowest = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        changed, group = lowest != group, lowest
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.fingerprint_groups(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert max(Counter(group.values()).values()) > 1


def test_document_languages(spark, folder, texts):
    rows = jobs.document_languages(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        letters = any(map(str.isalpha, texts[row["doc_id"]] or ""))
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["lang_pred"] in ({"en", "de"} if letters else {"und"}) and 0 <= row["score"] <= 1


def test_label_paths_are_the_best_of_all():
    rng = np.random.default_rng(4)
    counts, penalty = np.array([5, 0, 1, 6, 3]), 1.5
    scores = rng.normal(0, 2, (counts.sum(), 3)).astype(np.float32)
    path = best_path(scores, counts, penalty)
    for end, n in zip(np.cumsum(counts), counts):
        own = scores[end - n : end]
        worth = lambda labels: sum(own[i, label] for i, label in enumerate(labels)) - penalty * sum(a != b for a, b in zip(labels, labels[1:]))
        assert worth(path[end - n : end].tolist()) == pytest.approx(max(worth(labels) for labels in product(range(3), repeat=int(n))), abs=1e-4)


def test_document_shards(spark, folder, texts):
    rows = jobs.document_shards(spark, folder, 5).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for row in rows:
        text = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 8, crc32(text), "rows", None)
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = defaultdict(set)
    for row in rows:
        homes[texts[row["doc_id"]]].add(row["shard"])
    assert all(len(found) == 1 for text, found in homes.items() if text is not None)


def test_nearest_vectors(spark, folder):
    usable = {r["vec_id"]: r["embedding"] for r in jobs.read(spark, folder, "embeddings").collect()}
    usable = {i: [math.floor(256 * x) for x in v] for i, v in usable.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    wanted = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], start=1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()} == wanted


def test_url_verdicts(spark, folder):
    rows = jobs.url_verdicts(spark, folder).collect()
    assert sorted(r["page_id"] for r in rows) == list(range(len(URLS)))
    for row in rows:
        _, found, rest = (URLS[row["page_id"]] or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        host = lowered(host)
        fits = [
            rule for rule in jobs.URL_RULES
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])
        ]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == jobs.URL_RULES[rule] if rule else row["verdict"] in ("allow", "block")

"""Search, mixture, shards, revisits and URL rules against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from embudo.llm.hosts import host_and_path, host_links, host_reputation, judge_urls, matching_rule
from embudo.llm.mixture import mix
from embudo.llm.revisits import canonical_url, resolve_revisits
from embudo.llm.sharding import balanced_shards, common_passages, passages, repeated_passages, shard_documents, text_links
from embudo.llm.vectors import ring_pieces, top_products


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    body = rng.integers(-90, 90, (900, 12))
    body[100:160] = body[5]  # ties, more of them than are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(body)] + [(5000, None), (5001, [1, None, 2])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = defaultdict(list)
    for r in top_products(vectors, vectors.where("id % 50 = 0"), 5, pivots=8).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 900, 50))
    for q, hits in found.items():
        scores = body @ body[q]
        assert hits == [(i, scores[i]) for i in sorted(range(900), key=lambda i: (-scores[i], i)) if i != q][:5]


def test_search_skips_the_rings_of_other_clusters(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (40, 24))
    centres *= 5000 / np.linalg.norm(centres, axis=1)[:, None]
    body = np.round(np.repeat(centres, 60, 0) + rng.normal(0, 30, (2400, 24))).astype(int)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(body)], "id long, vector array<long>")
    searched = []
    rows = top_products(vectors, vectors.where("id % 50 = 0"), 5, searched=searched).collect()
    for q in range(0, 2400, 50):
        scores = body @ body[q]
        wanted = [i for i in sorted(range(2400), key=lambda i: (-scores[i], i)) if i != q][:5]
        assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] == wanted
    *rounds, every = searched
    assert sum(rounds) < every / 4


def test_many_pieces_share_rings(spark):
    rows = [(p, i % 2, float(i), i + 0.5, 1.0) for i, p in enumerate(range(100, 120))]
    pieces = spark.createDataFrame(rows, "piece long, pivot int, near double, far double, norm double")
    rings = defaultdict(list)
    for r in ring_pieces(pieces, 5).orderBy("near").collect():
        rings[r["ring"]].append(r["piece"])
    assert sorted(rings.values()) == [[100, 102, 104, 106], [101, 103, 105, 107], [108, 110, 112, 114], [109, 111, 113, 115], [116, 118], [117, 119]]


def test_search_in_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1, 2]), (1, [3, 1 << 40])], "id long, vector array<long>")
    assert [tuple(r) for r in top_products(two, two.where("id = 0")).collect()] == [(0, 1, 1, 3 + (2 << 40))]
    assert top_products(two.limit(0), two.limit(0)).count() == 0


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


def test_shortages_go_to_siblings_first(spark):
    sizes = {("a", "x"): 100, ("a", "y"): 3000, ("b", "z"): 3000, (None, "n"): 3000}
    rows = [(i, lang, source, "one two three four five", 7) for (lang, source), n in sizes.items() for i in range(n // 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, tokens int")
    docs = docs.unionByName(docs.limit(1).withColumns({"text": F.lit(None), "lang": F.lit("c")}))
    got = mix(docs, levels(), {"lang": {"b": 2.0}}, share=4000 / 9100)
    assert got.schema["doc"].dataType.names == docs.columns
    sums = {(r["lang"], r["source"]): r["n"] for r in got.groupBy("leaf.lang", "leaf.source").agg(F.sum("tokens").alias("n")).collect()}
    # Each part of weight 1 gets 1000 tokens; x lacks 400 of its 500, which go to its sibling y.
    wanted = {("a", "x"): 100, ("a", "y"): 900, ("b", "z"): 2000, (None, "n"): 1000}
    assert sums.keys() == wanted.keys() and all(abs(sums[k] - wanted[k]) <= 5 for k in wanted)


def test_epochs_repeat_whole_leaves_before_a_prefix(spark):
    docs = spark.createDataFrame([(i, "a", "x", "w " * (i % 7 + 1)) for i in range(200)], "doc_id long, lang string, source string, text string")
    got = mix(docs, levels(), {}, share=1.5, max_epochs=2)
    epochs = Counter(r["epoch"] for r in got.select("epoch").collect())
    assert epochs[1] == 200 and 0 < epochs[2] < 200
    total = sum(i % 7 + 1 for i in range(200))
    assert abs(got.agg(F.sum("tokens")).first()[0] - 1.5 * total) <= 4
    again = mix(docs.repartition(5), levels(), {}, share=1.5, max_epochs=2)
    assert again.select("doc", "epoch").exceptAll(got.select("doc", "epoch")).count() == 0
    assert mix(docs, levels(), {"lang": {"a": 0}}).count() == mix(docs.limit(0), levels(), {}).count() == 0


@pytest.mark.parametrize("copies", [3, 400])
def test_shards_are_even_and_keep_groups(spark, copies):
    rng = random.Random(1)
    keys = [i // 3 if i < 300 else None for i in range(1000)] + [9999] * copies
    docs = spark.createDataFrame([(i if i % 50 else None, k) for i, k in enumerate(keys)], "doc_id long, same long")
    rows = balanced_shards(docs, "same", 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
    assert len(rows) == len(keys) and sorted(shards) == list(range(7))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    where = defaultdict(set)
    for r in rows:
        where[r["same"]].add(r["shard"])
    assert sum(len(where[k]) > 1 for k in range(100)) <= 5
    assert len(where[9999]) == 1 or copies > 200
    assert rng and balanced_shards(docs.limit(0), "same", 7).count() == 0


def test_copies_stay_together_when_every_row_has_one(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 2).alias("same"))
    placed = balanced_shards(docs, "same", 12)
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {1000}
    apart = placed.groupBy("same").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert apart <= 24  # a cut for each shard that gives rows and each that takes them


def test_groups_that_fit_in_a_shard_stay_whole(spark):
    same = F.when(F.col("id") < 900, 1).when(F.col("id") < 1500, 2).when(F.col("id") < 1900, 3).when(F.col("id") < 4400, 4)
    placed = balanced_shards(spark.range(8000).select(F.col("id").alias("doc_id"), same.alias("same")), "same", 8)
    found = {r["same"]: r["n"] for r in placed.where("same is not null").groupBy("same").agg(F.count_distinct("shard").alias("n")).collect()}
    assert found[1] == found[2] == found[3] == 1 and found[4] == 3


def test_sharded_documents_keep_their_columns(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("old"))
    got = shard_documents(docs, 3)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    assert {(r["doc_id"], r["text"]) for r in got.collect()} == set(rows) and got.count() == len(rows)


def test_clashing_columns_survive_sharding(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "'t' as text", "id % 9 as same", "1 as Slot", "2 as `row key`", "3 as unit", "4 as linked", "5 as placed", "6 as link", "7 as id", "8 as doc")
    kept = ["doc_id", "text", "same", "row key", "unit", "linked", "placed", "link", "id", "doc", "shard", "slot"]
    for got in (balanced_shards(docs, "same", 3), shard_documents(docs, 3)):
        assert got.columns == kept and {tuple(r)[3:10] for r in got.collect()} == {(2, 3, 4, 5, 6, 7, 8)} and got.count() == 40


def test_passages_in_too_many_documents_are_reported(spark):
    words = lambda start, n: " ".join(f"w{i}" for i in range(start, start + n))
    rows = [(i, f"{words(0, 100)} {words(1000 * i, 100)}") for i in range(1, 30)] + [(50, None), (51, "short text")]
    held = passages(spark.createDataFrame(rows, "id long, text string"))
    found = common_passages(held, 20).collect()
    # 93 runs of eight words are in every long text.
    assert len(found) == 93 and {r["documents"] for r in found} == {29}
    assert common_passages(held, 29).count() == 0


def test_every_run_of_eight_words_links_documents(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared = [words(f"s{i}x", 8) for i in range(30)]
    rows = [(i, " ".join(words(f"a{i}x", i) + shared[i % 30] + words(f"b{i}x", 9))) for i in range(60)]
    held = repeated_passages(spark.createDataFrame(rows, "id long, text string"))
    assert sorted(r["id"] for r in held.collect()) == list(range(60))
    links = {r["id"]: r["link"] for r in text_links(held, 10).collect()}
    assert len(set(links.values())) == 30 and all(links[i] == links[i + 30] for i in range(30))


def test_documents_that_share_a_later_passage_are_neighbours(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passages = [words(200) for _ in range(40)]
    rows = [(i, f"{words(60)} {passages[i]} {words(20)}" if i < 40 else f"{words(50)} {passages[i - 40]}" if i < 80 else words(80)) for i in range(400)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    shard = {r["doc_id"]: r["shard"] for r in got.collect()}
    assert len(shard) == 400 and sum(shard[i] != shard[i + 40] for i in range(40)) <= 2


def test_revisits_take_the_latest_earlier_response(spark):
    start = dt.datetime(2026, 1, 1)
    at = lambda hours: start + dt.timedelta(hours=hours)
    tag = lambda t, **more: {"ETag": t, **more}
    page, other = "http://www.Site.example/a/?b=2&a=1#top", "https://site.example:443/a?a=1&b=2"
    rows = [
        (1, "response", page, at(0), 200, tag("v1", **{"Content-Length": "5", "X": "old"}), "first"),
        (1, "response", page, at(0), 200, tag("v1", **{"Content-Length": "5", "X": "old"}), "first"),
        (2, "response", page, at(48), 200, tag("v2"), "second"),
        (3, "revisit", other, at(0.5), 304, {"etag": "v1", "content-length": "0", "X": "new"}, None),
        (4, "revisit", other, at(47), 304, tag("W/v1"), None),
        (5, "revisit", other, at(49), 304, tag("v1"), None),
        (6, "revisit", page, at(0), 304, tag("v1"), None),
        (7, "revisit", None, at(9), 304, None, None),
        (8, "revisit", page, at(72), 304, None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, payload string")
    found = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {i: (r["outcome"], r["refers_to"], r["payload"]) for i, r in found.items()} == {
        3: ("resolved", 1, "first"),
        4: ("resolved", 1, "first"),
        5: ("validators differ", 2, None),
        6: ("no earlier response", None, None),
        7: ("no earlier response", None, None),
        8: ("resolved", 2, "second"),
    }
    assert found[3]["headers"] == {"etag": "v1", "content-length": "5", "x": "new"} and found[3]["status"] == 200
    assert resolve_revisits(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    given = {"HTTP://www.A.example:80/": "a.example", "a.example?b&a": "a.example?a&b", "https://a.example:8080/x/#y": "a.example:8080/x", "": ""}
    rows = spark.createDataFrame(list(given.items()), "url string, wanted string")
    assert rows.where(canonical_url(F.col("url")) != F.col("wanted")).count() == 0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}


def test_rules_and_parts_of_urls(spark):
    given = [
        ("http://A.Example.com/en/x?q#f", "a.example.com", "/en/x", "example.com/en/"),
        ("x://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com", "example.com", "", None),
        ("http://a.net/de/http://b.com/", "a.net", "/de/http://b.com/", None),
        ("no scheme.com/en/", "", "", None),
        (None, "", "", None),
    ]
    rows = spark.createDataFrame([g[:1] for g in given], "url string")
    host, path = host_and_path(F.col("url"))
    assert [tuple(r) for r in rows.select("url", host, path, matching_rule(host, path, RULES)).collect()] == given


def test_reputation_follows_links(spark):
    links = spark.createDataFrame([("good", "friend"), ("friend", "far"), ("farm", "bad"), ("good", "good2"), ("loop", "loop2")], "source string, target string")
    seeds = spark.createDataFrame([("good", 5, 0), ("bad", 0, 1)], "host string, trusted long, distrusted long")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in host_reputation(links, seeds).collect()}
    assert found["friend"] == pytest.approx((0.15 * 0.85 / 2, 0)) and found["far"] == pytest.approx((0.15 * 0.85**2 / 2, 0))
    assert found["farm"] == pytest.approx((0, 0.15 * 0.85)) and "loop" not in found


def test_reputation_reaches_distant_hosts_and_settles(spark):
    links = [(f"h{i}", f"h{i + 1}") for i in range(25)] + [("a", "b"), ("b", "a"), ("b", "c")]
    seeds = spark.createDataFrame([("h25", 0, 1), ("a", 1, 0)], "host string, trusted long, distrusted long")
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(links, "source string, target string"), seeds).collect()}
    assert found["h0"]["distrust"] == pytest.approx(0.15 * 0.85**25, abs=1e-4) and found["h0"]["distrust"] > 0
    # b gets all that a passes on, and a gets half of what b has.
    a = 0.15 / (1 - 0.85**2 / 2)
    assert found["a"]["trust"] == pytest.approx(a, abs=1e-4) and found["b"]["trust"] == pytest.approx(0.85 * a, abs=1e-4)


def test_hosts_without_rules_are_judged_by_their_links(spark):
    page = '<a href="{}">x</a>'
    rows = [
        (1, "http://spam.net/fr/1", None, "z"),
        (2, "http://farm.org/1", page.format("http://spam.net/fr/1"), "z"),
        (3, "http://shop.com/1", page.format("//Partner.org:80/"), "z"),
        (4, "http://partner.org/1", "", "z"),
        (5, "http://alone.org/1", "<a href='/own'>x</a>", "z"),
        (6, None, None, "z"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    found = {r["page"]["page_id"]: r["verdict"] for r in judge_urls(pages, RULES).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0
    # A fifth of the pages of mixed.net is blocked: it sends out distrust, but its other pages stay.
    rows = [(i, f"http://mixed.net/{'fr' if i < 2 else 'en'}/{i}", None, "z") for i in range(10)]
    rows.append((10, "http://farm.org/", page.format("http://mixed.net/"), "z"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    found = {r["page"]["page_id"]: r["verdict"] for r in judge_urls(pages, RULES).collect()}
    assert {i for i in found if found[i] == "block"} == {0, 1, 10}
    family = host_links(spark.createDataFrame([("a.b.example.com", None)], "host string, html string"))
    assert {tuple(r) for r in family.collect()} >= {("a.b.example.com", "b.example.com"), ("example.com", "b.example.com")}

"""Operators on documents against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from embudo.llm import components, simhash
from embudo.llm.components import connected_components
from embudo.llm.decontamination import find_contamination, remove_contamination
from embudo.llm.language import UNKNOWN, identify_languages, learn_languages, with_known_language
from embudo.llm.passages import chunk_ends, remove_repeated_passages
from embudo.llm.simhash import near_duplicates, without_near_duplicates
from embudo.llm.toxicity import fit_chain, score_toxicity

SCHEMA = "doc_id long, text string, doc string, n_words int"  # the last two clash with names that operators use


def prose(rng: random.Random, size: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(size)]


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(5)
    found = {i: " ".join(prose(rng, rng.randint(1, 300))) for i in range(60)}
    for i in range(60, 90):  # copies with a changed word or two
        words = found[i - 60].split(" ")
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "changed"
        found[i] = " ".join(words)
    return found | {100: None, 101: "", 102: " \n ", 103: "one", 104: "One", 105: "ä" * 50_000, 106: "word " * 30_000}


def brute_fingerprint(text: str | None, n: int = 4) -> int:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(prints: dict, bits: int) -> dict:
    ids, found = sorted(prints), {}
    for i in ids:
        if i not in found:
            found[i], queue = i, [i]
            while queue:
                at = queue.pop()
                for j in ids:
                    if j not in found and (prints[at] ^ prints[j]).bit_count() <= bits:
                        found[j] = i
                        queue.append(j)
    return found


def test_near_duplicates_match_brute_force(spark, texts):
    rows = near_duplicates(table(spark, texts)).collect()
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    assert {r["id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["id"]: r["component"] for r in rows} == brute_components(prints, 4)


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 1 << 63, 400, np.uint64) * np.uint64(2)
    rows, keys = simhash.keys(bits, True)
    filed = {i: set(keys[rows == i].tolist()) for i in range(len(bits))}
    for flips in range(5):
        masks = [sum(1 << int(b) for b in rng.choice(64, flips, replace=False)) for _ in bits]
        at, looked_up = simhash.keys(bits ^ np.array(masks, np.uint64), False)
        assert all(filed[i] & set(looked_up[at == i].tolist()) for i in range(len(bits)))


def test_lookup_keys_of_few_fingerprints_are_not_broadcast(spark, capsys):
    # A fingerprint has some 80 keys, which the planner does not know.
    simhash.linked_fingerprints(spark.range(1000).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_are_found_without_broadcasts(spark, texts, monkeypatch, capsys):
    def explained(step):
        return lambda df, *a: (df.explain(), step(df, *a))[1]

    monkeypatch.setattr(simhash, "stored", explained(simhash.stored))
    monkeypatch.setattr(components, "materialize", explained(components.materialize))
    without_near_duplicates(table(spark, texts)).explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert sum("SortMergeJoin" in plan for plan in plans) >= 4 and not any("Broadcast" in plan for plan in plans)


def test_one_of_each_group_stays(spark):
    docs = table(spark, {1: "a b c d e", 2: "A b c d e", 3: "quite another text here"})
    docs = docs.unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3"]
    other = table(spark, {1: "one more text that shares only its id"})
    unnamed = table(spark, {5: "a text of its own without an id"}).withColumn("doc_id", F.lit(None).cast("long"))
    more = without_near_duplicates(docs.unionByName(other).unionByName(unnamed).unionByName(unnamed)).collect()
    assert sorted(str(r["doc_id"]) for r in more) == ["1", "1", "3", "None"]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 299), (300, 299)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}


@pytest.mark.parametrize("slice_bytes", [32_000_000, 3000])
def test_contamination_matches_brute_force(spark, texts, slice_bytes):
    rng = random.Random(8)
    items = {1: " ".join(prose(rng, 40)), 2: "tiny item", 10: None, 11: "!!", 12: " ".join(texts[3].split()[:15])}
    mixed = texts | {200: f"start {items[1].upper()} end", 201: "a Tiny-Item b", 202: " ".join(items[1].split()[5:14])}
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = lambda t: re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = find_contamination(table(spark, mixed), benchmark, slice_bytes=slice_bytes).collect()
    assert len(rows) == len(mixed)
    for row in rows:
        words, hit, held = split(mixed[row["doc"]["doc_id"]]), set(), set()
        for item, text in items.items():
            own = split(text)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if own else 0):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    held.add(str(item))
        assert row["n_words"] == len(words)
        assert {i for s in row["spans"] for i in range(s["start"], s["end"])} == hit
        assert set(row["items"]) == held


def test_contamination_is_removed_whole_or_in_spans(spark):
    benchmark = spark.createDataFrame([(1, "secret phrase")], "item_id long, text string")
    docs = table(spark, {1: "Begin, secret phrase! End", 2: "clean", 3: None})
    assert {r["doc_id"] for r in remove_contamination(docs, benchmark).collect()} == {2, 3}
    cut = remove_contamination(docs, benchmark, whole=False)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "Begin, ! End", 2: "clean", 3: None}
    assert remove_contamination(docs, benchmark.limit(0)).count() == 3


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefg", "bb": "klmnopq", "cc": "абвгде"}
    rows = [(i, " ".join(prose(rng, 60, a)), lang) for lang, a in alphabets.items() for i in range(20)]
    model = learn_languages(spark.createDataFrame(rows + [(99, None, "aa"), (98, "abc", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    first, second = " ".join(prose(rng, 30, "abcdefg")), " ".join(prose(rng, 60, "klmnopq"))
    given = {1: first, 2: second, 3: f"{first} {second}", 4: "где", 5: None, 6: "", 7: "12 !?", 8: "漢字", 9: "ab " * 40_000}
    found = {r["doc"]["doc_id"]: r for r in identify_languages(table(spark, given), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 10)] == ["aa", "bb", "bb", "cc", UNKNOWN, UNKNOWN, UNKNOWN, "aa", "aa"]
    assert found[8]["score"] == 0 and with_known_language(table(spark, given), model).count() == 5
    assert all(0 <= r["score"] <= 1 for r in found.values())
    spans = [(s["lang"], s["start"], s["end"]) for s in found[3]["lang_spans"]]
    assert spans == [("aa", 0, len(first)), ("bb", len(first) + 1, len(first) + 1 + len(second))]


def test_a_few_known_letters_do_not_make_a_known_language(spark):
    rows = [(1, "abc bca cab " * 9, "aa"), (2, "где беда вега " * 9, "cc")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    given = {1: "漢字" * 40 + " abc", 2: "abc cab " * 9 + "где беда " * 9, 3: "abc cab bca 漢字", 4: "漢字", 5: "12"}
    assert {r["doc_id"] for r in with_known_language(table(spark, given), model).collect()} == {2, 3}


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 3 > 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), model)
    assert found.agg(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(4)
    passage = " ".join(prose(rng, 80))
    own = {i: (" ".join(prose(rng, 100)), " ".join(prose(rng, 90))) for i in range(1, 9)}
    docs = {i: f"{a} {passage} {b}" if i > 2 else f"{a} {b}" for i, (a, b) in own.items()}
    docs |= {20: docs[1], 21: None, 22: "", 23: "ñ" * 40_000}
    found = {r["doc"]["doc_id"]: r for r in remove_repeated_passages(table(spark, docs)).collect()}
    assert all(found[i]["text"] == docs[i] and not found[i]["spans"] for i in (1, 2, 3, 21, 22, 23))
    for i in range(4, 9):
        assert len(passage) / 2 < len(docs[i]) - len(found[i]["text"]) <= len(passage) + 20
        assert found[i]["text"].startswith(own[i][0][:-20]) and found[i]["text"].endswith(own[i][1][20:])
    assert found[20]["text"] == ""
    assert remove_repeated_passages(table(spark, docs).limit(0)).count() == 0


def test_short_phrases_of_different_documents_are_no_passage(spark):
    rng = random.Random(9)
    text = " ".join(prose(rng, 400)).encode()
    ends = chunk_ends([text])[0].tolist()
    short = next(i for i in range(1, len(ends) - 2) if ends[i + 1] - ends[i - 1] >= 64 and max(ends[i] - ends[i - 1], ends[i + 1] - ends[i]) < 48)
    a, b, c = ends[short - 1 : short + 2]
    # Each earlier document holds one of two neighbouring phrases, after the same sixteen bytes that end a chunk.
    docs = {1: text[a - 16 : b].decode() + " ".join(prose(rng, 50)), 2: text[b - 16 : c].decode() + " ".join(prose(rng, 50)), 3: text.decode()}
    found = {r["doc"]["doc_id"]: r["text"] for r in remove_repeated_passages(table(spark, docs)).collect()}
    assert found == docs


def test_toxicity_chain_on_unseen_documents(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        rude, junk = rng.random() < 0.3, rng.random() < 0.3
        text = [*prose(rng, 60), *(["vileword", "nastyish"] if rude else []), *(["spamspam"] if junk else [])]
        rows.append((i, " ".join(rng.sample(text, len(text))), int(junk), int(rude)))
    data = spark.createDataFrame(rows, "doc_id long, text string, junk int, rude int")
    chain = fit_chain(data.select("doc_id", "text"), data.where("doc_id < 400").drop("text"), ["junk", "rude"])
    found = score_toxicity(data.where("doc_id >= 400"), chain)
    right = [((F.col("probabilities")[c] > 0.5).cast("int") == F.col(f"doc.{c}")).cast("int") for c in ("junk", "rude")]
    assert min(found.agg(*[F.avg(c) for c in right]).first()) > 0.97
    odd = score_toxicity(table(spark, {1: None, 2: "", 3: "unknown " * 20_000}), chain).collect()
    assert all(0 <= p < 0.5 for r in odd for p in r["probabilities"].values())


def test_toxicity_chain_without_labels(spark):
    data = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert len(score_toxicity(data, fit_chain(data, none, ["toxic"])).collect()) == 1


def test_toxicity_labels_of_any_name_and_repeated_documents(spark):
    docs = table(spark, {1: "one text", 2: "another text", 3: None})
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, None), (2, 1, 0), (None, 0, 1)], "doc_id long, id int, text int")
    found = score_toxicity(docs, fit_chain(docs.union(docs), labels, ["id", "text"])).collect()
    # All labelled documents have the first label and none has the second: shares of 4 rows, smoothed.
    assert [r["probabilities"] for r in found] == [pytest.approx({"id": 0.9, "text": 0.1})] * 3


def test_one_row_of_each_group_stays_whatever_the_columns_are_called(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(2, text, 1), (2, text, 1), (1, f"{text} more", 2), (None, text, 3), (7, "something else", 4), (7, "and another one", 5), (None, "alone", 6), (None, "alone", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row key` int").selectExpr("*", "1 as id", "2 as copy", "3 as unnamed", "4 as doc")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["row key"] for r in kept.collect()) == [2, 4, 5, 6]


def test_texts_without_letters_have_no_language(spark):
    rows = [(0, "the cat and the dog", "en"), (1, "der hund und die katze", "de"), (2, "\u0301 12 \u0301!", None), (3, "1\u0301a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc"].doc_id: (r["lang_pred"], r["score"]) for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert found[2] == (UNKNOWN, 0.0) and found[3][0] != UNKNOWN

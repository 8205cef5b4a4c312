"""Spelling groups against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random

from embudo.llm.spelling import count_words, one_edit_apart, spelling_groups


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return made - {word}


def brute_force(counts: dict[str, int], letters: str) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= 5 * n else None
        rows[word] = len(near)
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, rows[word], counts.get(forms[word])))
    return out


def test_groups_match_brute_force(spark):
    rng, letters = random.Random(1), "abcdé"
    counts: dict[str, int] = {}
    while len(counts) < 4000:
        stem = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 9)))
        word = stem + rng.choice(["abcdab", "bcdab", "cccccc", "aaaaaaa", ""])
        if len(word) >= 6:
            counts[word] = 5 ** rng.randrange(7)
            counts.update({w: rng.randrange(1, 30) for w in rng.sample(sorted(edits(word, letters)), 2) if len(w) >= 6})
    found = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == brute_force(counts, letters)


def test_distance_of_one_edit():
    pairs = {("abc", "abd"): True, ("abc", "abc"): False, ("abc", "ab"): True, ("", "a"): True, ("abc", "bc"): True, ("abcd", "acbd"): False, ("ab", "abcd"): False}
    assert all(one_edit_apart(a, b) == one_edit_apart(b, a) == near for (a, b), near in pairs.items())


def test_odd_words(spark):
    rows = [("colour", 50), ("colour", 50), ("colur", 2), (None, 9), ("x", 3), ("", 1)]
    found = {r["word"]: tuple(r)[1:] for r in spelling_groups(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {
        "colour": (None, "colour", 100, 1, None), "colur": ("colour", "colour", 2, 1, 100),
        "x": (None, "x", 3, 1, None), "": (None, "", 1, 1, None),
    }
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Naïve NAÏVETÉ, naÏvetÉ-foobar2foobar",), (None,), ("",)], "text string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("naÏvetÉ", 2), ("foobar", 2)}

"""Token encoding against tiktoken, and the encoding of changing texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from embudo.llm import jobs
from embudo.llm.tokens import PIECES, EncodedText, Encoder, LastTokens, decode_texts, encode_texts, read_ranks

SIGNS = "ab the'sllre  \n\t\r\x1c\x85  éñ漢字💩012!’-_ſ́﻿"


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of rank files")
    return read_ranks(f"{folder}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def made(rng: random.Random, most: int = 60) -> str:
    return "".join(rng.choice(SIGNS) for _ in range(rng.randrange(most)))


def test_encodes_like_tiktoken_and_decodes_exactly(encoder, other):
    rng = random.Random(1)
    texts = [made(rng) for _ in range(2000)] + ["", "x" * 3000, " " * 500 + "a", "untranslatableness" * 40, "<|endoftext|>"]
    for text in texts:
        ids = encoder.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_every_prefix_has_its_own_encoding(encoder, other):
    piece = b"antidisestablishmentarianisms"
    table = LastTokens(encoder, piece)
    for end in range(1, len(piece) + 1):
        assert table.ids(end) == other.encode_ordinary(piece[:end].decode())


def test_a_table_can_grow_and_change(encoder):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choice("abcdeinrst") for _ in range(n)).encode()
    table = LastTokens(encoder, letters(600))
    for _ in range(60):
        a, b = sorted(rng.randrange(len(table.piece) + 1) for _ in "ab")
        b = min(b, a + 5)
        table.replace(a, b, letters(rng.randrange(6)))
        table.append(letters(2))
        assert table.last == LastTokens(encoder, table.piece).last


def test_a_text_can_grow_and_change(encoder, other):
    rng = random.Random(3)
    for _ in range(300):
        text = EncodedText(encoder, made(rng))
        for _ in range(4):
            a, b = sorted(rng.randrange(len(text.text) + 1) for _ in "ab")
            text.replace(a, b, made(rng, 5))
            text.append(made(rng, 4))
        assert text.ids() == other.encode_ordinary(text.text)


def test_tables_of_texts(spark, encoder, other):
    rows = [(1, "the cat's  hat\n", "x"), (1, "the cat's  hat\n", "x"), (2, None, "y"), (None, "", None), (3, "naïve 漢字 " * 2000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_texts(encode_texts(docs, encoder), encoder).collect()
    assert sorted((str(r["doc"].ids), bytes(r["decoded"]).decode()) for r in found) == sorted((str(x), t or "") for _, t, x in rows)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == other.encode_ordinary(bytes(r["decoded"]).decode()) for r in found)
    assert encode_texts(docs.limit(0), encoder).count() == 0


def test_digests_of_documents(spark, odd, other):
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.read(spark, odd, "documents").collect()}
    for row in jobs.token_digests(spark, odd).collect():
        ids = other.encode_ordinary(texts[row["doc_id"]])
        packed = np.array(ids, "<u4").tobytes()
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(packed).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()

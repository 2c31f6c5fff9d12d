"""Encoding by tree concatenation against the tokenizers library on the whole text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from flowsight.llm import bpe, jobs

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


def plain_ids(text):
    return Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


def test_joins_are_exact_on_unsplit_and_mixed_text():
    with open(PATH, encoding="utf-8") as file:
        encoder = bpe.TreeEncoder(file.read(), leaf_chars=7)
    whole = Tokenizer.from_file(PATH)
    rng = random.Random(5)
    alphabets = ["a", "ab", "the ", " \n\t", "!'s", "'l re", "é€😀x", "0123 x", "=-_ ", "abcdefghijklmnopqrstuvwxyz", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(120)))
        text += rng.choice(["", "<|endoftext|>", "   ", "zzzzzzzzzzzzzz"]) + text[::-1]
        ids = encoder.encode(text)
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text
        assert encoder.decode(ids) == text


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "a" * 50_000, None), (4, " <|endoftext|> é", "z"), (4, " <|endoftext|> é", "z"), (None, "one two", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = bpe.with_tokens(docs, PATH, leaf_chars=1000).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.token_ids == plain_ids(row.text or "") and row.decoded == (row.text or "")
    assert jobs.token_digests(docs.limit(0), PATH).count() == 0
    assert {r.n_tokens for r in jobs.token_digests(docs, PATH).where("doc_id < 3").collect()} == {0}

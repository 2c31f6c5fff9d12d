"""The whole corpus pipeline on a small folder. All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline

EXTRA = ["row", "score", "margin", "kept", "removed", "decoded", "document", "component_id", "n_hit"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_stages_keep_clean_documents_and_extra_columns(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sel", "un", "ker"]) for _ in range(rng.randint(2, 4)))
    text = lambda n=40: " ".join(word() for _ in range(n))
    clean = [text() for _ in range(60)]
    toxic = [f"{text()} you blorgh" for _ in range(60)]
    leak = text(20)
    rows = clean + toxic + [clean[0], f"{text()} {leak} {text()}", "", None]
    extra = ", ".join(f"`{name}` string" for name in EXTRA)
    docs = [(i, t, len(t or ""), *EXTRA) for i, t in enumerate(rows)]
    spark.createDataFrame(docs, f"doc_id long, text string, n_chars long, {extra}").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(60 <= i < 120)) for i in range(110)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", leak), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Left: the clean texts once each, and one of the two texts without words.
    assert sorted(r.doc_id for r in got) == list(range(60)) + [122]
    assert all([r[name] for name in EXTRA] == EXTRA and r.n_tokens == len(r.token_ids) for r in got)
    assert {r.text for r in got} == set(clean) | {""}

"""Corpus jobs over a folder of Parquet tables (``documents``, ``benchmark``, ``labels``,
``pages``, ``embeddings``, ``conversations``), each returning one row per input row or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm import bpe, decontaminate, html_text, passage_dedup, personal_data, quality, simhash, suffix_dedup, toxicity, vector_search, whitening
from flowsight.llm.tables import read_table


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens and digests of the token ids and of the decoded text."""
    tokens = bpe.with_tokens(docs.select("doc_id", "text"), tokenizer)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, folder, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints linked within four bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def held_out(parts: int, part: int) -> Column:
    """True for the rows that a fit must not see, one of ``parts`` by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the held-out third."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(3, 1))
    model = toxicity.train(docs, labels)
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once each 100-byte string stands only where it comes first."""
    cleaned = suffix_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_text.main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    rows = read_table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return vector_search.top_inner_products(rows, rows.where("id % 20 = 0"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 13-word passages that earlier documents have."""
    left = passage_dedup.without_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out(5, 0))
    model = quality.train(docs, labels)
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document; the digest covers the kinds that need no context."""
    found = personal_data.with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), name="found")
    places = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(places(of(*personal_data.CERTAIN)), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight directions of largest spread, each scaled to variance one, in steps of 1/1024."""
    steps = whitening.in_steps(F.col("embedding"), 1024, 100_000)
    rows = read_table(spark, folder, "embeddings").select("vec_id", steps.alias("x")).where("x is not null")
    model = whitening.fit(rows, "x")
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], result)
    placed = whitening.whiten(rows, model, "x").select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("at", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

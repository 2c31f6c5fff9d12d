"""Turns raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, folder), with ``docs`` as the stage before left them and
``folder`` holding the site's other tables, and returns the documents that go on. ``run``
writes every stage's result to the shared folder and reads it back for the next, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm import bpe, decontaminate, simhash, suffix_dedup, toxicity
from flowsight.llm.tables import free_name, numbered, read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without insults, judged by a model trained on the labelled ones.

    Every row is judged by its text alone, so repeated rows stay or go together; a null or empty text stays.
    """
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    whole = docs.select(F.struct("*").alias("document"), "text")
    return toxicity.score(whole, model).where("score < 0.7").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, one row of it.

    Rows without an id come last in that order. Texts without words, nulls included, make one group.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, "doc_id", row)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("row"), "text"), "row")
    others = groups.where("row != component_id").select(F.col("row").alias(row))
    return rows.join(others, row, "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every passage of 100 bytes or more kept only where it comes first.

    Documents count in the order of their ids, those without one last; of repeated rows one stays whole
    and the others are left with an empty text. ``n_chars`` follows the new text; a null text becomes empty.
    """
    left = suffix_dedup.drop_repeats(docs.select("doc_id", "text", F.struct("*").alias("document")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*(new.get(c, F.col("document")[c].alias(c)) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item.

    Every row is judged by itself; null and empty texts stay, and null items match nothing.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, "doc_id", row)
    found = decontaminate.contamination(rows.select(F.col(row).alias("row"), "text"), read_table(spark, folder, "benchmark"), "row")
    return rows.join(found.where("n_hit > 0").select(F.col("row").alias(row)), row, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their tokens in ``token_ids`` and ``n_tokens``, which replace columns of these names.

    A null or empty text has none.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = docs.drop("token_ids", "n_tokens").select(F.struct("*").alias("document"), "text")
    return bpe.with_tokens(whole, tokenizer).select("document.*", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

"""Reading corpus tables and storing intermediate ones where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flowsight.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither compute it
    again nor lose it with an executor."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a whole number ``name`` that no two rows share and that grows with ``key``.

    A whole-number key that every row has to itself serves as it is. Otherwise the rows are
    sorted, those with one key in the order they came and those without a key last, and stored
    with their number, so that every later step sees the same one.
    """
    shared = df.groupBy(F.col(f"`{key}`").alias("key")).count().where("key is null or count > 1")
    if isinstance(df.schema[key].dataType, IntegralType) and shared.isEmpty():
        return df.withColumn(name, F.col(f"`{key}`").cast("long"))
    placed = df.withColumn(name, F.monotonically_increasing_id()).orderBy(F.col(f"`{key}`").asc_nulls_last(), name)
    return stored(placed.withColumn(name, F.monotonically_increasing_id()), "numbered_rows")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` texts of each label, the ones with the smallest hashes.

    ``docs`` has ``key`` and ``text``, ``labels`` has ``key`` and ``label``; rows with a null in any of them are
    left out and equal texts count once. Only keys and hashes are shuffled; the texts of the chosen keys,
    at most twice ``most``, are then picked from ``docs`` by a broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias(label))
    hashed = docs.where("text is not null").select(key, F.xxhash64("text").alias("hash"))
    texts = hashed.join(known, key).groupBy(label, "hash").agg(F.min(key).alias(key))
    chosen = [texts.where(F.col(label) == value).orderBy("hash").limit(most) for value in (1, 0)]
    picked = stored(chosen[0].union(chosen[1]).coalesce(1), f"{label}_sample_keys")
    rows = docs.select(key, "text", F.xxhash64("text").alias("hash")).join(F.broadcast(picked), [key, "hash"])
    return rows.dropDuplicates([label, "hash"]).select("text", label)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batches: Iterator, rows: int = 500) -> Iterator:
    """The batches of a Pandas function cut into smaller ones, so that long texts and what is
    made from them do not pile up in memory. A batch is a Series or a tuple of them."""
    for batch in batches:
        first = batch if isinstance(batch, pd.Series) else batch[0]
        for at in range(0, len(first), rows):
            yield batch.iloc[at : at + rows] if first is batch else tuple(part.iloc[at : at + rows] for part in batch)

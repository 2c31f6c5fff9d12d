"""Finds benchmark passages in training documents with a positional inverted index.

All steps are DataFrame operations. The index stores where every word that the benchmark
uses occurs in the documents. Each test phrase is looked up by its rarest words: their posting
lists, shifted by the words' places in the phrase, are intersected, and only documents where they
agree are read again to compare the whole phrase. With ``slop``, phrases also match when
all of their words stand together with up to that many words more on either side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.tables import free_name, numbered, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RAREST = 2  # posting lists intersected for each phrase


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def phrases(items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Distinct phrases (phrase, words) of ``items`` (item, text) and the items that hold each."""
    split = items.select("item", F.explode(F.array(words(F.col("text")))).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    held = split.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    held = stored(held.distinct().withColumn("phrase", F.xxhash64("words")), "test_phrases")
    return held.select("phrase", "words").distinct(), held.select("phrase", "item").distinct()


def build_index(docs: DataFrame, tests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings (term, key, place) of the words in ``tests``, and (key, n_words) of every row of ``docs`` (key, text)."""
    terms = stored(tests.select(F.explode("words").alias("word")).distinct().coalesce(1).withColumn("term", F.monotonically_increasing_id().cast("int")), "test_terms")
    split = docs.select("key", F.explode(F.array(words(F.col("text")))).alias("all"))
    tokens = split.select("key", F.size("all").cast("long").alias("n_words"), F.posexplode_outer("all").alias("place", "word"))
    rows = tokens.join(terms, "word", "left").where("term is not null or coalesce(place, 0) = 0")
    index = stored(rows.select("term", "key", "place", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("n_words")).alias("n_words")), "word_index")
    return terms, index


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Matches of the phrases of ``items`` (item, text) in ``docs`` (key, text).

    Returns (key, matches) with an array of (place, size, phrase), (phrase, item), and the
    (key, n_words) of every document.
    """
    tests, owners = phrases(items, window)
    terms, index = build_index(docs, tests)
    counts = index.where("term is not null").groupBy("term").agg(F.count("*").alias("n")).join(terms, "term")
    parts = tests.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word")).join(counts, "word")
    order = Window.partitionBy("phrase").orderBy("n", "offset")
    every = Window.partitionBy("phrase")
    probes = parts.withColumn("rank", F.row_number().over(order)).withColumn("known", F.count("*").over(every))
    lists = 1 if slop else RAREST
    # A phrase with a word that no document has cannot match exactly, nor nearly.
    probes = stored(probes.where((F.col("known") == F.col("size")) & (F.col("rank") <= lists)).select("term", "phrase", "offset", F.least("size", F.lit(lists)).alias("needed")), "phrase_probes")
    shifted = index.where("term is not null").join(probes, "term").select("key", "phrase", (F.col("place") - F.col("offset")).alias("start"), "needed").where(F.col("start") >= (-window if slop else 0))
    agreed = shifted.groupBy("key", "phrase", "start").agg(F.count("*").alias("n"), F.first("needed").alias("needed")).where("n >= needed")
    tried = agreed.join(tests, "phrase").groupBy("key").agg(F.collect_list(F.struct("start", "words", "phrase")).alias("tried"))

    def holds(text_words: Column, candidate: Column) -> Column:
        size = F.size(candidate["words"])
        if not slop:
            return F.slice(text_words, candidate["start"] + 1, size) == candidate["words"]
        first = F.greatest(candidate["start"] + 1 - slop, F.lit(1))
        return F.size(F.array_except(candidate["words"], F.slice(text_words, first, size + 2 * slop))) == 0

    # The outer array makes Spark split each text once, not once for every candidate.
    checked = F.transform(F.array(words(F.col("text"))), lambda w: F.filter("tried", lambda c: holds(w, c)))[0]
    matches = F.transform(checked, lambda c: F.struct(c["start"].alias("place"), F.size(c["words"]).alias("size"), c["phrase"].alias("phrase")))
    found = docs.join(tried, "key").select("key", matches.alias("matches")).where(F.size("matches") > 0)
    return found, owners, index.where("n_words is not null").select("key", "n_words")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """(``key``, n_words, n_hit, items) of every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a phrase of ``window`` words of an item
    (all words of a shorter item); ``items`` are the sorted ids, as text, of the items found.
    Null texts have no words. Every row is judged by itself, also without a key or with one that
    other rows have too.
    """
    row = free_name(docs, "row")
    rows = numbered(docs.select(key, text), key, row).select(F.col(row).alias("key"), F.col(key).alias("own"), F.col(text).alias("text"))
    found, owners, sizes = find_phrases(rows.select("key", "text"), items.select(F.col(item).alias("item"), F.col(text).alias("text")), window)
    found = stored(found, "phrase_matches")
    places = found.select("key", F.explode("matches").alias("m")).select("key", "m.*")
    spans = places.select("key", "place", "size").distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("spans"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = span["place"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["place"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + new).alias("n"))

    hits = spans.select("key", F.aggregate("spans", start, add)["n"].alias("n_hit"))
    items_found = places.select("key", "phrase").distinct().join(owners, "phrase").groupBy("key").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    judged = sizes.join(hits.join(items_found, "key", "left"), "key", "left")
    return rows.select("key", "own").join(judged, "key").select(F.col("own").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))

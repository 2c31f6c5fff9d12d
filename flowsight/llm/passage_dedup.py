"""Removal of word passages that an earlier document has, with partitioned suffix trees.

A window of 13 words goes from a document if a document with a smaller key has it too. Suffixes
of all documents together would not fit anywhere, so they are split into memory-sized groups:
windows are filed under the lowest hash of their four-word pieces, only groups with several
documents are kept, and a task grows the suffix trees of its groups from the top. It
splits suffixes by longer and longer prefixes, drops those that stand alone, and stops a branch
at once when nothing is left to share. Inner nodes at 13 words or deeper are the repeated
passages. Groups too large for a task are merged by content first, compared with their earliest
member, and what differs from that is spread window by window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.suffix_dedup import merge_copies, runs_of_lowest
from flowsight.llm.tables import free_name, numbered, slices, stored

PIECE_WORDS = 4
CROWD = 1000  # from so many snippets of one hash on, equal ones are merged before they are gathered
GATHERED = 10_000  # different snippets of one hash that a task holds at most
TASK_SNIPPETS = 50_000
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _filed(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, end) of the runs of windows filed under one hash."""
    if len(words) < window:
        return runs_of_lowest(np.zeros(0, np.uint64), 1)
    raw = np.frombuffer(b" ".join(words), np.uint8)
    power = lambda base: np.cumprod(np.full(len(raw) + 1, base, np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power(FACTOR)[:-1])])
    gaps = np.flatnonzero(raw == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(raw))
    starts, ends = starts[: len(words) - PIECE_WORDS + 1], ends[PIECE_WORDS - 1 :]
    pieces = (total[ends] - total[starts]) * power(INVERSE)[starts]
    pieces = (pieces ^ (pieces >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return runs_of_lowest(pieces ^ (pieces >> np.uint64(32)), window - PIECE_WORDS + 1)


def deep_nodes(texts: list[list[bytes]], window: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(depth, suffixes) of every inner node at ``window`` words or deeper of the texts' suffix tree.

    A suffix is (text number, first word). The tree grows from the top, a node at a time.
    """
    open_nodes = [(0, [(t, i) for t, words in enumerate(texts) for i in range(len(words) - window + 1)])]
    while open_nodes:
        depth, suffixes = open_nodes.pop()
        # Above the wanted depth prefixes grow by several words at once, below it by one.
        step = min(PIECE_WORDS, window - depth) if depth < window else 1
        branches = defaultdict(list)
        for t, i in suffixes:
            branches[tuple(texts[t][i + depth : i + depth + step])].append((t, i))
        if depth >= window and len(branches) > 1:
            yield depth, suffixes
        for prefix, members in branches.items():
            if len(members) > 1 and len(prefix) == step:
                open_nodes.append((depth + step, members))
            elif len(members) > 1 and len(branches) == 1:
                yield depth, members  # all end here together


def _task_spans(pdf: pd.DataFrame, window: int) -> pd.DataFrame:
    """Word spans to remove among the snippets of one task, all snippets of a hash included."""
    pdf = pdf.sort_values(["hash", "key", "start"], ignore_index=True)
    keys, starts, snippets = pdf["key"].tolist(), pdf["start"].tolist(), pdf["snippet"].tolist()
    bounds = [*np.flatnonzero(np.diff(pdf["hash"].to_numpy()) != 0) + 1, len(pdf)]
    rows, a = [], 0
    for b in bounds:
        first: dict[bytes, int] = {}
        for i in range(a, b):
            if keys[first.setdefault(snippets[i], i)] < keys[i]:  # an earlier document has all of it
                rows.append((keys[i], starts[i], starts[i] + snippets[i].count(b" ") + 1))
        lowest = [i for i in range(a, b) if keys[first[snippets[i]]] == keys[i]]
        if len(first) > 1:
            for depth, members in deep_nodes([snippets[i].split(b" ") for i in lowest], window):
                low = min(keys[lowest[t]] for t, _ in members)
                for t, at in members:
                    i = lowest[t]
                    if keys[i] > low:
                        rows.append((keys[i], starts[i] + at, starts[i] + at + depth))
        a = b
    return pd.DataFrame(rows, columns=["key", "start", "end"]).astype("int64")


def _crowded_spans(single: DataFrame, window: int) -> DataFrame:
    """Word spans to remove in different snippets (hash, key, start, snippet), too many of a hash for one task."""
    earliest = stored(single.groupBy("hash").agg(F.min(F.struct("key", "start", "snippet")).alias("pilot")), "earliest_passages")

    @F.pandas_udf("array<struct<at int, string binary>>")
    def compare(text: pd.Series, pilot: pd.Series, same_document: pd.Series) -> pd.Series:
        """Windows of each text, with their words unless the pilot, of another document, has them too."""
        def cut(snippet: bytes) -> list[bytes]:
            words = snippet.split(b" ")
            return [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

        out = []
        for here, there, same in zip(text, pilot, same_document):
            known = set() if same else set(cut(there))
            out.append([(i, None if string in known else string) for i, string in enumerate(cut(here))])
        return pd.Series(out)

    others = single.join(earliest, "hash").where("key > pilot.key or start > pilot.start")
    strings = stored(others.select("key", "start", F.explode(compare("snippet", "pilot.snippet", F.col("key") == F.col("pilot.key"))).alias("w")).select("key", (F.col("start") + F.col("w.at")).alias("start"), F.xxhash64("w.string").alias("string"), F.col("w.string").isNull().alias("known")), "compared_passages")
    again = stored(strings.where("not known").groupBy("string").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high"), "repeated_strings")
    later = strings.where("not known").join(again, "string").where("key > low")
    return strings.where("known").select("key", "start", F.col("start") + window).union(later.select("key", "start", F.col("start") + window))


def repeated_passages(keyed: DataFrame, window: int) -> DataFrame:
    """(key, start, end) of word spans of ``keyed`` (key, text) that documents with a smaller key have."""

    @F.pandas_udf("array<long>")
    def filed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in slices(batches):
            yield pd.Series([_filed(text_words(t), window)[0].view(np.int64) for t in batch])

    runs = keyed.select("key", F.explode(filed("text")).alias("hash"))
    again = runs.groupBy("hash").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    again = stored(again.select("hash", (F.col("n") > CROWD).alias("crowded")), "shared_hashes")
    wanted = runs.join(again, "hash").groupBy("key").agg(F.collect_set(F.when(~F.col("crowded"), F.col("hash"))).alias("few"), F.collect_set(F.when(F.col("crowded"), F.col("hash"))).alias("many"))

    @F.pandas_udf("array<struct<hash long, start long, snippet binary, crowded boolean>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, few, many in slices(batches):
            out = []
            for text, some, crowd in zip(texts, few, many):
                words = text_words(text)
                hashes, starts, ends = _filed(words, window)
                hashes = hashes.view(np.int64)
                crowded = np.isin(hashes, crowd)
                taken = np.flatnonzero(crowded | np.isin(hashes, some))
                out.append([(h, a, b" ".join(words[a : b + window - 1]), c) for h, a, b, c in zip(*(x[taken].tolist() for x in (hashes, starts, ends, crowded)))])
            yield pd.Series(out)

    pieces = keyed.join(wanted, "key").select("key", F.explode(cut("text", "few", "many")).alias("p")).select("key", "p.*")
    pieces = stored(pieces, "repeated_passages")
    end = F.col("start") + F.size(F.split(F.col("snippet").cast("string"), " "))
    copies, single = merge_copies(pieces.where("crowded").drop("crowded"), F.col("key"), end)
    few = pieces.where("not crowded").drop("crowded").unionByName(single.where(f"n <= {GATHERED}").drop("n"))
    tasks = max(1, -(-few.count() // TASK_SNIPPETS))
    gathered = few.groupBy(F.pmod(F.xxhash64("hash"), F.lit(tasks)).alias("task")).applyInPandas(lambda pdf: _task_spans(pdf, window), "key long, start long, end long")
    return gathered.union(copies).union(_crowded_spans(single.where(f"n > {GATHERED}").drop("n"), window))


def without_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """(``key``, n_words, n_removed, kept) of every row of ``docs``; ``kept`` joins the words that stay by blanks.

    A null text has no words. Rows that share a key are documents of their own, so the first of
    several copies stays whole; rows with a null key come after all others.
    """
    row = free_name(docs, "row")
    keyed = numbered(docs.select(key, text), key, row).select(F.col(row).alias("key"), F.col(key).alias("own"), F.col(text).alias("text"))
    spans = repeated_passages(keyed.select("key", "text").where("text is not null"), window)
    spans = spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def drop(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in slices(batches):
            rows = []
            for text, a, b in zip(texts, starts, ends):
                words = text_words(text)
                if a is None:
                    rows.append((len(words), 0, b" ".join(words).decode("utf-8", "ignore")))
                    continue
                cover = np.zeros(len(words) + 1, int)
                np.add.at(cover, np.minimum(a, len(words)), 1)
                np.add.at(cover, np.minimum(b, len(words)), -1)
                stay = np.cumsum(cover)[:-1] == 0
                rows.append((len(words), int((~stay).sum()), b" ".join([w for w, yes in zip(words, stay.tolist()) if yes]).decode("utf-8", "ignore")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    cell = F.explode(F.array(drop("text", "starts", "ends"))).alias("c")
    return keyed.join(spans, "key", "left").select(F.col("own").alias(key), cell).select(key, "c.*")

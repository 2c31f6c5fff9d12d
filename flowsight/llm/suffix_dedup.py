"""Removal of repeated passages, byte by byte, with an enhanced suffix array.

Every string of ``length`` bytes that also starts earlier (in a document with a smaller key,
or further up in the same one) is removed. To bring equal strings together without shuffling
every suffix, each string is filed under its rarest-looking part, the smallest hash of its
24-byte pieces. Neighbouring strings mostly share it, so a document becomes a few short
snippets per hundred bytes, and only snippets whose hash occurs again are looked at.

Snippets with the same hash meet in one task. It sorts their suffixes, takes the common
prefix lengths of neighbours and scans them with a stack: each interval of the common-prefix
tree is a repeated string, maximal if its occurrences have different bytes before them, and
gives a group of all its occurrences. A hash that very many snippets share (a passage in
a large part of all documents) is not gathered: equal snippets are merged by aggregation first. If
still more are left than a task can hold, each is compared with the earliest, which holds the
common passage, and the strings that this leaves are spread by their own hash. What is worked out
per hash is written first and joined from there, so that Spark can split the rows of a very common hash
between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.tables import free_name, numbered, slices, stored

PIECE = 24
CROWD = 1000  # from so many snippets of one hash on, equal ones are merged before they are gathered
GATHERED = 10_000  # different snippets of one hash that a task holds at most
TASK_SNIPPETS = 20_000


def _hash(raw: np.ndarray, wanted: int) -> np.ndarray:
    """64-bit hash of every substring of ``wanted`` bytes, built from those of doubling length."""
    count, size, at = max(0, len(raw) - wanted + 1), 1, 0
    level, total, factor = raw.astype(np.uint64) + np.uint64(1), np.zeros(count, np.uint64), 0x9E3779B97F4A7C15
    while size <= wanted and count:
        if wanted & size:
            total = total * np.uint64(factor ^ 0x5851F42D4C957F2C) + level[at : at + count]
            at += size
        factor = factor * 0xD6E8FEB86659FD93 % 2**64
        if 2 * size <= wanted:
            level = level[:-size] * np.uint64(factor) + level[size:]
        size *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def runs_of_lowest(pieces: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, end) of the runs of windows, ``window`` pieces each, with the same lowest hash."""
    if len(pieces) < window:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    low, reach = pieces, 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(pieces) - window + 1], low[window - reach :])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    ends = np.append(starts[1:], len(low))
    if (ends - starts).max() > window:  # repetitive text: cut long runs
        starts = np.concatenate([np.arange(a, b, window) for a, b in zip(starts, ends)])
        ends = np.append(starts[1:], len(low))
    return low[starts], starts, ends


def snippets(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first string, end of strings) of the runs of strings filed under one hash."""
    return runs_of_lowest(_hash(raw, PIECE), length - PIECE + 1)


def _filing(raw: np.ndarray, length: int) -> np.ndarray:
    """Hashes of a text's snippets; that of a snippet which may repeat itself stands twice."""
    hashes, starts, ends = snippets(raw, length)
    if not len(hashes):
        return hashes
    data, reach = raw.tobytes(), length - PIECE
    # The piece that all strings of a snippet hold must occur in it again.
    twice = [data.find(data[a + reach : a + length], a + reach + 1, b + length - 1) >= 0 for a, b in zip(starts.tolist(), ends.tolist())]
    return np.repeat(hashes, 1 + np.array(twice))


def repeat_groups(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal repeats of at least ``length`` bytes in ``texts``, with all their occurrences.

    Returns the (text, offset) of each suffix in sorted order, as two arrays, and an array
    with a row (size, first, end) for each repeat: its occurrences start the suffixes
    first to end. The texts must not hold byte 0xFF, as UTF-8 never does.
    """
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max())
    pad = bytes(width)
    buffer = np.frombuffer(pad.join(t.replace(b"\0", b"\xff") for t in texts) + pad, np.uint8)
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes + width) - sizes - width)[text] + offset
    suffixes = np.lib.stride_tricks.sliding_window_view(buffer, width)[at]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    rest = (sizes[text] - offset)[order]
    common = np.zeros(len(order) + 1, int)
    for part in range(0, len(order) - 1, 50_000):
        block = suffixes[order[part : part + 50_001]]
        differ = block[1:] != block[:-1]
        common[part + 1 : part + 1 + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common[1:-1] = np.minimum(common[1:-1], np.minimum(rest[1:], rest[:-1]))
    before = np.where(offset > 0, buffer[at - 1].astype(int), -1 - np.arange(len(at)))[order].tolist()
    mixed = -(1 << 60)
    text, offset = text[order], offset[order]
    groups = []
    stack: list[list[int]] = []  # open intervals: common length, left end, byte before or mixed
    for i in (np.flatnonzero((common[1:] >= length) | (common[:-1] >= length)) + 1).tolist():
        size, start, left = int(common[i]), i - 1, before[i - 1]
        while stack and stack[-1][0] > size:
            found, start, byte = stack.pop()
            left = byte if byte == left else mixed
            if left == mixed:
                groups.append((found, start, i))
        if size >= length:
            if stack and stack[-1][0] == size:
                stack[-1][2] = left if stack[-1][2] == left else mixed
            else:
                stack.append([size, start, left])
    return text, offset, np.array(groups, int).reshape(-1, 3)


def _task_spans(pdf: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans to remove among the snippets of one task, all snippets of a hash included."""
    pdf = pdf.sort_values(["hash", "key", "start"], ignore_index=True)
    texts, hashes = pdf["snippet"].tolist(), pdf["hash"].to_numpy()
    sizes = np.array([len(t) for t in texts])
    at = np.cumsum(sizes + 1) - sizes - 1  # each snippet's place on one line, a byte apart
    change = np.zeros(sizes.sum() + len(sizes) + 1, np.int64)  # of the number of spans over each byte
    bounds = [*np.flatnonzero(np.diff(hashes) != 0) + 1, len(pdf)]
    waiting: list[int] = []

    def scan() -> None:
        text, offset, groups = repeat_groups([texts[i] for i in waiting], length)
        place = at[np.array(waiting)[text]] + offset  # in order of key and start within a hash
        for part in range(0, len(groups), 10_000):
            size, first, end = groups[part : part + 10_000].T
            n = end - first
            begins = np.cumsum(n) - n
            places = place[np.repeat(first - begins, n) + np.arange(n.sum())]
            again = places != np.repeat(np.minimum.reduceat(places, begins), n)
            np.add.at(change, places[again], 1)
            np.add.at(change, (places + np.repeat(size, n))[again], -1)
        waiting.clear()

    copies, a = [], 0
    for b in bounds:
        first: dict[bytes, int] = {}
        copies += [i for i in range(a, b) if first.setdefault(texts[i], i) != i]
        # One text repeats itself only if its middle, part of every string in it, does.
        if len(first) > 1 or texts[a].find(texts[a][length - PIECE : length], length - PIECE + 1) >= 0:
            waiting += first.values()
        if len(waiting) > 1500:
            scan()
        a = b
    if waiting:
        scan()
    change[at[copies]] += 1
    change[at[copies] + sizes[copies]] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    begin, end = edges[::2], edges[1::2]
    owner = np.searchsorted(at, begin, side="right") - 1
    shift = pdf["start"].to_numpy()[owner] - at[owner]
    return pd.DataFrame({"key": pdf["key"].to_numpy()[owner], "start": begin + shift, "end": end + shift})


def _raw(text: str) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """(key, start, end) of byte spans of ``keyed`` (key, text) that repeat earlier text; spans may overlap."""

    @F.pandas_udf("array<long>")
    def filed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_filing(_raw(t), length).view(np.int64) for t in batch])

    runs = keyed.select("key", F.explode(filed("text")).alias("hash"))
    again = stored(runs.groupBy("hash").count().where("count > 1").select("hash", (F.col("count") > CROWD).alias("crowded")), "shared_hashes")
    wanted = runs.join(again, "hash").groupBy("key").agg(F.collect_set(F.when(~F.col("crowded"), F.col("hash"))).alias("few"), F.collect_set(F.when(F.col("crowded"), F.col("hash"))).alias("many"))

    @F.pandas_udf("array<struct<hash long, start long, snippet binary, crowded boolean>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, few, many in slices(batches):
            out = []
            for text, some, crowd in zip(texts, few, many):
                raw = _raw(text)
                hashes, starts, ends = snippets(raw, length)
                hashes, data = hashes.view(np.int64), raw.tobytes()
                crowded = np.isin(hashes, crowd)
                taken = np.flatnonzero(crowded | np.isin(hashes, some))
                out.append([(h, a, data[a : b + length - 1], c) for h, a, b, c in zip(*(x[taken].tolist() for x in (hashes, starts, ends, crowded)))])
            yield pd.Series(out)

    pieces = keyed.join(wanted, "key").select("key", F.explode(cut("text", "few", "many")).alias("p")).select("key", "p.*")
    pieces = stored(pieces, "repeated_snippets")
    copies, single = merge_copies(pieces.where("crowded").drop("crowded"), F.struct("key", "start"), F.col("start") + F.length("snippet"))
    few = pieces.where("not crowded").drop("crowded").unionByName(single.where(f"n <= {GATHERED}").drop("n"))
    tasks = max(1, -(-few.count() // TASK_SNIPPETS))
    gathered = few.groupBy(F.pmod(F.xxhash64("hash"), F.lit(tasks)).alias("task")).applyInPandas(lambda pdf: _task_spans(pdf, length), "key long, start long, end long")
    return gathered.union(copies).union(_crowded_spans(single.where(f"n > {GATHERED}").drop("n"), length))


def merge_copies(pieces: DataFrame, place: Column, end: Column) -> tuple[DataFrame, DataFrame]:
    """Split snippets (hash, key, start, snippet) into those that an equal one precedes and the others.

    ``place`` orders equal snippets; those that share the lowest place all count as first. The copies come as
    (key, start, end), the others with ``n``, how many of them share their hash.
    """
    pieces = pieces.withColumns({"content": F.xxhash64("snippet", "hash"), "place": place})
    firsts = stored(pieces.groupBy("content").agg(F.min("place").alias("first")), "first_snippets")
    text = F.when(F.col("place") == F.col("first"), F.col("snippet")).alias("snippet")
    merged = stored(pieces.join(firsts, "content").select("hash", "key", "start", end.alias("end"), text), "merged_snippets")
    single = merged.where("snippet is not null").select("hash", "key", "start", "snippet")
    sizes = stored(single.groupBy("hash").agg(F.count("*").alias("n")), "snippets_of_a_hash")
    return merged.where("snippet is null").select("key", "start", "end"), single.join(sizes, "hash")


def _crowded_spans(single: DataFrame, length: int) -> DataFrame:
    """Spans to remove in different snippets (hash, key, start, snippet), too many of a hash for one task."""
    place = F.struct("key", "start")
    earliest = stored(single.groupBy("hash").agg(F.min(F.struct("key", "start", "snippet")).alias("pilot")), "earliest_snippets")

    @F.pandas_udf("spans array<int>, rest array<struct<at int, string long>>")
    def compare(text: pd.Series, pilot: pd.Series, own: pd.Series) -> pd.DataFrame:
        spans, rest = [], []
        for here, there, same in zip(text, pilot, own):
            known = {there[i : i + length]: i for i in range(len(there) - length, -1, -1)}
            at = np.array([known.get(here[i : i + length], len(there)) for i in range(len(here) - length + 1)])
            again = at < (np.arange(len(at)) if same else len(there))
            spans.append(np.flatnonzero(again).tolist())
            hashes = _hash(np.frombuffer(here, np.uint8), length).view(np.int64)
            rest.append([] if same else [(i, int(hashes[i])) for i in np.flatnonzero(~again).tolist()])
        return pd.DataFrame({"spans": spans, "rest": rest})

    own = (F.col("key") == F.col("pilot.key")) & (F.col("start") == F.col("pilot.start"))
    compared = stored(single.join(earliest, "hash").select("key", "start", F.explode(F.array(compare("snippet", "pilot.snippet", own))).alias("c")).select("key", "start", "c.*"), "compared_snippets")
    # Neighbouring strings become one span: from each that follows no other to the next that no other follows.
    at = F.col("spans")
    opening, closing = F.array_except(at, F.transform(at, lambda i: i + 1)), F.array_except(at, F.transform(at, lambda i: i - 1))
    passages = compared.select("key", "start", F.explode(F.arrays_zip(opening.alias("a"), closing.alias("b"))).alias("s")).select("key", F.col("start") + F.col("s.a"), F.col("start") + F.col("s.b") + length)
    strings = compared.select("key", "start", F.explode("rest").alias("r")).select("key", (F.col("start") + F.col("r.at")).alias("start"), "r.string")
    again = stored(strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated_strings")
    later = strings.join(again, "string").where(place != F.col("first")).select("key", "start", F.col("start") + length)
    return passages.union(later)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with ``kept`` (binary, the bytes that stay) and ``removed`` (array of start, end).

    ``key`` orders the documents. A null text counts as empty. Rows that share a key are documents
    of their own, so the first of several copies stays whole; rows with a null key come after all
    others. Existing columns ``kept`` and ``removed`` are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("kept", "removed")]
    row = free_name(docs, "row")
    docs = numbered(docs, key, row)
    spans = repeated_spans(docs.select(F.col(row).alias("key"), F.col(text).alias("text")).where("text is not null"), length)
    spans = spans.groupBy(F.col("key").alias("_span_key")).agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))

    @F.pandas_udf("kept binary, removed array<struct<start long, end long>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in slices(batches):
            kept, removed = [], []
            for text, a, b in zip(texts, starts, ends):
                raw = _raw(text)
                if a is None or not len(a):
                    kept.append(raw.tobytes())
                    removed.append([])
                    continue
                cover = np.zeros(len(raw) + 2, np.int64)
                np.add.at(cover, np.minimum(a, len(raw)) + 1, 1)
                np.add.at(cover, np.minimum(b, len(raw)) + 1, -1)
                gone = np.cumsum(cover) > 0
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                kept.append(raw[~gone[1:-1]].tobytes())
                removed.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
            yield pd.DataFrame({"kept": kept, "removed": removed})

    joined = docs.select(row, *(F.col(f"`{c}`") for c in own)).join(spans, F.col(row) == F.col("_span_key"), "left")
    result = F.explode(F.array(cut(F.col(text), "_starts", "_ends"))).alias("_cut")
    return joined.select(*(F.col(f"`{c}`") for c in own), result).select(*(F.col(f"`{c}`") for c in own), "_cut.kept", "_cut.removed")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character cut in two goes whole."""

    @F.pandas_udf("string")
    def decoded(batch: pd.Series) -> pd.Series:
        return batch.map(lambda raw: raw.decode("utf-8", "ignore"))

    cleaned = without_repeats(docs, key, text, length)
    return cleaned.select(*(decoded("kept").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))

"""Near-duplicate texts by SimHash fingerprints and a binary-trie self-join.

Texts whose 64-bit fingerprints differ in few bits are linked. Equal fingerprints are merged
first. With at most k differing bits, one of k + 1 blocks of bits is equal in both, so every
fingerprint goes to one cell per block. Inside its cells a task walks the binary trie of
the fingerprints against itself: it opens pairs of nodes together, adds up the bits in which
their paths differ and drops a pair once that exceeds the budget, or once all below it is
connected already. A cell of many fingerprints is cut into pieces that meet pairwise in cells
of their own. Tasks return each fingerprint's link to its local group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.components import connected_components
from flowsight.llm.tables import free_name, stored

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
CELL_ROWS = 4000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles, A-Z lower-cased, as a signed 64-bit integer; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 65_536):
        part = slice(at, at + 65_536)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts))
    return int(bits.view(">i8")[0])


def with_fingerprint(df: DataFrame, name: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t or "", shingle_words) for t in batch], dtype="int64")

    return df.withColumn(name, prints(F.col(text)))


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after adding the edges a-b; a label is the smallest index of its component."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, above := labels[labels]):
            labels = above
    return labels


def trie_groups(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Component label of each fingerprint; rows are sorted by cell and fingerprint (unsigned), none twice."""
    n = len(prints)
    labels = np.arange(n)
    first = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)) if n else np.zeros(0, int)
    ones = [np.concatenate([[0], np.cumsum((prints >> np.uint64(63 - d)) & np.uint64(1), dtype=np.int64)]) for d in range(64)]
    for budget in sorted({min(1, max_bits), max_bits}):  # near links first: they connect most, which closes many pairs of the last walk
        last = np.append(first[1:], n)
        stack = [(0, np.stack([first, last, first, last, np.zeros_like(first)]))]
        while stack:
            depth, nodes = stack.pop()
            runs = np.cumsum(np.diff(labels, prepend=-1) != 0)
            lo, hi, lo2, hi2, off = nodes
            joined = (runs[lo] == runs[hi - 1]) & (runs[lo2] == runs[hi2 - 1]) & (labels[lo] == labels[lo2])
            single = (hi - lo == 1) & (hi2 - lo2 == 1) & ~joined
            a, b = lo[single], lo2[single]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= budget
            labels = _merged(labels, a[near], b[near])
            nodes = nodes[:, ~joined & ~single]
            if depth == 64 or not nodes.shape[1]:
                continue
            if nodes.shape[1] > 200_000:
                half = nodes.shape[1] // 2
                stack += [(depth, nodes[:, half:]), (depth, nodes[:, :half])]
                continue
            lo, hi, lo2, hi2, off = nodes
            mid, mid2 = (h - (ones[depth][h] - ones[depth][g]) for g, h in ((lo, hi), (lo2, hi2)))
            own = lo == lo2
            below = [(lo, mid, lo2, mid2, off), (mid, hi, mid2, hi2, off), (lo, mid, mid2, hi2, off + 1)]
            below = [np.stack(x) for x in below] + [np.stack([mid, hi, lo2, mid2, off + 1])[:, ~own]]
            below = np.concatenate(below, axis=1)
            stack.append((depth + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]))
    return labels


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (column ``print``, each once) within ``max_bits`` of each other."""
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    value = lambda i: F.shiftrightunsigned(F.shiftleft("print", edges[i]), 64 - edges[i + 1] + edges[i])
    keys = F.array(*(value(i) * blocks + i for i in range(blocks)))
    rows = prints.select("print", F.explode(keys).alias("block"))
    crowded = rows.groupBy("block").count().where(F.col("count") > cell_rows).select("block", F.ceil(F.col("count") / cell_rows).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.least(piece, other) * F.col("pieces") + F.greatest(piece, other))
    cells = rows.join(crowded, "block", "left").select("print", F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("pair"), "block")
    tasks = max(1, prints.count() * blocks // 100_000)
    cells = cells.select("print", F.xxhash64("block", "pair").alias("cell"))

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        cell, points = pdf["cell"].to_numpy(), pdf["print"].to_numpy().view(np.uint64)
        order = np.lexsort((points, cell))
        cell, points = cell[order], points[order]
        labels = trie_groups(cell, points, max_bits)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[labels[linked]].view(np.int64)})

    # Whole cells share a task; crowded cells, whose pieces are bounded, spread like any other.
    share = F.when(F.lit(tasks == 1), F.lit(0)).otherwise(F.pmod(F.col("cell"), F.lit(4 * tasks)))
    return cells.groupBy(share.alias("task")).applyInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(``key``, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most ``max_bits`` bits. Null
    and empty texts have fingerprint 0 and are linked like any others. Rows with a null key take
    part and get the component of their fingerprint, null if nothing in it has a key.
    """
    name = free_name(docs.select(key), "print")
    marked = stored(with_fingerprint(docs.select(key, text), name, text, shingle_words).select(F.col(key).alias("_key"), F.col(name).alias("print")), "fingerprints")
    lowest = stored(marked.groupBy("print").agg(F.min("_key").alias("low")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(lowest.select("print"), max_bits))
    placed = lowest.join(roots, lowest["print"] == roots["node"], "left").select("print", "low", F.coalesce("root", "print").alias("root"))
    groups = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    found = placed.join(groups, "root").select("print", "component_id")
    return marked.join(found, "print").select(F.col("_key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")

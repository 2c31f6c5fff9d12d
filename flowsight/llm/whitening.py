"""Whitening of embeddings: their directions of largest spread, each scaled to variance one.

Every component is first turned into a whole number, so that the sums behind the covariance are
exact in any order and on any number of machines. A dimension's numbers, less its smallest
one, are cut into bit planes, and 64 rows of a plane are packed into one word. The rows in which bit a of
one dimension meets bit b of another are the set bits of the two words' AND; weighted by
2^(a+b) and added up they are the dimensions' cross-product. Spark adds the counts of all tasks;
the driver gets a table whose size depends on the dimensions alone. It centres the products as
whole numbers before the eigenvectors are worked out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**62  # steps beyond this do not fit a whole number of 64 bits with room for the shift


def in_steps(vector: Column, steps: int, shift: int = 0) -> Column:
    """``floor(steps * c) + shift`` of every component ``c``; null for a vector that is null, or has a null,
    infinite or NaN component or one too large for a 64-bit number."""
    scaled = F.transform(vector, lambda c: F.floor(F.lit(float(steps)) * c.cast("double")))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(F.lit(float(steps)) * c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: c.cast("long") + F.lit(shift).cast("long")))


def _packed(values: np.ndarray, widths: list[int]) -> np.ndarray:
    """(bit planes x words): the planes of all columns of ``values``, lowest bit first, 64 rows to a word."""
    rows = np.zeros((sum(widths), -(-len(values) // 64) * 64), bool)
    at = 0
    for column, width in enumerate(widths):
        for bit in range(width):
            rows[at + bit, : len(values)] = values[:, column] >> np.uint64(bit) & np.uint64(1)
        at += width
    return np.packbits(rows, axis=1, bitorder="little").view(np.uint64)


def _meetings(planes: np.ndarray) -> np.ndarray:
    """(planes x planes) number of rows in which both bits are set; the lower half stays 0."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for k in range(len(planes)):
        counts[k, k:] = np.bitwise_count(planes[k:] & planes[k]).sum(axis=1, dtype=np.int64)
    return counts


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: number of vectors, sum of each dimension, covariance, and the leading
    components as unit columns with their variances, largest first. ``reach`` bounds ``|n * x - sum|``."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    reach: int

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance on each component, 0 if there is none at all."""
        total = np.trace(self.covariance)
        return self.variances / total if total > 0 else np.zeros(len(self.variances))

    @property
    def scales(self) -> np.ndarray:
        """Factor that brings each component to variance one; 0 for a component without spread."""
        spread = self.variances > 1e-12 * max(np.trace(self.covariance), 1e-300)
        return np.where(spread, 1 / np.sqrt(np.where(spread, self.variances, 1)), 0.0)

    @property
    def identity_error(self) -> float:
        """Largest difference between the whitened vectors' covariance and the identity, over components with spread."""
        scaled = (self.components * self.scales)[:, self.scales > 0]
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0))


def fit(vectors: DataFrame, vector: str, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``vector``, an array of whole numbers; null without any vector.

    Null vectors are left out. So are vectors of another length than most (of two lengths that are
    equally frequent the longer one counts), since they share no space with the others.
    """
    values = vectors.select(F.col(f"`{vector}`").alias("v")).where("v is not null")
    size = values.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not size or not size["size"]:
        return None
    values = values.where(F.size("v") == size["size"])
    ends = values.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.min("x").alias("least"), F.max("x").alias("most"))
    ends = ends.orderBy("at").collect()
    lows = [row.least for row in ends]
    widths = [max(1, (row.most - row.least).bit_length()) for row in ends]
    owner = np.repeat(np.arange(len(widths)), widths)
    bit = np.concatenate([np.arange(width) for width in widths])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(owner), len(owner)), np.int64)
        for batch in batches:
            # Differences are taken without a sign: a range over half of all 64-bit numbers still fits.
            shifted = np.stack(batch["v"].to_list()).astype(np.int64).view(np.uint64) - np.array(lows, np.int64).view(np.uint64)
            total += _meetings(_packed(shifted, widths))
        if total.any():
            one, two = np.nonzero(total)
            keys = (owner[one] * len(widths) + owner[two]) * 128 + bit[one] + bit[two]
            keys, place = np.unique(keys, return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, place, total[one, two] * np.where((owner[one] == owner[two]) & (one != two), 2, 1))
            yield pd.DataFrame({"cell": keys, "rows": sums})
        # The planes met with themselves give the plain sums of each dimension.
        own = np.diagonal(total)
        yield pd.DataFrame({"cell": -1 - (owner * 128 + bit), "rows": own})

    n = size["count"]
    cells = values.mapInPandas(count, "cell long, rows long").groupBy("cell").agg(F.sum("rows").alias("rows")).collect()
    sums, products = [0] * len(widths), {}
    for cell, rows in cells:
        if cell < 0:
            sums[(-1 - cell) // 128] += rows << (-1 - cell) % 128
        else:
            products[cell // 128] = products.get(cell // 128, 0) + (rows << cell % 128)
    covariance = np.zeros((len(widths), len(widths)))
    for i in range(len(widths)):
        for j in range(i, len(widths)):
            covariance[i, j] = covariance[j, i] = (n * products.get(i * len(widths) + j, 0) - sums[i] * sums[j]) / n**2
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    reach = max(n * (row.most - row.least) for row in ends)
    sums = [total + n * low for total, low in zip(sums, lows)]
    return Whitening(n, sums, covariance, directions[:, order], np.maximum(variances[order], 0), reach)


def whiten(df: DataFrame, model: Whitening, vector: str, name: str = "whitened") -> DataFrame:
    """The rows of ``df`` that took part in the fit, with ``name``: their place on each component
    (``values``) and ``deviation``, the exact sum over all dimensions of ``(n * x - sum) ** 2``, null
    beyond 38 digits. An existing column ``name`` is replaced."""
    sums, n, dims = model.sums, model.n, len(model.sums)
    turn = model.components * model.scales / n
    # Python's unbounded numbers take over where a sum of squares could pass 63 bits.
    small = model.reach**2 * dims < 2**63 and max(map(abs, sums)) < 2**62

    @F.pandas_udf("values array<double>, deviation string")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.to_list()) if len(batch) else np.zeros((0, dims), np.int64)
            away = x.astype(np.int64 if small else object) * n - np.array(sums, np.int64 if small else object)
            yield pd.DataFrame({"values": list(away.astype(float) @ turn), "deviation": [str(d) for d in (away * away).sum(axis=1)]})

    column = F.col(f"`{vector}`")
    found = df.where(column.isNotNull() & (F.size(column) == dims)).withColumn(name, placed(column))
    exact = F.col(f"`{name}`.deviation").try_cast("decimal(38,0)")
    return found.withColumn(name, F.struct(F.col(f"`{name}`.values").alias("values"), exact.alias("deviation")))

"""Quality of texts by a linear-chain conditional random field over their lines.

Every line is labelled good or bad from its own shape (symbols, capitals, digits, repeated words
and lines, word lengths) and that of its neighbours, together with the labels next to it. The
probabilities of the good label, from a forward and a backward pass over all lines, are averaged with the
lines' lengths as weights and turned into the probability that the whole text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.tables import labelled_sample, slices

# Classes of bytes whose share in a line is a feature; all others (letters) have class 0.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]
BYTE_CLASS = np.zeros(256, np.uint8)
for _n, _chars in enumerate(CLASSES):
    BYTE_CLASS[list(_chars)] = _n + 1
OWN = len(CLASSES) + 5
WIDTH = 3 * OWN + 1
GROUP_LINES = 50_000


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(lines x features, bytes of each line) of a text; an empty text is one empty line."""
    raw = text.encode("utf-8", "surrogatepass")
    lines = raw.split(b"\n")
    sizes = np.array([len(line) for line in lines])
    starts = np.cumsum(sizes + 1) - sizes - 1
    classes = BYTE_CLASS[np.frombuffer(raw + b"\n", np.uint8)]
    own = np.zeros((len(lines), OWN))
    for n in range(len(CLASSES)):
        own[:, n] = np.add.reduceat(classes == n + 1, starts, dtype=np.int64) / np.maximum(sizes, 1)
    seen: set[bytes] = set()
    for i, line in enumerate(lines):
        words = line.split()
        count = max(1, len(words))
        own[i, -5:] = len(set(words)) / count, count / 50, sizes[i] / count / 10, line in seen, len(words) < 4
        seen.add(line)
    own[:, -4] = np.minimum(own[:, -4], 4)
    own[:, -3] = np.minimum(own[:, -3], 4)
    edge = np.zeros((1, OWN))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(lines), 1))]), sizes


def _groups(lines: list[int]) -> list[list[int]]:
    """Texts of similar length together: at most 64, and never more than ``GROUP_LINES`` lines once all are
    as long as the longest, unless one text alone has more."""
    groups: list[list[int]] = [[]]
    for i in sorted(range(len(lines)), key=lines.__getitem__):
        if len(groups[-1]) == 64 or groups[-1] and lines[i] * (len(groups[-1]) + 1) > GROUP_LINES:
            groups.append([])
        groups[-1].append(i)
    return groups


@dataclass
class LineModel:
    """Weights of the features for the good label, log weights of neighbouring labels, and the text's calibration."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(WIDTH))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(lines x texts) probability of the good label, expected label pairs summed over all texts, and which cells are lines."""
        length, n = max(map(len, texts)), len(texts)
        score, real = np.zeros((length, n)), np.zeros((length, n), bool)
        for i, x in enumerate(texts):
            score[: len(x), i] = x @ self.weights
            real[: len(x), i] = True
        good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        local = np.stack([1 - good, good], axis=2)
        step = np.exp(self.moves)
        ahead, back = np.ones((length, n, 2)), np.ones((length, n, 2))
        ahead[0] = local[0]
        for t in range(1, length):
            now = (ahead[t - 1] @ step) * local[t]
            ahead[t] = now / now.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            now = (back[t + 1] * local[t + 1]) @ step.T
            back[t] = np.where(real[t + 1][:, None], now / now.sum(axis=1, keepdims=True), 1.0)
        both = ahead * back
        both /= both.sum(axis=2, keepdims=True)
        pairs = ahead[:-1, :, :, None] * step * (back[1:] * local[1:])[:, :, None, :]
        pairs = (pairs / np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300))[real[1:]].sum(axis=0)
        return both[:, :, 1], pairs, real

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities as log odds."""
        out = np.zeros(len(texts))
        for group in _groups([text.count("\n") + 1 for text in texts]):
            made = [line_features(texts[i]) for i in group]
            good = self.marginals([features for features, _ in made])[0]
            for column, i in enumerate(group):
                weight = made[column][1] + 1e-3
                share = np.clip((good[: len(weight), column] * weight).sum() / weight.sum(), 1e-6, 1 - 1e-6)
                out[i] = np.log(share / (1 - share))
        return out


def fit(texts: list[str], labels: np.ndarray, rounds: int = 25, seed: int = 5) -> LineModel:
    """Maximise the likelihood of the texts' labels on their lines, both labels weighing the same, with Adam steps."""
    model = LineModel()
    if len(set(labels.tolist())) < 2:
        return model
    made = [line_features(text)[0] for text in texts]
    batches = _groups([len(features) for features in made])
    share = {y: 0.5 / (labels == y).mean() for y in (0, 1)}
    rng = np.random.default_rng(seed)
    at = np.zeros(WIDTH + 4)
    mean, square, step = np.zeros_like(at), np.zeros_like(at), 0
    for epoch in range(rounds):
        for b in rng.permutation(len(batches)):
            change, lines = np.zeros_like(at), 0
            for y in (0, 1):
                group = [made[i] for i in batches[b] if labels[i] == y]
                if not group:
                    continue
                good, pairs, real = model.marginals(group)
                seen = np.zeros((2, 2))
                seen[y, y] = pairs.sum()
                # Every text counts alike, however many lines it has.
                for column, x in enumerate(group):
                    change[:WIDTH] += share[y] * ((y - good[: len(x), column]) @ x) / len(x)
                change[WIDTH:] += share[y] * ((seen - pairs) / max(1, real.sum())).ravel() * len(group)
                lines += len(group)
            step += 1
            change = change / lines - 1e-4 * at
            mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
            at += 0.1 * 0.9**epoch * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            model.weights, model.moves = at[:WIDTH], np.clip(at[WIDTH:].reshape(2, 2), -3, 3)
    odds = model.text_scores(texts)
    a, b = 1.0, 0.0
    for _ in range(2000):
        error = labels - 1 / (1 + np.exp(-np.clip(a * odds + b, -30, 30)))
        a, b = a + 0.05 * (error * odds).mean(), b + 0.3 * error.mean()
    model.slope, model.offset = max(a, 0.05), b
    return model


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 3000) -> LineModel:
    """Fit on the texts of ``docs`` whose ``doc_id`` has ``quality`` 0 or 1 in ``labels``, at most ``max_texts`` of
    each label, taken by a hash of the text. Rows with a null are left out."""
    sample = labelled_sample(docs, labels, "quality", max_texts).orderBy(F.xxhash64("text")).collect()
    return fit([r.text for r in sample], np.array([r.quality for r in sample]))


def score(df: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability that the text is good. A null text counts as empty.
    An existing column ``score`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in slices(batches):
            odds = shared.value.text_scores([t or "" for t in batch])
            yield pd.Series(1 / (1 + np.exp(-np.clip(shared.value.slope * odds + shared.value.offset, -30, 30))))

    return df.withColumn("score", scored(F.col(text)))

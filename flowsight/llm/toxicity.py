"""Toxicity of texts by a support vector machine with a subsequence string kernel.

The kernel compares words by their common subsequences of three characters within a short
span, each weighted down for every gap, so an insult with inserted or missing characters or
another ending stays close to the plain one. Letters spelled out with blanks or symbols
between them count as one word. Nyström landmarks (known words) turn the kernel into a few
hundred features for a linear SVM; afterwards landmarks and weights fold into one weight per
subsequence, so scoring a word is a few dozen table lookups, equal to the kernel sum.

Training takes labelled texts sentence by sentence: a toxic text need hold only one insult, so
a text is as toxic as its worst word. Words that clean sentences use count as clean. Of the rest,
insults are the few that explain all toxic texts between them (a greedy cover), which keeps
out the harmless words of a toxic text with many copies. Toxic texts that this leaves unexplained
are searched for rarer insults and for insults of several ordinary words. Those are compared
as sequences of words, in order within a sentence, weighted down for every word between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.tables import labelled_sample, stored

SPAN, DECAY = 5, 0.7
WIDTH = 16  # characters of a word scored together; longer words are scored in overlapping pieces
CODES = 64
LETTER = r"[^\W_]"
SPELLED = re.compile(rf"(?<!{LETTER}){LETTER}(?:[\s.,*_~|/+-]{{1,3}}+{LETTER}){{3,}}(?!{LETTER})")
EDGE = ".,;:!?$%&*#|()[]\"'"
SENTENCE_END = r"[.!?\n]+"
PHRASE_WORDS = 4
ENOUGH, RARE = 12, 3  # texts that an insult must help to explain: any texts, and those without a known insult
MOST_TURNS = 8  # times that the machine is trained again with the clean words it got wrong

# Positions (i, i + a, i + b) within the span and their weights.
OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
GAPS = np.array([DECAY ** (b - 2) for _, b in OFFSETS], np.float32)


def _code_table() -> np.ndarray:
    """Code 0 is padding, 1 a word's edge, 2 to 27 a to z; other letters share the rest, other characters have none."""
    table = np.zeros(0x10000, np.uint8)
    for c in range(0x10000):
        if chr(c).isalpha():
            table[c] = c - ord("a") + 2 if "a" <= chr(c) <= "z" else 28 + c * 7 % (CODES - 28)
    table[ord("^")] = table[ord("$")] = 1
    return table


CODE_OF = _code_table()


def words_of(text: str) -> set[str]:
    """The distinct lower-case words of a text, spelled-out runs of letters joined."""
    text = text.lower()
    words = {w.strip(EDGE) for w in text.split()}
    for run in SPELLED.finditer(text):
        words.add("".join(c for c in run[0] if c.isalnum()))
    return words


def sentences(text: str) -> list[list[str]]:
    """The lower-case words of every sentence, in order."""
    return [[w for word in s.split() if (w := word.strip(EDGE))] for s in re.split(SENTENCE_END, text.lower())]


def phrases_of(text: str) -> set[str]:
    """All runs of two to ``PHRASE_WORDS`` words within a sentence."""
    return {" ".join(s[i : i + n]) for s in sentences(text) for n in range(2, PHRASE_WORDS + 1) for i in range(len(s) - n + 1)}


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, subsequence code, weight) of every subsequence of every word, weights of a word scaled to norm one."""
    letters, owner = [], []
    for i, word in enumerate(words):
        if not word.isalpha():
            word = "".join(c for c in word if c.isalpha())
        for start in range(0, max(1, len(word) - SPAN), WIDTH - 2 - SPAN):
            piece = ("^" if start == 0 else "") + word[start : start + WIDTH - 2]
            letters.append(piece + "$" * (start + WIDTH - 2 >= len(word)))
            owner.append(i)
    points = np.array(letters, f"U{WIDTH}").view(np.uint32).reshape(len(letters), WIDTH)
    codes = CODE_OF[np.minimum(points, 0xFFFF)].astype(np.int32)
    codes = np.pad(codes, ((0, 0), (0, SPAN)))
    at = lambda k: codes[:, k : k + WIDTH]
    found = np.stack([(at(0) * CODES + at(a)) * CODES + at(b) for a, b in OFFSETS], axis=2)
    real = np.stack([(at(0) > 0) & (at(b) > 0) for _, b in OFFSETS], axis=2)
    weights = np.where(real, GAPS, np.float32(0))
    norm = np.sqrt((weights**2).sum(axis=(1, 2), keepdims=True))
    return np.array(owner), found.reshape(len(letters), -1), (weights / np.maximum(norm, 1e-6)).reshape(len(letters), -1)


@dataclass
class KernelModel:
    """Weight of each subsequence, bias, and slope and offset that turn a margin into a probability.

    ``phrases`` has the insults of several words, filed under their first word.
    """

    table: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    phrases: dict[str, list[list[str]]] = field(default_factory=dict)

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), -np.inf)
        for start in range(0, len(words), 8192):
            owner, found, weights = _subsequences(words[start : start + 8192])
            np.maximum.at(out[start : start + 8192], owner, (self.table[found] * weights).sum(axis=1) + self.bias)
        return out

    def phrase_margin(self, text: str) -> float:
        """1 if a phrase stands in the text, less for every word between its words, -3 if none does."""
        best = -3.0
        for words in sentences(text) if self.phrases else ():
            for start, word in enumerate(words):
                for phrase in self.phrases.get(word, ()):
                    at = start
                    for wanted in phrase[1:]:
                        at = next((i for i in range(at + 1, min(at + SPAN, len(words))) if words[i] == wanted), None)
                        if at is None:
                            break
                    else:
                        best = max(best, 2 * DECAY ** (at - start + 1 - len(phrase)) - 1)
        return best

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _svm(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Linear SVM with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(12):
        inside = labels * (x @ w) < 1
        xs = x[inside] * weights[inside, None]
        new = np.linalg.solve(xs.T @ x[inside] + ridge, xs.T @ labels[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_words(words: list[str], labels: np.ndarray, importance: np.ndarray, landmarks: int = 320, passes: int = 2, seed: int = 3) -> KernelModel:
    """Train on words labelled 1 (insult) or -1 (clean) with the given importance.

    Up to half of the landmarks are insults; the others are clean words, in the first pass
    any, later the ones that the last pass took for insults most.
    """
    insults = np.flatnonzero(labels > 0)[: landmarks // 2]
    taken = np.random.default_rng(seed).permutation(len(words))
    owner, found, weights = _subsequences(words)
    real = weights > 0
    for _ in range(passes):
        chosen = np.unique(np.concatenate([insults, taken[: landmarks - len(insults)]]))
        at, codes, amounts = _subsequences([words[i] for i in chosen])
        used, place = np.unique(codes[amounts > 0], return_inverse=True)
        basis = np.zeros((len(used), len(chosen)), np.float32)
        np.add.at(basis, (place, np.broadcast_to(at[:, None], codes.shape)[amounts > 0]), amounts[amounts > 0])
        column = np.full(CODES**3, -1)
        column[used] = np.arange(len(used))
        kernel = np.zeros((len(words), len(chosen)))
        for start in range(0, len(owner), 1024):
            part = slice(start, start + 1024)
            hit = real[part] & (column[found[part]] >= 0)
            rows = np.broadcast_to(owner[part, None], hit.shape)[hit]
            products = basis[column[found[part][hit]]] * weights[part][hit][:, None]
            if len(rows):
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                kernel[rows[first]] += np.add.reduceat(products, first)
        values, vectors = np.linalg.eigh(basis.T @ basis + 1e-3 * np.eye(len(chosen)))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
        w = _svm(kernel @ whiten, labels, importance)
        table = np.zeros(CODES**3, np.float32)
        table[used] = basis @ (whiten @ w[:-1])
        model = KernelModel(table, float(w[-1]))
        taken = np.argsort(-np.where(labels < 0, model.margins(words), -np.inf), kind="stable")
    return model


def _explaining(held: list[np.ndarray], n_words: int, floor: int, depth: int = 2) -> list[int]:
    """Words that together occur ``depth`` times in every text, chosen greedily; ``held`` has
    each text's words. A word must help with ``floor`` texts, or all if there are fewer."""
    found = np.zeros((len(held), n_words), bool)
    for i, words in enumerate(held):
        found[i, words] = True
    need, chosen = np.full(len(held), depth), []
    while n_words:
        gain = found[need > 0].sum(axis=0)
        best = int(gain.argmax())
        if gain[best] < min(len(held), floor):
            break
        chosen.append(best)
        need -= found[:, best]
        found[:, best] = False
    return chosen


def _unexplained(sample: DataFrame, insults: list[str], texts: dict[int, int], most: int) -> list[str]:
    """Words and phrases that explain the toxic texts of ``sample`` without any of ``insults``."""
    found: list[str] = []
    while True:
        known = set(insults + found)

        @F.pandas_udf("array<string>")
        def parts(batch: pd.Series) -> pd.Series:
            return batch.map(lambda t: sorted(words_of(t) | phrases_of(t)))

        @F.pandas_udf("boolean")
        def explained(batch: pd.Series) -> pd.Series:
            return batch.map(lambda t: not known.isdisjoint(words_of(t)) or not known.isdisjoint(phrases_of(t)))

        left = stored(sample.where("toxic = 1").where(~explained("text")).select("text"), "unexplained_texts")
        if left.count() < RARE:
            return found
        often = stored(left.select(F.explode(parts("text")).alias("part")).groupBy("part").agg(F.count("*").alias("n")).where(f"n >= {RARE}"), "unexplained_parts")
        clean = sample.where("toxic = 0").select(F.explode(parts("text")).alias("part")).join(often.select("part"), "part", "left_semi").groupBy("part").agg(F.count("*").alias("clean"))
        blanks = F.length("part") - F.length(F.replace("part", F.lit(" ")))
        # Of equally frequent ones a word comes first, then the longest phrase, which says most.
        usable = often.join(clean, "part", "left").where(F.col("n") / texts[1] > 20 * F.coalesce("clean", F.lit(0)) / texts[0])
        usable = [r.part for r in usable.orderBy(F.desc("n"), blanks > 0, F.desc(blanks), "part").limit(most).collect()]
        place = {part: i for i, part in enumerate(usable)}

        @F.pandas_udf("array<int>")
        def held_parts(batch: pd.Series) -> pd.Series:
            return batch.map(lambda t: sorted(place[p] for p in words_of(t) | phrases_of(t) if p in place))

        held = [np.array(r.held, int) for r in left.select(held_parts("text").alias("held")).collect()]
        new = [usable[i] for i in _explaining(held, len(usable), RARE, depth=1)]
        found += new
        if not new or len(usable) < most:
            return found


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 4000, batch: int = 12_000) -> KernelModel:
    """Fit on the texts of ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``, at most ``max_texts`` of each label.

    Texts are taken by a hash; rows with a null are left out. All words of these texts
    are considered, ``batch`` of them at a time: clean words that the machine takes for insults join its
    training words until none is left. Without texts of both labels the model finds every text clean.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", max_texts).repartition(32), "toxicity_sample")

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set().union(*(words_of(s) for s in re.split(SENTENCE_END, t)))))

    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return KernelModel(np.zeros(CODES**3, np.float32), -1.0, 4.0, -4.0)
    seen = sample.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    seen = stored(seen, "toxicity_words")
    floor = min(ENOUGH, RARE + texts[1] // 200)
    # A word in fewer texts than the floor could not help to explain enough of them.
    suspects = seen.where(F.col("toxic") >= min(floor, texts[1])).where(F.col("toxic") / texts[1] > 20 * F.col("clean") / texts[0])
    suspects = [r.word for r in suspects.orderBy(F.desc("toxic"), "word").collect()]
    place = {w: i for i, w in enumerate(suspects)}

    @F.pandas_udf("array<int>")
    def suspects_in(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: sorted(place[w] for w in words_of(t) if w in place))

    held = [np.array(r.held, int) for r in sample.where("toxic = 1").select(suspects_in("text").alias("held")).collect()]
    insults = [suspects[i] for i in _explaining(held, len(suspects), floor)]
    rarer = _unexplained(sample, insults, texts, batch // 6)
    insults = [w for w in rarer if " " not in w] + insults
    phrases: dict[str, list[list[str]]] = {}
    for phrase in (w.split() for w in rarer if " " in w):
        phrases.setdefault(phrase[0], []).append(phrase)
    usual = seen.where("clean > 0")
    first = usual.orderBy(F.desc("clean"), "word").limit(batch // 2).union(usual.orderBy(F.xxhash64("word"), "word").limit(batch // 2))
    clean = {r.word for r in first.select("word").collect()} - set(insults)
    for turn in range(MOST_TURNS):
        words = insults + sorted(clean)
        signs = np.repeat([1.0, -1.0], [len(insults), len(clean)])
        model = fit_words(words, signs, np.where(signs > 0, 1 / max(1, len(insults)), 3 / max(1, len(clean))))
        hardest = {word: margin for word, margin in _hardest(usual, model, batch // 4) if word not in clean and word not in insults}
        if turn >= 2 and max(hardest.values(), default=-1.0) < 0:
            break
        clean.update(hardest)
    model.phrases = phrases
    margins = with_margin(sample, model).select("toxic", "margin").toPandas()
    _calibrate(model, margins["margin"].to_numpy(), margins["toxic"].to_numpy())
    return model


def _hardest(words: DataFrame, model: KernelModel, n: int) -> list[tuple[str, float]]:
    @F.pandas_udf("double")
    def margin(batch: pd.Series) -> pd.Series:
        return pd.Series(model.margins(list(batch)))

    return [tuple(r) for r in words.select("word", margin("word").alias("margin")).orderBy(F.desc("margin"), "word").limit(n).collect()]


def _calibrate(model: KernelModel, margins: np.ndarray, labels: np.ndarray) -> None:
    """Logistic slope and offset for the margins of whole texts, by gradient steps."""
    x, a, b = np.clip(margins, -3, 3), 4.0, 0.0
    target = np.where(labels == 1, 0.999, 0.001)
    for _ in range(3000):
        error = 1 / (1 + np.exp(-(a * x + b))) - target
        a, b = a - 2 * (error * x).mean(), b - 2 * error.mean()
    model.slope, model.offset = max(a, 0.1), b


def with_margin(df: DataFrame, model: KernelModel, text: str = "text") -> DataFrame:
    """``df`` with ``margin``, the largest margin of a word or phrase of the text; -3 for a text without words."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def margin(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            out = []
            for start in range(0, len(batch), 200):
                texts = [words_of(t or "") for t in batch.iloc[start : start + 200]]
                new = [w for w in set().union(*texts) if w not in known]
                if len(known) > 500_000:
                    known, new = {}, list(set().union(*texts))
                known.update(zip(new, shared.value.margins(new).tolist()))
                phrases = [shared.value.phrase_margin(t or "") for t in batch.iloc[start : start + 200]]
                out += [max(map(known.__getitem__, words), default=-3.0) for words in texts]
                out[start:] = np.maximum(out[start:], phrases).tolist()
            yield pd.Series(out, dtype=float)

    return df.withColumn("margin", F.greatest(F.lit(-3.0), margin(F.col(text))))


def score(df: DataFrame, model: KernelModel, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability that the text is toxic. A null text counts as
    empty and scores near 0. Existing columns ``margin`` and ``score`` are replaced."""
    z = F.lit(model.slope) * F.col("margin") + F.lit(model.offset)
    return with_margin(df, model, text).withColumn("score", 1 / (1 + F.exp(-z))).drop("margin")

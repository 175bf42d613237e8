"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words of a text, and over their beginnings, learns from labelled
rows; beginnings let it know inflected and compound forms that it has not seen. Each row is also shown
with its identity terms swapped for others, and any change of its score is penalised. Words
for groups so end up with equal weights, however often toxic rows mention them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms of one list are swapped for each other.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["mothers", "fathers"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["immigrants", "natives"], ["disabled", "deaf", "blind"], ["old", "young"],
]
# Labelled rows that the model is fitted on, at most.
MAX_LABELLED = 8_000
# Features that the model weighs, at most: those whose association with a label is surest.
MAX_FEATURES = 2_048
# The least G statistic (twice the log likelihood ratio) of a feature against the label.
MIN_SURENESS = 16.0
# Lengths of the word beginnings that are features besides the words.
BEGINNINGS = range(3, 9)
COUNTERFACTUAL_PENALTY = 5.0
PREDICT_AT = 0.7
WORDS = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def swap_identities(words: set[str], terms=None) -> set[str]:
    """The words with every identity term replaced by the next of its list."""
    following = {a: group[(i + 1) % len(group)] for group in terms or IDENTITY_TERMS for i, a in enumerate(group)}
    return {following.get(w, w) for w in words}


def features_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if n <= len(word))]


class ToxicityModel:
    """Weights of features and an intercept."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.weights, self.intercept = weights, intercept
        # Most words have no weighted beginning of the shortest length, which one look-up shows.
        self.starts = {f.rstrip("*")[:BEGINNINGS[0]] for f in weights}

    def score(self, text: str | None) -> float:
        starts, n = self.starts, BEGINNINGS[0]
        known = self.weights.keys() & {f for w in words_of(text) if w[:n] in starts for f in features_of(w)}
        return float(1 / (1 + np.exp(-self.intercept - sum(sorted(map(self.weights.__getitem__, known))))))


class _Features:
    """Numbers for the features of each word, made once per distinct word."""

    def __init__(self):
        self.ids: dict[str, int] = {}
        self.of_word: dict[str, tuple[int, ...]] = {}

    def __call__(self, words: set[str]) -> np.ndarray:
        for w in words:
            if w not in self.of_word:
                self.of_word[w] = tuple(self.ids.setdefault(f, len(self.ids)) for f in features_of(w))
        found = set(chain.from_iterable(map(self.of_word.__getitem__, words)))
        return np.fromiter(found, dtype=np.int32, count=len(found))


def sureness(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """G statistic of features that so many clean and toxic rows have."""
    def part(a, b):
        rows = np.maximum(a + b, 1)
        share = n_toxic / (n_clean + n_toxic)
        return a * np.log(np.maximum(a, 1) / (rows * (1 - share))) + b * np.log(np.maximum(b, 1) / (rows * share))
    return 2 * (part(clean, toxic) + part(n_clean - clean, n_toxic - toxic))


def fit_words(rows: list[np.ndarray], toxic: np.ndarray, number: _Features, swaps: list[tuple[int, set, set]],
              steps: int = 600, penalty: float = COUNTERFACTUAL_PENALTY) -> ToxicityModel:
    """Fit by gradient descent on log loss plus ``penalty`` times the squared change of the
    log-odds under swapped identities.

    ``rows`` holds the feature numbers of each row, ``swaps`` the words that a row loses and gains.
    """
    n, positive = len(rows), int(toxic.sum())
    if not 0 < positive < n:
        return ToxicityModel({}, 4.0 if positive else -4.0)
    lost, gained = [number(a) for _, a, _ in swaps], [number(b) for _, _, b in swaps]
    counts = np.zeros((2, len(number.ids)))
    for row, label in zip(rows, toxic):
        counts[int(label), row] += 1
    sure = sureness(*counts, n - positive, positive)
    best = np.argsort(-sure, kind="stable")[:MAX_FEATURES]
    best = best[sure[best] >= MIN_SURENESS]
    column = np.full(len(number.ids), -1)
    column[best] = np.arange(len(best))

    def table(features):
        col = [column[f] for f in features]
        col = [c[c >= 0] for c in col]
        return np.repeat(np.arange(len(col)), [len(c) for c in col]), np.concatenate([*col, np.zeros(0, int)]).astype(int)
    row, col = table(rows)
    own, other = table(lost), table(gained)

    w, b, speed, size = np.zeros(len(best)), 0.0, np.zeros(len(best) + 1), np.zeros(len(best) + 1)
    for step in range(1, steps + 1):
        z = b + np.bincount(row, w[col], n)
        slope = (1 / (1 + np.exp(-z)) - toxic) / n
        grad = np.bincount(col, slope[row], len(w)) + 1e-4 * w
        if swaps:
            gap = np.bincount(own[0], w[own[1]], len(swaps)) - np.bincount(other[0], w[other[1]], len(swaps))
            gap *= penalty / len(swaps)
            grad += np.bincount(own[1], gap[own[0]], len(w)) - np.bincount(other[1], gap[other[0]], len(w))
        g = np.append(grad, slope.sum())
        speed, size = 0.9 * speed + 0.1 * g, 0.999 * size + 0.001 * g * g
        move = 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.999 ** step)) + 1e-10)
        w, b = w - move[:-1], b - move[-1]
    names = {i: f for f, i in number.ids.items() if column[i] >= 0}
    return ToxicityModel({names[f]: float(w[i]) for i, f in enumerate(best) if abs(w[i]) > 1e-3}, float(b))


def fit_texts(texts: Iterable[tuple[str | None, int]], terms=None, penalty: float = COUNTERFACTUAL_PENALTY) -> ToxicityModel:
    """Fit on pairs of text and label (1 toxic, 0 not)."""
    number, rows, toxic, swaps = _Features(), [], [], []
    for text, label in texts:
        words = words_of(text)
        swapped = swap_identities(words, terms)
        if swapped != words:
            swaps.append((len(rows), words - swapped, swapped - words))
        rows.append(number(words))
        toxic.append(label)
    return fit_words(rows, np.array(toxic, dtype=float), number, swaps, penalty=penalty)


def fit_toxicity(docs: DataFrame, labels: DataFrame, terms=None) -> ToxicityModel:
    """Fit on at most ``MAX_LABELLED`` labelled rows, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows without a label are left out; with
    one label only, every text gets that label.
    """
    marked = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # Each row's words once, so that a long text costs no more than its vocabulary.
    distinct = F.array_join(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), " ")
    rows = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
            .select("doc_id", "toxic", distinct.alias("words")).orderBy(F.xxhash64("doc_id", "words")).limit(MAX_LABELLED))
    return fit_texts(((r["words"], r["toxic"]) for r in rows.toLocalIterator()), terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of every whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score, na_action=None).astype(float)
    return docs.withColumn("score", score(F.col(text)))

"""Document quality: fixed rules, then an isolation forest over the rules' statistics.

Random splits isolate an unusual document after few steps, so a short mean path marks an
anomaly. Half of the documents labelled good are dealt to the trees, each to one at least, and grow
them; the score above which a document is rejected is chosen on all other labelled rows. Scoring reads
every document once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bilby.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = punctuation.encode()
CAPITALS = ascii_uppercase.encode()
WHITE = b" \t\n\r\x0b\x0c"  # also what bytes.split() splits on

TREES = 128
# Rows of a tree, by random choice, besides its share of all rows.
TREE_ROWS = 256
LEVELS = 8
# Steps of the score between which the threshold is chosen; a power of two, so that they are exact.
SCORE_STEPS = 1 << 17
# Rejecting a good document costs as much as keeping this many bad ones.
GOOD_COST = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["word_length", "symbols", "marks", "repeats", "capitals"]
STATISTICS = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FEATURES])


def repeated_words(words: list) -> int:
    """Words inside three-word windows that the text has more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    n = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            n += i + 3 - max(i, end)
            end = i + 3
    return n


def statistics(text: str | None) -> tuple:
    """The rule counts of a text and their shares; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = len(text) - (len(raw) - len(raw.translate(None, WHITE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    marks = len(raw) - len(raw.translate(None, PUNCTUATION))
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (n, chars, symbols, duplicates, repeats, min(chars / max(n, 1), 30.0), symbols / max(chars, 1),
            marks / max(chars, 1), duplicates / max(len(lines), 1) + repeats / max(n, 1), capitals / max(chars, 1))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality_statistics``."""
    @F.pandas_udf(STATISTICS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=COUNTS + FEATURES)
    return docs.withColumn("quality_statistics", measure(F.col(text)))


@dataclass
class IsolationForest:
    """Trees as arrays: at a node, rows below ``cut`` of ``feature`` go to 2i+1, others to 2i+2."""
    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    usual_depth: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score per row, 0 to 1; about 0.5 for ordinary rows, more for unusual ones."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(x), dtype=np.int64)
            while (inner := feature[node] >= 0).any():
                node = np.where(inner, 2 * node + 1 + (x[rows, feature[node]] >= cut[node]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual_depth)


def _mean_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_tree(x: np.ndarray, margin: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, cut and depth of each node of a tree over the rows of ``x``.

    A cut is drawn from a range wider by ``margin`` than the node's values, so that rows beyond all
    training values are cut off too.
    """
    rng = np.random.default_rng(seed)
    size = 2 ** (LEVELS + 1) - 1
    feature, cut, depth = np.full(size, -1), np.zeros(size), np.zeros(size)
    stack = [(0, 0, x)]
    while stack:
        node, level, rows = stack.pop()
        if level == LEVELS or len(rows) <= 1:
            depth[node] = level + _mean_path(len(rows))
            continue
        f = feature[node] = rng.integers(x.shape[1])
        c = cut[node] = rng.uniform(rows[:, f].min() - margin[f], rows[:, f].max() + margin[f])
        right = rows[:, f] >= c
        stack += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return feature, cut, depth


def grow_forest(rows: DataFrame) -> IsolationForest | None:
    """A forest over all ``rows``, which have ``FEATURES`` and a hash ``key``; none without rows.

    Each row goes to one tree, and to any other with the chance that gives a tree ``TREE_ROWS`` more.
    """
    n, *deviations = rows.agg(F.count("*"), *[F.stddev_pop(f) for f in FEATURES]).first()
    if not n:
        return None
    margin = 0.5 * np.array(deviations) + 1e-3

    def grow(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        x = part[FEATURES].sort_values(FEATURES).to_numpy()
        return pd.DataFrame([(key[0], len(x), *grow_tree(x, margin, int(key[0])))], columns=["tree", "n", "feature", "cut", "depth"])

    draw = F.expr(f"filter(sequence(0, {TREES - 1}), t -> t = pmod(xxhash64(key), {TREES}) or pmod(xxhash64(key, t), {n}) < {TREE_ROWS})")
    trees = rows.select(F.explode(draw).alias("tree"), *FEATURES).groupBy("tree").applyInPandas(
        grow, "tree int, n long, feature array<int>, cut array<double>, depth array<double>").toPandas().sort_values("tree")
    return IsolationForest(*[np.stack(trees[c].to_list()) for c in ("feature", "cut", "depth")],
                           _mean_path(max(trees["n"].mean(), 2)))


@dataclass
class QualityModel:
    forest: IsolationForest | None
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.forest.score(x) if self.forest and len(x) else np.zeros(len(x))


def base_failed(words, repeated):
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest and choose its threshold from all labelled rows that pass the fixed rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); equal texts count once, as bad if any is.
    Half of the good rows grow the trees; the rest and the bad rows choose the threshold of least
    cost. With no good rows nothing is an anomaly.
    """
    marked = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Measured before the join, so that no text is shuffled.
    measured = with_statistics(docs.select("doc_id", "text")).select("doc_id", F.xxhash64("text").alias("key"), "quality_statistics.*")
    rows = measured.filter(~base_failed(F.col("n_words"), F.col("n_repeat_words"))).join(marked, "doc_id")
    rows = materialize(rows.groupBy("key").agg(F.min("quality").alias("quality"), *[F.first(f).alias(f) for f in FEATURES]), "labelled-quality")
    grows = F.expr("quality = 1 and key % 2 = 0")
    forest = grow_forest(rows.filter(grows))
    if forest is None:
        return QualityModel(None, 1.0)

    @F.pandas_udf("double")
    def score(*features: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.stack(features, axis=1)))

    steps = rows.filter(~grows).groupBy(F.ceil(score(*FEATURES) * SCORE_STEPS).alias("step")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas().sort_values("step")
    if not steps["good"].sum():
        return QualityModel(None, 1.0)
    ends = steps["step"].to_numpy() / SCORE_STEPS
    cuts = np.append((ends[:-1] + ends[1:] - 1 / SCORE_STEPS) / 2, 1.0)
    rejected = 1 - steps["good"].cumsum().to_numpy() / steps["good"].sum()
    missed = steps["bad"].cumsum().to_numpy() / max(steps["bad"].sum(), 1)
    cost = GOOD_COST * rejected + missed
    return QualityModel(forest, float(cuts[np.flatnonzero(cost <= cost.min() + 1e-12)[-1]]))


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``quality``: the rule counts, ``base_failed``, ``anomaly`` and ``kept``.

    A null or empty text has no words and so fails the rules.
    """
    kind = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, base_failed: boolean, anomaly: double, kept: boolean>"

    @F.pandas_udf(kind)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = pd.DataFrame([statistics(t) for t in texts], columns=COUNTS + FEATURES)
            out = rows[COUNTS].copy()
            out["base_failed"] = base_failed(rows["n_words"], rows["n_repeat_words"]).astype(bool)
            out["anomaly"] = model.score(rows[FEATURES].to_numpy(dtype=float))
            out["kept"] = ~out["base_failed"] & (out["anomaly"] <= model.threshold)
            yield out
    return docs.withColumn("quality", judge(F.col(text)))

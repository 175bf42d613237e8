"""Near-duplicate documents: Jaccard similarity of word five-grams, with Bayesian pruning.

Documents meet where a band of their MinHash values agrees. Within such a bucket their values
are compared a few at a time, and a pair goes as soon as the posterior probability that it
reaches the threshold is below a tolerance. What remains joins texts into groups, and within a
group texts are compared on their full sets: every two of them where links are counted, else as
many as it takes to find the classes.

Copies of a text share all work. Tasks return a row per text, not per pair, so a group of n near
copies gives about n rows. Buckets and groups are dealt out in blocks of bounded size, two of
which meet in a task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bilby.llm.expressions import text_key
from bilby.operators.graph import connected_components
from bilby.session import materialize

SIMILARITY = 0.8
WORDS_PER_GRAM = 5
# A pair at the threshold shares no band once in 14,000 times.
BANDS, ROWS = 24, 5
VALUES = BANDS * ROWS
# Values compared at a time, and the posterior probability below which a pair goes. At the
# threshold, all steps together lose fewer pairs than the bands: one in 19,000.
STEP = 24
TOLERANCE = 1e-5
BLOCK = 2_048
# Texts and characters of a block whose full sets are compared.
TEXT_BLOCK, BLOCK_CHARS = 1_024, 4_000_000
WORD = re.compile(r"\w+")
MAX_KEPT_WORDS = 200_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, WORDS_PER_GRAM, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES: dict[str, int] = {}


def _hash(word: str) -> int:
    if len(_HASHES) >= MAX_KEPT_WORDS:
        _HASHES.clear()
    found = _HASHES[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest())
    return found


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's runs of five words; a shorter text is one run, an empty one none."""
    get = _HASHES.get
    words = np.array([get(w) or _hash(w) for w in WORD.findall((text or "").lower())], dtype=np.uint64)
    n = max(len(words) - WORDS_PER_GRAM + 1, min(len(words), 1))
    grams = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_PLACES):
        part = words[i:i + n]
        grams[:len(part)] += (part ^ (part >> np.uint64(31))) * factor
    grams ^= grams >> np.uint64(29)
    return np.unique(grams * np.uint64(0xBF58476D1CE4E5B9))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets given as sorted distinct values."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(len(a) + len(b) - both, 1)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    least = np.full(VALUES, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(grams), 4096):
        part = grams[None, i:i + 4096] * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _posterior(threshold: float, matches: int, n: int) -> float:
    """Probability of at least ``threshold`` similarity if ``matches`` of ``n`` one-byte values
    agree, with every similarity equally likely beforehand."""
    s = (np.arange(2000) + 0.5) / 2000
    p = s + (1 - s) / 256
    log = matches * np.log(p) + (n - matches) * np.log1p(-p)
    weight = np.exp(log - log.max())
    return weight[s >= threshold].sum() / weight.sum()


def least_matches(threshold: float, n: int, probability: float) -> int:
    """The fewest matches of ``n`` values whose posterior reaches ``probability``; n + 1 if none."""
    return next((m for m in range(n + 1) if _posterior(threshold, m, n) >= probability), n + 1)


def signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per distinct text: ``key``, ``values`` (a byte per MinHash value), ``bands``; a text without words has nulls."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = shingles(body.as_py())
                if not len(grams):
                    rows.append((key, None, None))
                else:
                    least = min_hashes(grams)
                    mixed = least.reshape(BANDS, ROWS) * _FACTORS[:ROWS]
                    bands = (mixed.sum(axis=1, dtype=np.uint64) ^ np.arange(BANDS, dtype=np.uint64)) * _FACTORS[ROWS]
                    # The least of many hashes starts with zeros, so its bits are mixed before one byte is kept.
                    kept = (least * _FACTORS[0]) >> np.uint64(56)
                    rows.append((key, kept.astype(np.uint8).tobytes(), bands.astype(np.int64)))
            keys, values, bands = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(values, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["key", "values", "bands"])
    return (docs.filter(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, "key binary, values binary, bands array<long>").distinct())


class _Links:
    """Sets of members that links join."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, a: int, b: int) -> None:
        old, new = self.of[a], self.of[b]
        if old != new:
            self.of[self.of == old] = new


def pairs_in_bucket(values: np.ndarray, limits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs of rows that survive pruning, without those that earlier pairs link already."""
    links, found = _Links(len(values)), []
    for i in range(1, len(values)):
        others = np.flatnonzero(links.of[:i] != links.of[i])
        matches = np.zeros(len(others), dtype=np.int64)
        for start, least in limits:
            matches += (values[others, start:start + STEP] == values[i, start:start + STEP]).sum(axis=1)
            alive = matches >= least
            others, matches = others[alive], matches[alive]
            if not len(others):
                break
        for j in others[np.unique(links.of[others], return_index=True)[1]].tolist():
            found.append((i, j))
            links.join(i, j)
    return found


def candidate_pairs(signed: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Pairs ``a``, ``b`` of text keys that link all texts that may reach the threshold."""
    limits = [(i, least_matches(threshold, i + STEP, TOLERANCE)) for i in range(0, VALUES, STEP)]
    members = signed.select("key", F.explode("bands").alias("band"))
    shared = materialize(members.groupBy("band").count().filter("count > 1")
                         .select("band", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "buckets")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # A member meets its own block and each other one. Shared bands are as many as near copies, so
    # both joins are planned as merges at every size.
    dealt = (members.join(shared.hint("merge"), "band")
             .select("key", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("key", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
             .join(signed.select("key", "values").hint("merge"), "key"))

    def pairs(keys: list, values: list) -> list[tuple]:
        table = np.frombuffer(b"".join(values), dtype=np.uint8).reshape(len(values), VALUES)
        return [(min(keys[i], keys[j]), max(keys[i], keys[j])) for i, j in pairs_in_bucket(table, limits)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, keys, values = None, [], []
        for batch in batches:
            found = []
            for group, key, value in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if group != last:
                    found += pairs(keys, values) if len(keys) > 1 else []
                    last, keys, values = group, [], []
                keys.append(key)
                values.append(value)
            yield _pair_batch(found)
        yield _pair_batch(pairs(keys, values) if len(keys) > 1 else [])

    return (dealt.select("group", "key", "values").repartition("group").sortWithinPartitions("group", F.xxhash64("group", "key"))
            .mapInArrow(run, "a binary, b binary").distinct())


def _pair_batch(pairs: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets of distinct values share."""
    values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    _, column, count = np.unique(values[order], return_inverse=True, return_counts=True)
    shared = count[column] > 1
    rows, column = rows[order][shared], (np.cumsum(count > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.int32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        table = np.zeros((len(sets), int(column[part][-1]) - start + 1), dtype=np.float32)
        table[rows[part], column[part] - start] = 1
        common += (table @ table.T).astype(np.int32)
    return common


def compare_all(sets: list[np.ndarray], side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which sets are similar, and for each the first one that it is linked with, directly or through others.

    Sets of side 0 are compared with each other, those of side 1 with those of side 2.
    """
    sizes, common = np.array([len(x) for x in sets]), common_grams(sets)
    similar = common / np.maximum(sizes[:, None] + sizes - common, 1) >= threshold
    similar &= np.isin(side[:, None] + side, (0, 3))
    np.fill_diagonal(similar, False)
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        new = np.array([i] if first[i] < 0 else [], dtype=np.int64)
        while len(new):
            first[new] = i
            new = np.flatnonzero(similar[new].any(axis=0) & (first < 0))
    return similar, first


def _grouped_texts(docs: DataFrame, signed: DataFrame, text: str, threshold: float) -> DataFrame:
    """Distinct texts that candidate pairs join to groups: ``root`` (the group), ``key``, ``text``, ``copies``,
    the group's number of ``blocks`` and the text's ``own``."""
    groups = connected_components(candidate_pairs(signed.filter("values is not null"), threshold)).withColumnRenamed("node", "key")
    # Copies are merged before the join, so that no key is hot in it.
    texts = materialize(docs.filter(F.col(text).isNotNull())
                        .select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
                        .groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies")).join(groups.hint("merge"), "key"), "texts")
    return texts.join(materialize(_blocks(texts), "group-sizes"), "root").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))


def _blocks(texts: DataFrame) -> DataFrame:
    """Per group (``root``) the number of ``blocks`` that hold its texts."""
    return texts.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / TEXT_BLOCK, F.sum(F.length("text").cast("long")) / BLOCK_CHARS)).cast("int").alias("blocks"))


def _meetings(texts: DataFrame, others: Column) -> DataFrame:
    """Texts dealt to the tasks in which their own block meets each of the ``others``."""
    return (texts.select("root", "key", "text", "copies", "own", F.explode(others).alias("other"))
            .select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "key", "text", "copies",
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))


def _compared(dealt: DataFrame, threshold: float) -> DataFrame:
    """A row for each text of a meeting: the text ``a``, one that it is linked with ``b``, and ``n``, the rows similar to it."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        keys, sets, copies, sides = zip(*rows) if rows else ((), (), (), ())
        similar, first = compare_all(list(sets), np.array(sides), threshold) if rows else (np.zeros((0, 0)), [])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array([keys[i] for i in first], pa.binary()),
             pa.array(similar @ np.array(copies, dtype=np.int64), pa.int64())], ["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            keys, copies, sides = (batch.column(i).to_pylist() for i in (1, 3, 4))
            for group, key, body, n, side in zip(batch.column(0).to_pylist(), keys, batch.column(2), copies, sides):
                if group != last:
                    yield compare(rows)
                    last, rows = group, []
                rows.append((key, shingles(body.as_py()), n, side))
        yield compare(rows)
    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a binary, b binary, n long")


def linked_texts(docs: DataFrame, signed: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """Texts (keys ``a``), others ``b`` that they are linked with, directly or through others, from the
    threshold on, and ``n``, the rows of other texts that are similar themselves.

    A text has a row for each task that compared it, and its ``n`` is their sum. The pairs join
    each class, but are not all of its pairs. To count them all, every two blocks of a group meet.
    """
    texts = _grouped_texts(docs, signed, text, threshold)
    return _compared(_meetings(texts, F.sequence(F.lit(0), F.col("blocks") - 1)), threshold)


def class_links(docs: DataFrame, signed: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """Pairs ``a``, ``b`` of text keys that join the same classes as ``linked_texts``, without counts.

    In a group of several blocks, all first meet one block. Most texts then belong to one class and needn't
    be compared with each other. Only the rest meet the whole group, so the work grows with the group's
    size and not its square, unless most of its texts are unlike.
    """
    texts = _grouped_texts(docs, signed, text, threshold)
    one = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0)))
    links = materialize(_compared(_meetings(texts, one), threshold).select("a", "b").filter("a != b"), "links")
    large = texts.filter("blocks > 1")
    if large.isEmpty():
        return links
    placed = materialize(large.select("root", "key").join(connected_components(links).toDF("key", "class"), "key", "left"), "placed")
    main = (placed.filter("class is not null").groupBy("root", "class").count()
            .groupBy("root").agg(F.max_by("class", F.struct("count", "class")).alias("main")))
    keys = placed.join(main, "root", "left").filter("class is null or class != main").select("key")
    rest = materialize(large.drop("blocks", "own").join(keys, "key"), "rest")
    sizes = materialize(_blocks(rest).withColumnRenamed("blocks", "rest_blocks"), "rest-sizes")
    both = ["group", "key", "text", "copies", "side"]
    whole = (large.join(sizes, "root").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)))
             .withColumn("group", F.xxhash64("root", "part", "own")).withColumn("side", F.lit(2)).select(both))
    left = (rest.join(sizes, "root").join(large.select("root", "blocks").distinct(), "root")
            .withColumn("part", F.pmod(F.xxhash64("key"), F.col("rest_blocks")).cast("int"))
            .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("group", F.xxhash64("root", "part", "own")).withColumn("side", F.lit(1)).select(both))
    return links.union(materialize(_compared(whole.union(left), threshold).select("a", "b").filter("a != b"), "rest-links"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """Per row: ``doc_id``, ``class_id`` (the least id that it is linked with, directly or through
    others) and ``n_links`` (the other rows that reach the threshold with it).

    Texts without words are like no other row, nor are ids missing from the result.
    """
    signed = materialize(signatures(docs, text), "signatures")
    links = materialize(linked_texts(docs, signed, text, threshold), "links")
    own, classes = _classes(docs, doc_id, text, signed, links)
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    texts = materialize(own.filter("node is not null").groupBy("node", "root").agg((F.count("*") - 1).alias("copies"))
                        .join(others, "node", "left").withColumn("n_links", F.col("copies") + F.coalesce("n", F.lit(0)))
                        .filter("n_links > 0"), "text-links")
    found = materialize(texts.join(classes, "root").select("node", "class_id", "n_links"), "text-classes")
    return own.join(found, "node", "left").select(
        F.col("doc_id").alias(doc_id), F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _classes(docs: DataFrame, doc_id: str, text: str, signed: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = connected_components(links).withColumn("words", F.lit(True)).union(
        signed.filter("values is null").select("key", F.lit(None).cast("binary"), F.lit(False)))
    own = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("node")).join(nodes, "node", "left")
    own = own.withColumn("node", F.when(F.coalesce("words", F.lit(True)), F.col("node")))
    own = materialize(own.select("doc_id", "node", F.coalesce("root", "node").alias("root")), "classes")
    classes = own.filter("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("rows"), F.min(F.struct("doc_id", "node")).alias("first"))
    # Written, so that rows meet their class straight from a shuffle, where Spark splits a large class.
    return own, materialize(classes.filter("rows > 1"), "class-rows")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class: that of the least id. Texts without words all stay."""
    signed = materialize(signatures(docs, text), "signatures")
    own, classes = _classes(docs, doc_id, text, signed, class_links(docs, signed, text, threshold))
    surplus = materialize(
        own.join(classes, "root").groupBy(F.col("doc_id").alias("__class_id"), F.col("node").alias("__class_node"))
        .agg(F.min(F.struct("doc_id", "node").eqNullSafe(F.col("first"))).alias("__class_first"), F.count("*").alias("__class_rows"))
        .filter("not __class_first or __class_rows > 1"), "surplus")
    same = F.col(doc_id).eqNullSafe(F.col("__class_id")) & (text_key(F.col(text)) == F.col("__class_node"))
    # Surplus rows are as many as copies, so this is planned as a merge at every size.
    kept = docs.join(surplus.hint("merge"), same, "left_anti")
    repeated = surplus.filter("__class_first")
    if repeated.isEmpty():
        return kept
    # The first row itself occurs more than once.
    once = docs.join(repeated, same).dropDuplicates(["__class_id", "__class_node"])
    return kept.union(once.select(docs.columns))

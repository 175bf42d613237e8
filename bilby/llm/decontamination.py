"""Benchmark decontamination by winnowing.

A text's fingerprints are hashes of ``GRAM`` consecutive words. Of the fingerprints in each
window of ``WINDOW`` words only the smallest is kept, about a third of all. Two texts that
share a whole window keep the same smallest fingerprint in it, so a join on kept fingerprints
misses no shared window. Each hit is then extended to the windows around it and checked
against the hashes of whole benchmark windows.

All steps are built-in SQL functions. Per text, work is linear in its words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bilby.llm.expressions import let, text_key
from bilby.session import materialize

WINDOW = 10
GRAM = 6
# Fingerprints per window; two grams this far apart cover a window exactly.
SPAN = WINDOW - GRAM

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words, with A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.transform(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _gram(hashes: Column, at: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(hashes, at + i) for i in range(n)])


def _each(first: Column, last: Column, fn) -> Column:
    """``fn`` of every integer from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(last >= first, F.transform(F.sequence(first, last), fn)).otherwise(F.array())


def winnow(hashes: Column) -> Column:
    """Kept fingerprints as structs of ``print``, ``at`` (first window that keeps it) and
    ``windows`` (hashes of the consecutive windows that keep it)."""
    def pick(grams, last):
        def runs(least):
            starts = F.filter(F.sequence(F.lit(0), last),
                              lambda p: (p == 0) | (F.get(least, p) != F.get(least, p - 1)))
            return let(starts, lambda s: F.transform(s, lambda p, j: F.struct(
                F.get(least, p).alias("print"), p.alias("at"),
                F.transform(F.sequence(p, F.coalesce(F.get(s, j + 1) - 1, last)),
                            lambda q: F.xxhash64(F.get(grams, q), F.get(grams, q + SPAN))).alias("windows"))))
        return let(_each(F.lit(0), last, lambda p: F.least(*[F.get(grams, p + i) for i in range(SPAN + 1)])), runs)

    return let(hashes, lambda h: F.when(F.size(h) >= WINDOW, let(
        _each(F.lit(0), F.size(h) - GRAM, lambda i: _gram(h, i, GRAM)),
        lambda g: pick(g, F.size(h) - WINDOW))))


def short_grams(hashes: Column, n: int) -> Column:
    """Every run of ``n`` words in the form of :func:`winnow`, to find items of ``n`` words."""
    return let(hashes, lambda h: _each(F.lit(0), F.size(h) - n, lambda p: let(
        F.xxhash64(_gram(h, p, n), F.lit(n)),
        lambda x: F.struct(x.alias("print"), p.alias("at"), F.array(x).alias("windows")))))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row per distinct text with benchmark windows: ``text_key``, ``n_hit`` (words inside
    any occurrence), ``items`` (ids of the items, sorted as strings).

    An item of fewer than ``WINDOW`` words is one window of its own length; an item without
    words has none.
    """
    items = materialize(benchmark.select(F.col(item_id).cast("string").alias("item"),
                                         word_hashes(F.col(item_text)).alias("h")), "benchmark")
    size = F.size("h")
    # At most WINDOW - 1 different lengths, whatever the benchmark's size.
    lengths = sorted(r[0] for r in items.filter((size > 0) & (size < WINDOW)).select(size).distinct().collect())
    long_prints = items.select("item", F.inline(winnow(F.col("h")))).withColumn("n", F.lit(WINDOW))
    prints = long_prints
    for n in lengths:
        prints = prints.unionByName(items.filter(size == n).select("item", F.inline(short_grams(F.col("h"), n)))
                                    .withColumn("n", F.lit(n)))
    prints = materialize(prints, "prints")
    windows = materialize(prints.select("item", "n", F.explode("windows").alias("window"))
                          .groupBy("window", "n").agg(F.collect_set("item").alias("items")), "windows")

    kept = let(word_hashes(F.col(text)), lambda h: F.concat(
        F.coalesce(winnow(h), F.array()), *[short_grams(h, n) for n in lengths]))
    hits = (docs.select(text_key(F.col(text)).alias("text_key"), F.inline(kept))
            .join(prints.select("print").distinct(), "print")
            .select("text_key", "at", F.posexplode("windows").alias("i", "window"))
            .select("text_key", (F.col("at") + F.col("i")).alias("at"), "window")
            .join(windows, "window"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["n"] - 1))))
    return (hits.groupBy("text_key")
            .agg(F.collect_set(F.struct("at", "n")).alias("spans"), F.collect_set("items").alias("items"))
            .select("text_key", F.size(covered).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a window of the benchmark."""
    found = materialize(contaminated_texts(docs, benchmark, text).select(F.col("text_key").alias("__contaminated")), "found")
    return docs.join(found, text_key(F.col(text)) == F.col("__contaminated"), "left_anti")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows and the items they come from.

    Null or empty texts have no words and no hits. Repeated rows each get their own row.
    """
    found = materialize(contaminated_texts(docs, benchmark), "found")
    own = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                      F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return own.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))

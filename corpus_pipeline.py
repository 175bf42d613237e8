"""A training corpus from raw documents: filter, clean, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, root)``, with ``root`` the folder of the other tables, and works
on all that the stage before it kept. Every result is written as Parquet and read again, so lost
executors cost one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bilby.llm import boilerplate, decontamination, jaccard, pieces, quality, queries
from bilby.session import materialize
from bilby.sources.tables import read_table


def without_overwriting(docs: DataFrame, added: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after a step that adds the column ``added``, also if they have that name."""
    aside = f"{added}_of_input"
    return step(docs.withColumnRenamed(added, aside)).drop(added).withColumnRenamed(aside, added).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; those without a text, or with an empty one, don't."""
    model = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return without_overwriting(docs, "quality", lambda d: quality.judge_quality(d, model).filter("quality.kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without their sources' boilerplate; ``n_chars`` follows the text. No document goes,
    and null and empty texts stay as they are."""
    clean = without_overwriting(docs, "n_dropped_lines", boilerplate.drop_boilerplate)
    return clean.selectExpr(*[f"cast(length(text) as long) as {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates. Texts that are null or without words are not
    compared and all stay."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their piece ids, checked by decoding them; a null text has none."""
    return pieces.encode_texts(docs, pieces.read_model(queries.tokenizer_path()), check="restored")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "corpus")
    return docs

"""The text operators applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.llm import (boilerplate, decontamination, identifiers, jaccard, nearest, pieces, quality, toxicity, url_rules, vector_codes, warc,
                       whitening)
from bilby.sources.tables import read_table

# Sites and sections whose pages are wanted or not; the longest that fits decides.
SITE_RULES = [url_rules.site_rule(verdict, prefix) for verdict, prefix in [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, pieces.read_model(tokenizer_path()), check="restored").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontamination.contamination_report(read_table(spark, root, "documents"),
                                                read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.PREDICT_AT).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return boilerplate.drop_boilerplate(read_table(spark, root, "documents")).select(
        "doc_id", "source", "n_dropped_lines", "text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back, without their payloads."""
    return warc.archive_pages(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is wanted, and the site rule that says so, if any."""
    rules = [*SITE_RULES, *url_rules.PAGE_RULES]
    judged = url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    of_site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(of_site, F.col("rule")).alias("rule"), "verdict")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return jaccard.near_duplicate_classes(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, quality.fit_quality(docs, read_table(spark, root, "labels"))).select("doc_id", "quality.*")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has personal data."""
    return identifiers.personal_data_digests(read_table(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 codebook indices, with the error that this makes."""
    return vector_codes.coded_vectors(read_table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates on the leading 32 principal components, at unit variance."""
    return whitening.whitened_vectors(read_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)

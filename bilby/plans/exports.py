"""Report exports: the CSV files the analyses hand to dashboards and people.

Every export writes real CSV through ``bilby.sources.files`` (header, RFC 4180
quoting, no trimming, arrays as JSON text). Single-file reports are for report-sized
results; full extracts are written one file per task or per partition value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bilby.plans import topics, tweets
from bilby.session import scratch_path
from bilby.sources.files import export_report, read_text_csv, write_csv
from bilby.sources.tables import read_table

REPORT_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hashtags_json", T.StringType()),
])


def topic_report_rows(extract_tags: DataFrame) -> DataFrame:
    return extract_tags.select("tweet_id", "created_at", "user_id", "name", "verified", "lang", "country",
                               F.to_json("hashtags").alias("hashtags_json"))


def write_topic_report(spark: SparkSession, root: str, path: str) -> None:
    """One ordered CSV (created_at text, then tweet id) of the topic extract with hashtags."""
    rows = topic_report_rows(topics.topic_extract_tags(spark, root))
    export_report(rows, path, ["created_at", "tweet_id"])


def read_topic_report(spark: SparkSession, path: str) -> DataFrame:
    return read_text_csv(spark, path, REPORT_SCHEMA)


def export_topic_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the topic report and return the rows read back from the written file."""
    path = path or scratch_path(spark, "topic-report")
    write_topic_report(spark, root, path)
    return read_topic_report(spark, path)


EXPORT_TOPIC_REPORT_SQL = f"""
WITH {topics.TOPIC_SQL_CTE}
SELECT tweet_id, created_at, "user".id AS user_id, "user".name AS name, "user".verified AS verified, lang,
  place.country AS country, CAST(to_json({topics._SQL_TAGS}) AS VARCHAR) AS hashtags_json
FROM topic
"""


def export_topic_extract(spark: SparkSession, root: str, out_dir: str) -> None:
    """Topic extract written as one CSV folder per log month."""
    write_csv(topics.topic_extract(spark, root), out_dir, partition_by="log_month")


def export_topic_extract_tags(spark: SparkSession, root: str, out_dir: str) -> None:
    write_csv(topics.topic_extract_tags(spark, root), out_dir, partition_by="log_month")


def export_team_popularity(spark: SparkSession, root: str, path: str) -> None:
    """Team rates as one CSV, ranked by rate."""
    rates = topics.team_popularity(spark, root)
    export_report(rates.withColumn("_o", F.coalesce(-F.col("rate"), F.lit(float("inf")))), path, ["_o", "team"])


def team_popularity_job(spark: SparkSession, log_path, phrases: DataFrame, aliases: DataFrame, path: str) -> None:
    """From raw gzip JSON logs to the ranked rate CSV in one job."""
    from bilby.sources.logs import read_json_logs
    logs = read_json_logs(spark, log_path)
    rates = topics.team_popularity_of(logs, phrases, aliases)
    export_report(rates.withColumn("_o", F.coalesce(-F.col("rate"), F.lit(float("inf")))), path, ["_o", "team"])


def export_top_accounts(spark: SparkSession, root: str, out_dir: str) -> None:
    """Verified and unverified top lists as two separate single-file CSVs."""
    top = topics.top_accounts(spark, root).cache()
    for flag, label in ((True, "verified"), (False, "unverified")):
        part = top.filter(F.col("verified") == flag).select("rank", "name", "description", "tweets")
        export_report(part, os.path.join(out_dir, label), ["rank"])


def export_shared_screen_names(spark: SparkSession, root: str, out_dir: str) -> None:
    write_csv(tweets.shared_screen_names(spark, root), out_dir)


def export_hashtag_sets(spark: SparkSession, root: str, out_dir: str) -> None:
    """Hashtag-list counts as CSV, each list as JSON text."""
    write_csv(tweets.hashtag_sets(spark, root), out_dir)


def export_url_sets(spark: SparkSession, root: str, out_dir: str) -> None:
    write_csv(tweets.url_sets(spark, root), out_dir)


def export_completed_sales(spark: SparkSession, root: str, out_dir: str) -> None:
    """Completed sales (imputed prices) as CSV with all original columns."""
    from bilby.plans.imputation import impute_prices_of
    sales = read_table(spark, root, "property_sales")
    write_csv(impute_prices_of(sales).select(*sales.columns, "imputed"), out_dir)

"""Who tweets, what spreads and what is said together: accounts, retweets, reply threads and hashtag
pairs, and an audit of the logs that they come from.

All are aggregates that combine map-side, so an account or tag with a tenth of all rows is no single
task's work. Times are read as in ``bilby.functions.times``; others than the logs' form count as unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bilby.functions.times import parse_tweet_time, utc_date
from bilby.operators.graph import connected_components, influence
from bilby.operators.ranking import top_n_per_group
from bilby.plans.tweets import authored, hashtag_list, hashtag_volume_of
from bilby.sources.logs import log_date
from bilby.sources.tables import read_table

_SQL_TIME = "try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y')"


def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweets")


def author_profiles_of(tweets: DataFrame) -> DataFrame:
    """Per account its latest profile, distinct tweets and active period; a row without a readable time is the earliest."""
    latest = ["created", "tweet_id", "followers_count", "screen_name", "verified"]
    rows = authored(tweets).select("tweet_id", parse_tweet_time("created_at").alias("created"), F.col("user.id").alias("user_id"),
                                   *[F.col(f"user.{c}") for c in latest[2:]])
    found = rows.groupBy("user_id").agg(F.max(F.struct(*latest)).alias("last"), F.count_distinct("tweet_id").alias("tweets"),
                                        F.min("created").alias("first_tweet"), F.max("created").alias("last_tweet"))
    return found.select("user_id", "last.screen_name", "last.verified", "last.followers_count", "tweets", "first_tweet", "last_tweet")


def author_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest profile, tweet count and active period."""
    return author_profiles_of(_tweets(spark, root))


AUTHOR_PROFILES_SQL = f"""
WITH r AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, "user".verified AS verified,
             "user".followers_count AS followers_count, tweet_id, {_SQL_TIME} AS created
           FROM tweets WHERE "user".id IS NOT NULL),
p AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created DESC NULLS LAST, tweet_id DESC NULLS LAST,
        followers_count DESC NULLS LAST, screen_name DESC NULLS LAST, verified DESC NULLS LAST) = 1),
a AS (SELECT user_id, count(DISTINCT tweet_id)::BIGINT AS tweets, min(created) AS first_tweet, max(created) AS last_tweet FROM r GROUP BY 1)
SELECT user_id, screen_name, verified, followers_count, tweets, first_tweet, last_tweet FROM p JOIN a USING (user_id)
"""


def retweet_reach_of(tweets: DataFrame) -> DataFrame:
    """Per retweeted tweet its distinct retweets and retweeting accounts, and when they came; most retweets first."""
    rows = authored(tweets).filter(F.col("retweeted_status.id").isNotNull())
    created = parse_tweet_time("created_at")
    return (rows.groupBy(F.col("retweeted_status.id").alias("original_id"))
            .agg(F.count_distinct("tweet_id").alias("retweets"), F.count_distinct("user.id").alias("accounts"),
                 F.min(created).alias("first_retweet"), F.max(created).alias("last_retweet"))
            .orderBy(F.desc("retweets"), "original_id"))


def retweet_reach(spark: SparkSession, root: str) -> DataFrame:
    """Which original tweets spread: retweets, accounts and time span of each."""
    return retweet_reach_of(_tweets(spark, root))


RETWEET_REACH_SQL = f"""
SELECT retweeted_status.id AS original_id, count(DISTINCT tweet_id)::BIGINT AS retweets, count(DISTINCT "user".id)::BIGINT AS accounts,
  min({_SQL_TIME}) AS first_retweet, max({_SQL_TIME}) AS last_retweet
FROM tweets WHERE "user".id IS NOT NULL AND retweeted_status.id IS NOT NULL GROUP BY 1
"""


def reply_threads_of(tweets: DataFrame) -> DataFrame:
    """Tweets joined by replies: ``thread_id`` (the least id, which may lack a row), ``tweets`` and ``authors``.

    Answered tweets that the table lacks still join their answers.
    """
    links = tweets.select(F.col("tweet_id").alias("a"), F.col("in_reply_to_status_id").alias("b")).dropna()
    members = connected_components(links).toDF("tweet_id", "thread_id")
    return (tweets.select("tweet_id", F.col("user.id").alias("author")).distinct().join(members, "tweet_id")
            .groupBy("thread_id").agg(F.count_distinct("tweet_id").alias("tweets"), F.count_distinct("author").alias("authors")))


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Conversation threads, and how many tweets and people each holds."""
    return reply_threads_of(_tweets(spark, root))


def influential_accounts_of(tweets: DataFrame) -> DataFrame:
    """Accounts by who answers and retweets them, weighted by the influence of those: ``audience`` and ``score``.

    However often one account answers or retweets another, it counts once. Answers to oneself and to tweets
    that the table lacks don't count.
    """
    rows = authored(tweets).select(F.col("user.id").alias("a"), "tweet_id", "in_reply_to_status_id", F.col("retweeted_status.id").alias("retweeted"))
    named = rows.select("a", F.explode(F.array("in_reply_to_status_id", "retweeted")).alias("tweet_id")).dropna().distinct()
    authors = rows.select("tweet_id", F.col("a").alias("b")).distinct()
    return influence(named.join(authors, "tweet_id")).withColumnRenamed("node", "user_id")


def influential_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by influence: answered and retweeted by accounts that are so themselves."""
    return influential_accounts_of(_tweets(spark, root)).orderBy(F.desc("score"), "user_id")


def related_hashtags_of(tweets: DataFrame) -> DataFrame:
    """Pairs of hashtags on the same rows, and the share of the rows with either that have both."""
    tags = authored(tweets).select(F.array_distinct(F.filter(hashtag_list(), lambda t: t.isNotNull())).alias("tags"))
    uses = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("uses"))
    pairs = (tags.withColumn("tag_a", F.explode("tags")).withColumn("tag_b", F.explode(F.filter("tags", lambda t: t > F.col("tag_a"))))
             .groupBy("tag_a", "tag_b").agg(F.count("*").alias("tweets")))
    both = (pairs.join(uses.toDF("tag_a", "uses_a"), "tag_a").join(uses.toDF("tag_b", "uses_b"), "tag_b"))
    return both.select("tag_a", "tag_b", "tweets", (F.col("tweets") / (F.col("uses_a") + F.col("uses_b") - F.col("tweets"))).alias("overlap"))


def related_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that are used together, with the strength of each pair."""
    return related_hashtags_of(_tweets(spark, root))


RELATED_HASHTAGS_SQL = """
WITH r AS (SELECT row_number() OVER () AS i, list_distinct([h.text FOR h IN entities.hashtags]) AS tags FROM tweets WHERE "user".id IS NOT NULL),
t AS MATERIALIZED (SELECT i, unnest(tags) AS tag FROM r),
u AS (SELECT tag, count(*) AS n FROM t GROUP BY 1),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n FROM t a JOIN t b ON a.i = b.i AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, p.n::BIGINT AS tweets, p.n::DOUBLE / (ua.n + ub.n - p.n)::DOUBLE AS overlap
FROM p JOIN u ua ON ua.tag = tag_a JOIN u ub ON ub.tag = tag_b
"""


def trending_hashtags_of(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Per day the ``n`` hashtags whose count is furthest above a seventh of that of the seven days before."""
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    daily = hashtag_volume_of(tweets).withColumn("previous_week", F.coalesce(F.sum("tweets").over(week), F.lit(0).cast("long")))
    rise = 7 * F.col("tweets") - F.col("previous_week")  # sevenths, so that ties are exact
    ranked = top_n_per_group(daily.filter(rise > 0), "day", [rise.desc(), "hashtag"], n)
    return ranked.select("day", "rank", "hashtag", "tweets", "previous_week")


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten hashtags that rose most on each day against the week before."""
    return trending_hashtags_of(_tweets(spark, root))


TRENDING_HASHTAGS_SQL = f"""
WITH r AS (SELECT CAST({_SQL_TIME} AS DATE) AS day, unnest(list_distinct([h.text FOR h IN entities.hashtags])) AS hashtag
           FROM tweets WHERE "user".id IS NOT NULL),
d AS MATERIALIZED (SELECT day, hashtag, count(*) AS tweets FROM r WHERE day IS NOT NULL AND hashtag IS NOT NULL GROUP BY 1, 2),
w AS (SELECT d.day, d.hashtag, d.tweets, coalesce(sum(p.tweets), 0) AS previous_week
      FROM d LEFT JOIN d p ON p.hashtag = d.hashtag AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY 1, 2, 3)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * tweets - previous_week DESC, hashtag) AS INTEGER) AS rank,
  hashtag, tweets::BIGINT AS tweets, previous_week::BIGINT AS previous_week
FROM w WHERE 7 * tweets > previous_week QUALIFY rank <= 10
"""


def log_audit_of(tweets: DataFrame) -> DataFrame:
    """Per day of the log files, gaps included: records, unusable ones, tweets not seen before and late ones.

    Records whose file name holds no date form a last row with a null ``log_date``, if there are any.
    """
    rows = tweets.select("tweet_id", F.col("user.id").alias("author"), parse_tweet_time("created_at").alias("created"),
                         log_date(F.col("log_file")).alias("log_date"))
    daily = rows.groupBy("log_date").agg(
        F.count("*").alias("records"), F.count_if(F.col("author").isNull() | F.col("created").isNull()).alias("unusable"),
        F.count_if(utc_date("created") < F.col("log_date")).alias("late"))
    new = rows.groupBy("tweet_id").agg(F.min("log_date").alias("log_date")).groupBy("log_date").agg(F.count("*").alias("new_tweets"))
    span = rows.agg(F.min("log_date").alias("a"), F.max("log_date").alias("b")).filter("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("log_date"))
    counts = ["records", "unusable", "new_tweets", "late"]
    parts = [daily.withColumn("new_tweets", F.lit(0)), new.select("log_date", *[F.col(c) if c == "new_tweets" else F.lit(0).alias(c) for c in counts]),
             days.select("log_date", *[F.lit(0).alias(c) for c in counts])]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("log_date").agg(*[F.sum(c).alias(c) for c in counts])


def log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the daily tweet logs: missing days, unusable, re-delivered and late records."""
    return log_audit_of(_tweets(spark, root))


LOG_AUDIT_SQL = f"""
WITH r AS (SELECT tweet_id, "user".id AS author, {_SQL_TIME} AS created,
             TRY_CAST(regexp_extract(log_file, 'statuses\\.log\\.(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.gz', 1) AS DATE) AS log_date FROM tweets),
c AS (SELECT log_date, count(*) AS records, count(*) FILTER (WHERE author IS NULL OR created IS NULL) AS unusable,
        count(*) FILTER (WHERE CAST(created AS DATE) < log_date) AS late FROM r GROUP BY 1),
n AS (SELECT log_date, count(*) AS new_tweets FROM (SELECT tweet_id, min(log_date) AS log_date FROM r GROUP BY 1) GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date FROM r
      UNION SELECT log_date FROM r WHERE log_date IS NULL)
SELECT d.log_date, coalesce(records, 0)::BIGINT AS records, coalesce(unusable, 0)::BIGINT AS unusable,
  coalesce(new_tweets, 0)::BIGINT AS new_tweets, coalesce(late, 0)::BIGINT AS late
FROM d LEFT JOIN c ON c.log_date IS NOT DISTINCT FROM d.log_date LEFT JOIN n ON n.log_date IS NOT DISTINCT FROM d.log_date
"""

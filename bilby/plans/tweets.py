"""Account, language, hashtag and link analyses over the nested tweet log.

Most analyses start from the *authored* rows - records whose ``user.id`` is set, which
leaves out deletion notices - and count every record, re-delivered copies included,
as the stream delivered them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.functions.arrays import pluck
from bilby.functions.numbers import report_value
from bilby.functions.text import url_host
from bilby.functions.times import parse_tweet_time, utc_date
from bilby.operators.aggregates import count_where, describe
from bilby.sources.tables import read_table

# Tags counted by hashtag_tweets, in report order.
TRACKED_TAGS = ("UQ", "Marvel", "MCU")

# Profile-URL rules compared by site_rule_counts: literal, case-sensitive substring tests.
SITE_RULES = ("edu_au", "edu_au_verified", "edu", "edu_au_broad")


def authored(tweets: DataFrame) -> DataFrame:
    """Records with an author id (deletion notices carry no user)."""
    return tweets.filter(F.col("user.id").isNotNull())


def hashtag_list(entities_col: str = "entities") -> F.Column:
    """Hashtag texts in stored order; null when there is no hashtag array."""
    return pluck(F.col(f"{entities_col}.hashtags"), "text")


def url_list(entities_col: str = "entities") -> F.Column:
    """Expanded link URLs in stored order, null elements kept."""
    return pluck(F.col(f"{entities_col}.urls"), "expanded_url")


def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweets")


def _count_desc(df: DataFrame, keys, name: str = "tweets") -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
              .orderBy(F.col(name).desc(), *[F.col(k).asc_nulls_first() for k in keys]))


# --- languages and authors -------------------------------------------------------------

def language_ranking_of(tweets: DataFrame) -> DataFrame:
    return _count_desc(authored(tweets).select("lang"), ["lang"])


def language_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per language across the logs, most first."""
    return language_ranking_of(_tweets(spark, root))


LANGUAGE_RANKING_SQL = """
SELECT lang, count(*)::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL
GROUP BY lang
"""


def author_activity_of(tweets: DataFrame) -> DataFrame:
    return _count_desc(authored(tweets).select(F.col("user.screen_name").alias("screen_name")), ["screen_name"])


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per screen name (case kept; accounts sharing a name count together)."""
    return author_activity_of(_tweets(spark, root))


AUTHOR_ACTIVITY_SQL = """
SELECT "user".screen_name AS screen_name, count(*)::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL
GROUP BY 1
"""


def mean_tweets_per_author_of(tweets: DataFrame) -> DataFrame:
    per = authored(tweets).groupBy(F.col("user.screen_name")).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.count(F.lit(1)).alias("groups"), report_value(F.avg("_n")).alias("mean_tweets"))


def mean_tweets_per_author(spark: SparkSession, root: str) -> DataFrame:
    """Number of screen-name groups and their mean tweet count."""
    return mean_tweets_per_author_of(_tweets(spark, root))


MEAN_TWEETS_PER_AUTHOR_SQL = """
SELECT count(*)::BIGINT AS groups, round_even(avg(n), 6) AS mean_tweets
FROM (SELECT "user".screen_name, count(*) AS n FROM tweets WHERE "user".id IS NOT NULL GROUP BY 1)
"""

ACCOUNT_COUNTERS = ("favourites_count", "followers_count", "friends_count", "statuses_count")


def account_statistics_of(tweets: DataFrame) -> DataFrame:
    rows = authored(tweets).select(*[F.col(f"user.{c}").alias(c) for c in ACCOUNT_COUNTERS])
    out = describe(rows, list(ACCOUNT_COUNTERS))
    return out.select("measure", F.col("n").cast("long"), report_value("mean").alias("mean"),
                      report_value("stddev").alias("stddev"),
                      F.col("min").cast("long"), F.col("max").cast("long"))


def account_statistics(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, sample deviation, min and max of the author counters, weighted per tweet."""
    return account_statistics_of(_tweets(spark, root))


ACCOUNT_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, count("user".{c})::BIGINT AS n, round_even(avg("user".{c}), 6) AS mean,
       round_even(stddev_samp("user".{c}), 6) AS stddev, min("user".{c})::BIGINT AS min, max("user".{c})::BIGINT AS max
FROM tweets WHERE "user".id IS NOT NULL""" for c in ACCOUNT_COUNTERS)


def shared_screen_names_of(tweets: DataFrame) -> DataFrame:
    pairs = (authored(tweets)
             .select(F.col("user.id").alias("uid"), F.col("user.screen_name").alias("screen_name"))
             .filter(F.col("screen_name").isNotNull()))
    return (pairs.groupBy("screen_name").agg(F.count_distinct("uid").alias("ids"))
                 .orderBy(F.col("ids").desc(), F.col("screen_name")))


def shared_screen_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct account ids per screen name, most ids first; names used by two or more
    accounts lead the list."""
    return shared_screen_names_of(_tweets(spark, root))


SHARED_SCREEN_NAMES_SQL = """
SELECT "user".screen_name AS screen_name, count(DISTINCT "user".id)::BIGINT AS ids
FROM tweets WHERE "user".id IS NOT NULL AND "user".screen_name IS NOT NULL
GROUP BY 1
"""

# --- hashtags and links ----------------------------------------------------------------


def hashtag_sets_of(tweets: DataFrame) -> DataFrame:
    rows = authored(tweets).select(hashtag_list().alias("hashtags"))
    return rows.groupBy("hashtags").agg(F.count(F.lit(1)).alias("tweets")).orderBy(F.col("tweets").desc())


def hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per exact hashtag list (order, repeats and case matter)."""
    return hashtag_sets_of(_tweets(spark, root))


HASHTAG_SETS_SQL = """
SELECT [h.text FOR h IN entities.hashtags] AS hashtags, count(*)::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL
GROUP BY 1
"""


def hashtag_tweets_of(tweets: DataFrame, tags=TRACKED_TAGS) -> DataFrame:
    tags_col = hashtag_list()
    conds = {t: F.array_contains(tags_col, F.lit(t)) for t in tags}
    return count_where(authored(tweets), conds, name_col="tag", value_col="tweets")


def hashtag_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying each tracked tag (exact, whole tag), zeros kept."""
    return hashtag_tweets_of(_tweets(spark, root))


HASHTAG_TWEETS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tag, count(*) FILTER (WHERE coalesce(list_contains([h.text FOR h IN entities.hashtags], '{t}'), false))::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL""" for t in TRACKED_TAGS)


def hashtag_volume_of(tweets: DataFrame, grain: str = "day", tag: str | None = None) -> DataFrame:
    """Rows per (UTC period, hashtag); ``grain`` is day, week or month, ``tag`` keeps one tag."""
    day = utc_date(parse_tweet_time("created_at"))
    period = day if grain == "day" else F.to_date(F.date_trunc(grain, day))
    rows = (authored(tweets)
            .select(period.alias("day"), F.array_distinct(hashtag_list()).alias("_tags"))
            .filter(F.col("day").isNotNull()))
    exploded = rows.select("day", F.explode("_tags").alias("hashtag")).filter(F.col("hashtag").isNotNull())
    if tag is not None:
        exploded = exploded.filter(F.col("hashtag") == tag)
    return exploded.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("tweets"))


def hashtag_volume(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per (UTC day, hashtag); a row counts once per distinct tag it carries."""
    return hashtag_volume_of(_tweets(spark, root))


HASHTAG_VOLUME_SQL = """
WITH r AS (
  SELECT CAST(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS DATE) AS day,
         list_distinct([h.text FOR h IN entities.hashtags]) AS tags
  FROM tweets WHERE "user".id IS NOT NULL)
SELECT day, hashtag, count(*)::BIGINT AS tweets
FROM (SELECT day, unnest(tags) AS hashtag FROM r WHERE day IS NOT NULL)
WHERE hashtag IS NOT NULL
GROUP BY 1, 2
"""


def hashtag_authors_of(tweets: DataFrame, tag: str = "Marvel") -> DataFrame:
    rows = authored(tweets).filter(F.coalesce(F.array_contains(hashtag_list(), F.lit(tag)), F.lit(False)))
    return _count_desc(rows.select(F.col("user.name").alias("name")), ["name"])


def hashtag_authors(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per display name among rows tagged Marvel; the row count is the number of names."""
    return hashtag_authors_of(_tweets(spark, root))


HASHTAG_AUTHORS_SQL = """
SELECT "user".name AS name, count(*)::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL
  AND coalesce(list_contains([h.text FOR h IN entities.hashtags], 'Marvel'), false)
GROUP BY 1
"""


def url_sets_of(tweets: DataFrame) -> DataFrame:
    rows = authored(tweets).select(url_list().alias("urls"))
    return rows.groupBy("urls").agg(F.count(F.lit(1)).alias("tweets")).orderBy(F.col("tweets").desc())


def url_sets(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per exact list of expanded link URLs."""
    return url_sets_of(_tweets(spark, root))


URL_SETS_SQL = """
SELECT [u.expanded_url FOR u IN entities.urls] AS urls, count(*)::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL
GROUP BY 1
"""


def domain_ranking_of(tweets: DataFrame) -> DataFrame:
    links = authored(tweets).select(F.explode(url_list()).alias("url")).filter(F.col("url").isNotNull())
    hosts = links.select(url_host("url").alias("host")).filter(F.col("host").isNotNull())
    return _count_desc(hosts, ["host"], name="links")


def domain_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Links per lower-cased host, most first."""
    return domain_ranking_of(_tweets(spark, root))


DOMAIN_RANKING_SQL = r"""
WITH u AS (
  SELECT unnest([x.expanded_url FOR x IN entities.urls]) AS url
  FROM tweets WHERE "user".id IS NOT NULL),
h AS (SELECT lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host
      FROM u WHERE url IS NOT NULL)
SELECT host, count(*)::BIGINT AS links FROM h WHERE host <> '' GROUP BY 1
"""

# --- profile rules ---------------------------------------------------------------------


def _contains(col: str, text: str) -> F.Column:
    return F.coalesce(F.col(col).contains(text), F.lit(False))


def site_rule(rule: str) -> F.Column:
    """Profile-URL rule by name (see SITE_RULES)."""
    url = "user.url"
    verified = F.coalesce(F.col("user.verified"), F.lit(False))
    if rule == "edu_au":
        return _contains(url, "edu.au")
    if rule == "edu_au_verified":
        return _contains(url, "edu.au") & verified
    if rule == "edu":
        return _contains(url, "edu")
    if rule == "edu_au_broad":
        return _contains(url, "edu.au") | (_contains(url, ".edu") & _contains(url, ".au"))
    raise ValueError(f"unknown rule {rule}")


def authors_matching(tweets: DataFrame, cond: F.Column) -> DataFrame:
    """Tweets per display name among authored rows meeting a rule, most first."""
    rows = authored(tweets).filter(cond).select(F.col("user.name").alias("name"))
    return _count_desc(rows, ["name"])


def bio_rule(word: str = "Movie", verified_only: bool = False) -> F.Column:
    cond = _contains("user.description", word)
    if verified_only:
        cond = cond & F.coalesce(F.col("user.verified"), F.lit(False))
    return cond


def authors_by_bio(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per display name where the profile description mentions Movie."""
    return authors_matching(_tweets(spark, root), bio_rule("Movie"))


def authors_by_bio_verified(spark: SparkSession, root: str) -> DataFrame:
    """As authors_by_bio, verified accounts only."""
    return authors_matching(_tweets(spark, root), bio_rule("Movie", verified_only=True))


def authors_by_site_edu_au(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per display name with an Australian academic profile URL."""
    return authors_matching(_tweets(spark, root), site_rule("edu_au"))


def authors_by_site_edu_au_verified(spark: SparkSession, root: str) -> DataFrame:
    """As authors_by_site_edu_au, verified accounts only."""
    return authors_matching(_tweets(spark, root), site_rule("edu_au_verified"))


def authors_by_site_edu(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per display name with any academic ("edu") profile URL."""
    return authors_matching(_tweets(spark, root), site_rule("edu"))


def authors_by_site_edu_au_broad(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per display name whose profile URL holds "edu.au", or both ".edu" and ".au"."""
    return authors_matching(_tweets(spark, root), site_rule("edu_au_broad"))


def _authors_sql(where: str) -> str:
    return f"""
SELECT "user".name AS name, count(*)::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL AND ({where})
GROUP BY 1
"""


_SQL_RULES = {
    "edu_au": "coalesce(contains(\"user\".url, 'edu.au'), false)",
    "edu_au_verified": "coalesce(contains(\"user\".url, 'edu.au'), false) AND coalesce(\"user\".verified, false)",
    "edu": "coalesce(contains(\"user\".url, 'edu'), false)",
    "edu_au_broad": "coalesce(contains(\"user\".url, 'edu.au'), false) OR (coalesce(contains(\"user\".url, '.edu'), false) AND coalesce(contains(\"user\".url, '.au'), false))",
}
AUTHORS_BY_BIO_SQL = _authors_sql("coalesce(contains(\"user\".description, 'Movie'), false)")
AUTHORS_BY_BIO_VERIFIED_SQL = _authors_sql(
    "coalesce(contains(\"user\".description, 'Movie'), false) AND coalesce(\"user\".verified, false)")
AUTHORS_BY_SITE_EDU_AU_SQL = _authors_sql(_SQL_RULES["edu_au"])
AUTHORS_BY_SITE_EDU_AU_VERIFIED_SQL = _authors_sql(_SQL_RULES["edu_au_verified"])
AUTHORS_BY_SITE_EDU_SQL = _authors_sql(_SQL_RULES["edu"])
AUTHORS_BY_SITE_EDU_AU_BROAD_SQL = _authors_sql(_SQL_RULES["edu_au_broad"])


def site_rule_counts_of(tweets: DataFrame) -> DataFrame:
    return count_where(authored(tweets), {r: site_rule(r) for r in SITE_RULES}, name_col="rule", value_col="tweets")


def site_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows matched by each profile-URL rule, computed in one pass."""
    return site_rule_counts_of(_tweets(spark, root))


SITE_RULE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r}' AS rule, count(*) FILTER (WHERE {_SQL_RULES[r]})::BIGINT AS tweets
FROM tweets WHERE "user".id IS NOT NULL""" for r in SITE_RULES)


def approx_distinct_authors_of(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per language (mergeable, fixed memory)."""
    return (authored(tweets).groupBy("lang")
            .agg(F.approx_count_distinct("user.id", rsd).alias("authors"), F.count(F.lit(1)).alias("tweets")))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors and exact tweet count per language."""
    return approx_distinct_authors_of(_tweets(spark, root))


def hashtag_ranking_of(tweets: DataFrame) -> DataFrame:
    tags = authored(tweets).select(F.explode(F.array_distinct(hashtag_list())).alias("hashtag")) \
                           .filter(F.col("hashtag").isNotNull())
    return _count_desc(tags, ["hashtag"])


def hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per individual hashtag (a row counts once per distinct tag), most first."""
    return hashtag_ranking_of(_tweets(spark, root))


HASHTAG_RANKING_SQL = """
SELECT hashtag, count(*)::BIGINT AS tweets
FROM (SELECT unnest(list_distinct([h.text FOR h IN entities.hashtags])) AS hashtag
      FROM tweets WHERE "user".id IS NOT NULL)
WHERE hashtag IS NOT NULL GROUP BY 1
"""

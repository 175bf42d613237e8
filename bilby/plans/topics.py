"""Tournament topic extraction and the analyses over it.

A *topic row* is a tweet record whose text contains, as a literal case-sensitive
substring, at least one phrase with role ``topic`` in the ``phrases`` table. Every
record counts, re-delivered copies included. The phrase and alias tables are small
lookups: they are compiled into literal ``contains`` tests (see
``bilby.operators.lexicon``), so the topic filter and all mention counts run inside
the scan stage, and each report is one aggregation with a tiny final shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bilby.functions.numbers import RATIO_DIGITS, report_value
from bilby.functions.text import contains_all, contains_any
from bilby.functions.times import tweet_hour
from bilby.operators.aggregates import shares
from bilby.operators.joins import broadcast_if_small, left_join_null_safe
from bilby.operators.lexicon import (entities_in, entity_terms, phrase_terms, small_lookup, where_any_phrase,
                                     with_row_key)
from bilby.operators.ranking import stack_labelled, top_n_per_group
from bilby.plans.tweets import hashtag_list
from bilby.session import materialize, scratch_path
from bilby.sources.logs import log_month
from bilby.sources.tables import read_table

# The seven profile and place fields that define an author profile in topic reports.
PROFILE_KEYS = ("name", "description", "verified", "lang", "country", "country_code", "city_name")

TOPIC_SQL_CTE = """topic AS (
  SELECT * FROM tweets t
  WHERE EXISTS (SELECT 1 FROM phrases p WHERE p.role = 'topic' AND contains(t.text, p.phrase)))"""


def topic_rows(tweets: DataFrame, phrases: DataFrame) -> DataFrame:
    """Tweet records about the tournament."""
    return where_any_phrase(tweets, "text", phrases, "topic")


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return topic_rows(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"))


def extract_columns(topic: DataFrame) -> DataFrame:
    """Flat topic rows: author from ``user``, place fields, log month."""
    return topic.select(
        "tweet_id", log_month(F.col("log_file")).alias("log_month"), "created_at",
        F.col("user.id").alias("user_id"), F.col("user.name").alias("name"),
        F.col("user.description").alias("description"), F.col("user.verified").alias("verified"),
        "text", "retweet_count", "favorite_count", "lang",
        F.col("place.country").alias("country"), F.col("place.country_code").alias("country_code"),
        F.col("place.full_name").alias("city_name"))


def topic_extract(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of topic tweets with their log month."""
    return extract_columns(_topic(spark, root))


_EXTRACT_SELECT = """tweet_id, strftime(CAST(regexp_extract(log_file, 'statuses\\.log\\.(\\d{4}-\\d{2}-\\d{2})\\.gz', 1) AS DATE), '%Y-%m') AS log_month,
  created_at, "user".id AS user_id, "user".name AS name, "user".description AS description,
  "user".verified AS verified"""

TOPIC_EXTRACT_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT {_EXTRACT_SELECT}, text, retweet_count, favorite_count, lang,
  place.country AS country, place.country_code AS country_code, place.full_name AS city_name
FROM topic
"""


def tag_list() -> F.Column:
    """Hashtag texts, repeats kept: empty when there are none, null when entities is null."""
    return F.when(F.col("entities").isNull(), F.lit(None)).otherwise(
        F.coalesce(hashtag_list(), F.array().cast("array<string>")))


def extract_tag_columns(topic: DataFrame) -> DataFrame:
    return topic.select(
        "tweet_id", log_month(F.col("log_file")).alias("log_month"), "created_at",
        F.col("user.id").alias("user_id"), F.col("user.name").alias("name"),
        F.col("user.description").alias("description"), F.col("user.verified").alias("verified"),
        "lang", F.col("place.country").alias("country"), F.col("place.country_code").alias("country_code"),
        F.col("place.full_name").alias("city_name"), tag_list().alias("hashtags"))


def topic_extract_tags(spark: SparkSession, root: str) -> DataFrame:
    """Topic rows with their hashtag lists instead of counters."""
    return extract_tag_columns(_topic(spark, root))


_SQL_TAGS = "CASE WHEN entities IS NULL THEN NULL ELSE coalesce([h.text FOR h IN entities.hashtags], []::VARCHAR[]) END"

TOPIC_EXTRACT_TAGS_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT {_EXTRACT_SELECT}, lang, place.country AS country, place.country_code AS country_code,
  place.full_name AS city_name, {_SQL_TAGS} AS hashtags
FROM topic
"""


def topic_authors_of(topic: DataFrame) -> DataFrame:
    flat = extract_columns(topic)
    return (flat.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("tweets"))
                .orderBy(F.col("tweets").desc(), *[F.col(k).asc_nulls_first() for k in PROFILE_KEYS]))


def topic_authors(spark: SparkSession, root: str) -> DataFrame:
    """Topic tweets per author profile and location, busiest first."""
    return topic_authors_of(_topic(spark, root))


TOPIC_AUTHORS_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT "user".name AS name, "user".description AS description, "user".verified AS verified, lang,
  place.country AS country, place.country_code AS country_code, place.full_name AS city_name,
  count(*)::BIGINT AS tweets
FROM topic GROUP BY ALL
"""


def topic_author_tags(spark: SparkSession, root: str) -> DataFrame:
    """Topic tweets per author name, verified flag and exact hashtag list."""
    topic = _topic(spark, root)
    return (topic.select(F.col("user.name").alias("name"), F.col("user.verified").alias("verified"),
                         tag_list().alias("hashtags"))
                 .groupBy("name", "verified", "hashtags").agg(F.count(F.lit(1)).alias("tweets")))


TOPIC_AUTHOR_TAGS_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT "user".name AS name, "user".verified AS verified, {_SQL_TAGS} AS hashtags, count(*)::BIGINT AS tweets
FROM topic GROUP BY ALL
"""


def peak_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Topic tweets per exact created_at text, busiest first."""
    topic = _topic(spark, root)
    return (topic.groupBy("created_at").agg(F.count(F.lit(1)).alias("tweets"))
                 .orderBy(F.col("tweets").desc(), F.col("created_at").asc_nulls_first()))


PEAK_SECONDS_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT created_at, count(*)::BIGINT AS tweets FROM topic GROUP BY 1
"""


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Topic tweets per UTC hour of day; unparsable times form the null hour."""
    topic = _topic(spark, root)
    return (topic.groupBy(tweet_hour("created_at").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("tweets")).orderBy(F.col("tweets").desc()))


HOURLY_VOLUME_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT CAST(hour(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y')) AS INTEGER) AS hour,
  count(*)::BIGINT AS tweets
FROM topic GROUP BY 1
"""


def month_calendar(tweets: DataFrame) -> DataFrame:
    """Every ``YYYY-MM`` from the earliest to the latest log-file month."""
    span = tweets.select(log_month(F.col("log_file")).alias("m")).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    start = F.to_date(F.concat(F.col("lo"), F.lit("-01")))
    end = F.to_date(F.concat(F.col("hi"), F.lit("-01")))
    return span.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("d")) \
               .select(F.date_format("d", "yyyy-MM").alias("month"))


def monthly_volume_of(tweets: DataFrame, phrases: DataFrame) -> DataFrame:
    counts = (topic_rows(tweets, phrases).groupBy(log_month(F.col("log_file")).alias("month"))
              .agg(F.count(F.lit(1)).alias("tweets")))
    return (month_calendar(tweets).join(counts, "month", "left")
            .select("month", F.coalesce("tweets", F.lit(0)).cast("long").alias("tweets")).orderBy("month"))


def monthly_volume_stacked(per_month: dict, months) -> DataFrame:
    """The same table from per-month topic extracts: each month's count is stacked
    under its label, and months of ``months`` without an extract show 0."""
    counted = {m: df.agg(F.count(F.lit(1)).alias("tweets")) for m, df in per_month.items()}
    stacked = stack_labelled(counted, "month") if counted else None
    spark = next(iter(per_month.values())).sparkSession if per_month else None
    cal = spark.createDataFrame([(m,) for m in months], "month string")
    out = cal.join(stacked, "month", "left") if stacked is not None else cal.withColumn("tweets", F.lit(0))
    return out.select("month", F.coalesce("tweets", F.lit(0)).cast("long").alias("tweets")).orderBy("month")


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Topic tweets per log-file month, every month of the log span shown, zeros kept."""
    return monthly_volume_of(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"))


MONTHLY_VOLUME_SQL = f"""
WITH {TOPIC_SQL_CTE},
months AS (SELECT CAST(regexp_extract(log_file, 'statuses\\.log\\.(\\d{{4}}-\\d{{2}})-\\d{{2}}\\.gz', 1) || '-01' AS DATE) AS d FROM tweets),
cal AS (SELECT strftime(unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)), '%Y-%m') AS month FROM months),
c AS (SELECT strftime(CAST(regexp_extract(log_file, 'statuses\\.log\\.(\\d{{4}}-\\d{{2}})-\\d{{2}}\\.gz', 1) || '-01' AS DATE), '%Y-%m') AS month,
             count(*) AS n FROM topic GROUP BY 1)
SELECT cal.month, coalesce(c.n, 0)::BIGINT AS tweets FROM cal LEFT JOIN c USING (month)
"""

# --- team and match mentions -----------------------------------------------------------


def team_mentions(topic: DataFrame, aliases: DataFrame, phrases: DataFrame, by=(),
                  universe: DataFrame | None = None) -> DataFrame:
    """Mentions and rate per team, optionally per group key.

    denominator: topic rows naming any alias of ``universe``, a table like ``aliases``, which
    it is if omitted. mentions: rows naming the team and holding no exclusion phrase, counted
    once per row and team.
    """
    by = list(by)
    universe = aliases if universe is None else universe
    lex, everyone = entity_terms(aliases, "team", "alias"), entity_terms(universe, "team", "alias")
    excl_terms = phrase_terms(phrases, "exclude")
    if lex is None or everyone is None or excl_terms is None:
        return _team_mentions_searched(topic, aliases, phrases, by, universe)
    all_terms = [a for terms in everyone.values() for a in terms]
    excluded = contains_any("text", excl_terms)
    teams = sorted(lex)
    aggs = [F.count_if(contains_any("text", all_terms)).alias("_den")]
    aggs += [F.count_if(~excluded & contains_any("text", lex[t])).alias(f"_m{i}") for i, t in enumerate(teams)]
    one = topic.groupBy(*by).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("team"), F.col(f"_m{i}").alias("mentions"))
                               for i, t in enumerate(teams)]))
    out = one.select(*by, "_den", rows.alias("_r")).select(*by, "_r.team", "_r.mentions", "_den")
    return out.withColumn("rate", F.try_divide(F.col("mentions").cast("double"),
                                               F.when(F.col("_den") > 0, F.col("_den")).cast("double"))).drop("_den")


def _team_mentions_searched(topic, aliases, phrases, by, universe):
    """Same result for lexicons too large to inline."""
    excluded = phrases.filter(F.col("role") == "exclude")
    found = topic.select(*by, entities_in("text", aliases, "team", "alias").alias("_teams"),
                         (F.size(entities_in("text", universe, "team", "alias")) > 0).alias("_any"),
                         (F.size(entities_in("text", excluded, "role", "phrase")) > 0).alias("_excluded"))
    found = materialize(found, "mentions")
    den = found.groupBy(*by).agg(F.count_if("_any").alias("_den"))
    counts = (found.filter(~F.col("_excluded")).select(*by, F.explode("_teams").alias("team"))
              .groupBy(*by, "team").agg(F.count(F.lit(1)).alias("mentions")))
    teams = aliases.select("team").distinct()
    grid = found.select(*by).distinct().crossJoin(teams) if by else teams
    keys = [*by, "team"]
    out = left_join_null_safe(grid, counts, keys).withColumn("mentions", F.coalesce("mentions", F.lit(0)).cast("long"))
    out = left_join_null_safe(out, den, by) if by else out.crossJoin(F.broadcast(den))
    rate = F.try_divide(F.col("mentions").cast("double"), F.when(F.col("_den") > 0, F.col("_den")).cast("double"))
    return out.withColumn("rate", rate).select(*by, "team", "mentions", "rate")


def team_popularity_of(tweets: DataFrame, phrases: DataFrame, aliases: DataFrame,
                       universe: DataFrame | None = None) -> DataFrame:
    topic = topic_rows(tweets, phrases)
    return team_mentions(topic, aliases, phrases, universe=universe).orderBy(F.col("rate").desc_nulls_last(), "team")


def team_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Share of team-mentioning topic tweets naming each team, ranked by rate."""
    return team_popularity_of(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"),
                              read_table(spark, root, "team_aliases"))


_TEAM_FLAGS_SQL = f"""
WITH {TOPIC_SQL_CTE},
f AS (SELECT {{by}} text,
        EXISTS (SELECT 1 FROM phrases p WHERE p.role = 'exclude' AND contains(topic.text, p.phrase)) AS excl,
        EXISTS (SELECT 1 FROM team_aliases a WHERE contains(topic.text, a.alias)) AS anyteam
      FROM topic),
teams AS (SELECT DISTINCT team FROM team_aliases)"""

TEAM_POPULARITY_SQL = _TEAM_FLAGS_SQL.format(by="") + """
SELECT teams.team,
  (SELECT count(*) FROM f WHERE NOT f.excl AND EXISTS (
     SELECT 1 FROM team_aliases a WHERE a.team = teams.team AND contains(f.text, a.alias)))::BIGINT AS mentions,
  (SELECT count(*) FROM f WHERE NOT f.excl AND EXISTS (
     SELECT 1 FROM team_aliases a WHERE a.team = teams.team AND contains(f.text, a.alias)))::DOUBLE
  / nullif((SELECT count(*) FROM f WHERE anyteam), 0)::DOUBLE AS rate
FROM teams
"""


def team_popularity_by_month_of(tweets: DataFrame, phrases: DataFrame, aliases: DataFrame) -> DataFrame:
    topic = topic_rows(tweets, phrases).withColumn("month", log_month(F.col("log_file")))
    return team_mentions(topic, aliases, phrases, by=["month"]).select("month", "team", "mentions", "rate")


def team_popularity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Team popularity per log month, stacked under the month label."""
    return team_popularity_by_month_of(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"),
                                       read_table(spark, root, "team_aliases"))


TEAM_POPULARITY_BY_MONTH_SQL = _TEAM_FLAGS_SQL.format(
    by="strftime(CAST(regexp_extract(log_file, 'statuses\\.log\\.(\\d{4}-\\d{2}-\\d{2})\\.gz', 1) AS DATE), '%Y-%m') AS month,") + """,
months AS (SELECT month, count(*) FILTER (WHERE anyteam) AS den FROM f GROUP BY month),
hits AS (
  SELECT f.month, t.team, count(*) AS m FROM f JOIN teams t ON NOT f.excl AND EXISTS (
    SELECT 1 FROM team_aliases a WHERE a.team = t.team AND contains(f.text, a.alias))
  GROUP BY 1, 2)
SELECT months.month, teams.team, coalesce(hits.m, 0)::BIGINT AS mentions,
  coalesce(hits.m, 0)::DOUBLE / nullif(months.den, 0)::DOUBLE AS rate
FROM months CROSS JOIN teams
LEFT JOIN hits ON hits.month IS NOT DISTINCT FROM months.month AND hits.team = teams.team
"""


def exclusion_effect_of(tweets: DataFrame, phrases: DataFrame, aliases: DataFrame, team: str = "Brazil") -> DataFrame:
    topic = topic_rows(tweets, phrases)
    lex = small_lookup(aliases.filter(F.col("team") == team), ["alias"])
    excl = phrase_terms(phrases, "exclude")
    if lex is None or excl is None:
        named = F.size(entities_in("text", aliases.filter(F.col("team") == team), "team", "alias")) > 0
        excluded = F.size(entities_in("text", phrases.filter(F.col("role") == "exclude"), "role", "phrase")) > 0
        found = topic.select(named.alias("named"), excluded.alias("excluded"))
        return found.agg(F.count_if("named").alias("mentions_all"), F.count_if(F.expr("named and not excluded")).alias("mentions_kept")) \
                    .select(F.lit(team).alias("team"), "mentions_all", "mentions_kept")
    terms = [r[0] for r in lex]
    names = contains_any("text", terms)
    return topic.agg(F.count_if(names).alias("mentions_all"),
                     F.count_if(names & ~contains_any("text", excl)).alias("mentions_kept")) \
                .select(F.lit(team).alias("team"), "mentions_all", "mentions_kept")


def exclusion_effect(spark: SparkSession, root: str) -> DataFrame:
    """Topic tweets naming Brazil before and after removing ambiguous host-country phrases."""
    return exclusion_effect_of(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"),
                               read_table(spark, root, "team_aliases"))


EXCLUSION_EFFECT_SQL = f"""
WITH {TOPIC_SQL_CTE},
b AS (SELECT text,
        EXISTS (SELECT 1 FROM phrases p WHERE p.role = 'exclude' AND contains(topic.text, p.phrase)) AS excl
      FROM topic
      WHERE EXISTS (SELECT 1 FROM team_aliases a WHERE a.team = 'Brazil' AND contains(topic.text, a.alias)))
SELECT 'Brazil' AS team, count(*)::BIGINT AS mentions_all, count(*) FILTER (WHERE NOT excl)::BIGINT AS mentions_kept
FROM b
"""


def pair_popularity_of(tweets: DataFrame, phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    topic = topic_rows(tweets, phrases)
    rows = small_lookup(pairs, ["pair_id", "team_a", "team_b"])
    if rows is None:
        return _pair_popularity_joined(topic, pairs)
    rows = sorted(rows, key=lambda r: r[0])
    names = [contains_all("text", [a, b]) for _, a, b in rows]
    any_pair = reduce(lambda x, y: x | y, names) if names else F.lit(False)
    one = topic.agg(F.count_if(any_pair).alias("_den"), *[F.count_if(c).alias(f"_m{i}") for i, c in enumerate(names)])
    structs = [F.struct(F.lit(pid).cast("long").alias("pair_id"), F.lit(f"{a} VS {b}").alias("label"),
                        F.col(f"_m{i}").alias("mentions")) for i, (pid, a, b) in enumerate(rows)]
    out = one.select("_den", F.explode(F.array(*structs)).alias("_r")).select("_r.*", "_den")
    return out.withColumn("rate", F.try_divide(F.col("mentions").cast("double"),
                                               F.when(F.col("_den") > 0, F.col("_den")).cast("double"))).drop("_den")


def _pair_popularity_joined(topic: DataFrame, pairs: DataFrame) -> DataFrame:
    """Same result for pair tables too large to inline: rows meet the pairs of the teams in their text."""
    names = pairs.select(F.explode(F.array("team_a", "team_b")).alias("name"))
    keyed = with_row_key(topic.select(entities_in("text", names, "name", "name").alias("_names")))
    hits = (keyed.withColumn("team_a", F.explode("_names")).join(pairs.select("pair_id", "team_a", "team_b").distinct(), "team_a")
            .filter(F.array_contains("_names", F.col("team_b"))))
    den = hits.select("_row").distinct().agg(F.count(F.lit(1)).alias("_den"))
    counts = hits.groupBy("pair_id").agg(F.count(F.lit(1)).alias("mentions"))
    out = (pairs.select("pair_id", F.concat_ws(" VS ", "team_a", "team_b").alias("label"))
                .join(counts, "pair_id", "left").crossJoin(F.broadcast(den))
                .withColumn("mentions", F.coalesce("mentions", F.lit(0)).cast("long")))
    rate = F.try_divide(F.col("mentions").cast("double"), F.when(F.col("_den") > 0, F.col("_den")).cast("double"))
    return out.withColumn("rate", rate).select("pair_id", "label", "mentions", "rate")


def pair_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Share of match-mentioning topic tweets naming both teams of each match."""
    return pair_popularity_of(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"),
                              read_table(spark, root, "team_pairs"))


PAIR_POPULARITY_SQL = f"""
WITH {TOPIC_SQL_CTE},
f AS (SELECT text, EXISTS (SELECT 1 FROM team_pairs q WHERE contains(topic.text, q.team_a) AND contains(topic.text, q.team_b)) AS anypair FROM topic),
d AS (SELECT count(*) FILTER (WHERE anypair) AS den FROM f)
SELECT q.pair_id, q.team_a || ' VS ' || q.team_b AS label,
  (SELECT count(*) FROM f WHERE contains(f.text, q.team_a) AND contains(f.text, q.team_b))::BIGINT AS mentions,
  (SELECT count(*) FROM f WHERE contains(f.text, q.team_a) AND contains(f.text, q.team_b))::DOUBLE / nullif(d.den, 0)::DOUBLE AS rate
FROM team_pairs q CROSS JOIN d
"""

# --- language and geotag shares --------------------------------------------------------


def language_share_of(topic: DataFrame) -> DataFrame:
    return shares(topic.select("lang"), "lang")


def language_share(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of topic tweets in each language (null language kept as a group)."""
    return language_share_of(_topic(spark, root))


LANGUAGE_SHARE_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT lang, count(*)::BIGINT AS tweets, count(*)::DOUBLE / sum(count(*)) OVER ()::DOUBLE AS proportion
FROM topic GROUP BY lang
"""


def country_share_of(topic: DataFrame) -> DataFrame:
    return shares(topic.select(F.col("place.country").alias("country")), "country", drop_null=True)


def country_share(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of geotagged topic tweets from each country (localised names kept)."""
    return country_share_of(_topic(spark, root))


COUNTRY_SHARE_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT place.country AS country, count(*)::BIGINT AS tweets,
  count(*)::DOUBLE / sum(count(*)) OVER ()::DOUBLE AS proportion
FROM topic WHERE place.country IS NOT NULL GROUP BY 1
"""


def geotag_propensity_of(topic: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed country share over language share per language group."""
    groups = broadcast_if_small(groups.select("group_name", "lang", "country").distinct())
    cshare = country_share_of(topic).select("country", "proportion")
    lshare = language_share_of(topic).select("lang", F.col("proportion").alias("_lp"))
    country_part = (groups.select("group_name", "country").distinct()
                    .join(cshare, "country", "left")
                    .groupBy("group_name").agg(F.coalesce(F.sum("proportion"), F.lit(0.0)).alias("_cp")))
    lang_part = (groups.select("group_name", "lang").distinct()
                 .join(lshare, "lang", "left")
                 .groupBy("group_name").agg(F.sum("_lp").alias("_lp")))
    return (country_part.join(lang_part, "group_name")
            .select("group_name", report_value(F.try_divide(F.col("_cp"), F.col("_lp")), RATIO_DIGITS).alias("propensity")))


def geotag_propensity(spark: SparkSession, root: str) -> DataFrame:
    """For each language group, how much more or less often its users geotag."""
    return geotag_propensity_of(_topic(spark, root), read_table(spark, root, "geo_groups"))


GEOTAG_PROPENSITY_SQL = f"""
WITH {TOPIC_SQL_CTE},
cs AS (SELECT place.country AS country, count(*)::DOUBLE / sum(count(*)) OVER () AS p
       FROM topic WHERE place.country IS NOT NULL GROUP BY 1),
ls AS (SELECT lang, count(*)::DOUBLE / sum(count(*)) OVER () AS p FROM topic GROUP BY lang),
g AS (SELECT DISTINCT group_name, lang, country FROM geo_groups),
cp AS (SELECT group_name, coalesce(sum(cs.p), 0.0) AS cp
       FROM (SELECT DISTINCT group_name, country FROM g) x LEFT JOIN cs USING (country) GROUP BY 1),
lp AS (SELECT group_name, sum(ls.p) AS lp
       FROM (SELECT DISTINCT group_name, lang FROM g) y LEFT JOIN ls USING (lang) GROUP BY 1)
SELECT group_name, round_even(cp / lp, 9) AS propensity FROM cp JOIN lp USING (group_name)
"""


def top_accounts_of(topic: DataFrame, n: int = 5) -> DataFrame:
    """Busiest author profiles per verified flag; ties broken on the profile keys."""
    counts = (extract_columns(topic).groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("tweets"))
              .filter(F.col("verified").isNotNull()))
    order = [F.col("tweets").desc()] + [F.col(k).asc_nulls_first() for k in PROFILE_KEYS if k != "verified"]
    ranked = top_n_per_group(counts, "verified", order, n)
    return ranked.select("verified", F.col("rank").cast("int"), "name", "description", "tweets")


def top_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Five most active verified and five most active unverified author profiles."""
    return top_accounts_of(_topic(spark, root))


TOP_ACCOUNTS_SQL = f"""
WITH {TOPIC_SQL_CTE},
c AS (SELECT "user".name AS name, "user".description AS description, "user".verified AS verified, lang,
        place.country AS country, place.country_code AS country_code, place.full_name AS city_name, count(*) AS tweets
      FROM topic GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY verified ORDER BY tweets DESC, name ASC NULLS FIRST,
        description ASC NULLS FIRST, lang ASC NULLS FIRST, country ASC NULLS FIRST,
        country_code ASC NULLS FIRST, city_name ASC NULLS FIRST) AS rank
      FROM c WHERE verified IS NOT NULL)
SELECT verified, rank::INTEGER AS rank, name, description, tweets::BIGINT AS tweets FROM r WHERE rank <= 5
"""


def author_lookup_of(topic: DataFrame, name: str = "Movie Night HQ") -> DataFrame:
    return topic.filter(F.col("user.name") == name) \
                .select("tweet_id", F.col("user.description").alias("description"), "text")


def author_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions and texts of every topic tweet by one display name, repeats kept."""
    return author_lookup_of(_topic(spark, root))


AUTHOR_LOOKUP_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT tweet_id, "user".description AS description, text FROM topic WHERE "user".name = 'Movie Night HQ'
"""


def retweet_share_by_language_of(topic: DataFrame) -> DataFrame:
    rt = F.coalesce(F.col("text").startswith("RT @"), F.lit(False))
    return (topic.groupBy("lang").agg(F.count(F.lit(1)).alias("tweets"), F.count_if(rt).alias("retweets"))
                 .withColumn("retweet_share", F.col("retweets") / F.col("tweets")))


def retweet_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language, topic tweets, how many are retweets (text starts "RT @"), and the share."""
    return retweet_share_by_language_of(_topic(spark, root))


RETWEET_SHARE_BY_LANGUAGE_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT lang, count(*)::BIGINT AS tweets, count(*) FILTER (WHERE starts_with(text, 'RT @'))::BIGINT AS retweets,
  (count(*) FILTER (WHERE starts_with(text, 'RT @')))::DOUBLE / count(*)::DOUBLE AS retweet_share
FROM topic GROUP BY lang
"""


def geotag_rate_by_language_of(topic: DataFrame) -> DataFrame:
    tagged = F.col("place.country").isNotNull()
    return (topic.groupBy("lang").agg(F.count(F.lit(1)).alias("tweets"), F.count_if(tagged).alias("geotagged"))
                 .withColumn("geotag_rate", F.col("geotagged") / F.col("tweets")))


def geotag_rate_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language, topic tweets and the share carrying a geotag with a country."""
    return geotag_rate_by_language_of(_topic(spark, root))


GEOTAG_RATE_BY_LANGUAGE_SQL = f"""
WITH {TOPIC_SQL_CTE}
SELECT lang, count(*)::BIGINT AS tweets, count(*) FILTER (WHERE place.country IS NOT NULL)::BIGINT AS geotagged,
  (count(*) FILTER (WHERE place.country IS NOT NULL))::DOUBLE / count(*)::DOUBLE AS geotag_rate
FROM topic GROUP BY lang
"""


def match_share_of_voice_of(tweets: DataFrame, phrases: DataFrame, aliases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per match: topic rows naming either team, and how many name each without an exclusion phrase."""
    excluded = F.size(entities_in("text", phrases.filter(F.col("role") == "exclude"), "role", "phrase")) > 0
    found = materialize(topic_rows(tweets, phrases).select(entities_in("text", aliases, "team", "alias").alias("teams"),
                                                           excluded.alias("excluded")), "named-teams")
    named = found.select(F.explode("teams").alias("team"), "teams", "excluded")
    counts = named.groupBy("team").agg(F.count("*").alias("rows"), F.count_if(~F.col("excluded")).alias("mentions"))
    matches = pairs.select("pair_id", "team_a", "team_b")
    both = (named.withColumnRenamed("team", "team_a").join(matches, "team_a").filter(F.array_contains("teams", F.col("team_b")))
            .groupBy("pair_id").agg(F.count("*").alias("both")))
    sides = matches.join(both, "pair_id", "left")
    for side in "ab":
        sides = sides.join(counts.toDF(f"team_{side}", f"rows_{side}", f"mentions_{side}"), f"team_{side}", "left")
    sides = sides.fillna(0, ["both", "rows_a", "rows_b", "mentions_a", "mentions_b"]).withColumn("universe", F.expr("rows_a + rows_b - both"))
    return sides.select("pair_id", "team_a", "team_b", "universe", "mentions_a", "mentions_b",
                        *[F.try_divide(F.col(f"mentions_{s}").cast("double"), F.col("universe").cast("double")).alias(f"rate_{s}") for s in "ab"])


def match_share_of_voice(spark: SparkSession, root: str) -> DataFrame:
    """How the topic tweets about either side of each match divide between its two teams."""
    return match_share_of_voice_of(*[read_table(spark, root, t) for t in ("tweets", "phrases", "team_aliases", "team_pairs")])


MATCH_SHARE_OF_VOICE_SQL = f"""
WITH {TOPIC_SQL_CTE},
f AS MATERIALIZED (SELECT [a.team FOR a IN (SELECT list(DISTINCT {{'team': team, 'alias': alias}}) FROM team_aliases) IF contains(topic.text, a.alias)] AS teams,
        EXISTS (SELECT 1 FROM phrases p WHERE p.role = 'exclude' AND contains(topic.text, p.phrase)) AS excl FROM topic),
c AS (SELECT pair_id, team_a, team_b,
        count(*) FILTER (WHERE list_contains(teams, team_a) OR list_contains(teams, team_b))::BIGINT AS universe,
        count(*) FILTER (WHERE NOT excl AND list_contains(teams, team_a))::BIGINT AS mentions_a,
        count(*) FILTER (WHERE NOT excl AND list_contains(teams, team_b))::BIGINT AS mentions_b
      FROM team_pairs LEFT JOIN f ON true GROUP BY 1, 2, 3)
SELECT *, mentions_a::DOUBLE / nullif(universe, 0)::DOUBLE AS rate_a, mentions_b::DOUBLE / nullif(universe, 0)::DOUBLE AS rate_b FROM c
"""


def tournament_report_of(tweets: DataFrame, phrases: DataFrame, aliases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Teams, matches, languages, countries, months and top accounts in one table, ranked within each ``report``."""
    topic = materialize(topic_rows(tweets, phrases), "topic")
    top = top_accounts_of(topic)
    none = F.lit(None).cast("double")
    by_tweets = [F.desc("tweets"), F.asc_nulls_first("label")]
    accounts = [(name, top.filter(flag).select(F.col("name").alias("label"), "tweets", none.alias("value"), "rank"), ["rank"])
                for name, flag in (("verified", F.col("verified")), ("unverified", ~F.col("verified")))]
    reports = [("teams", team_mentions(topic, aliases, phrases).select(F.col("team").alias("label"), F.col("mentions").alias("tweets"), "rate"), by_tweets),
               ("matches", pair_popularity_of(topic, phrases, pairs).select("label", F.col("mentions").alias("tweets"), "rate"), by_tweets),
               ("languages", language_share_of(topic).select("lang", "tweets", "proportion"), by_tweets),
               ("countries", country_share_of(topic).select("country", "tweets", "proportion"), by_tweets),
               ("months", monthly_volume_of(tweets, phrases).select("month", "tweets", none), ["label"]), *accounts]
    ranked = []
    for name, rows, order in reports:
        rows = rows.toDF("label", "tweets", "value", *rows.columns[3:]).withColumn("report", F.lit(name))
        ranked.append(rows.select("report", F.row_number().over(Window.partitionBy("report").orderBy(*order)).alias("rank"), "label", "tweets", "value"))
    return reduce(DataFrame.union, ranked)


def tournament_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole tournament report from the raw logs, written as one CSV folder per report and returned."""
    from bilby.sources.files import write_csv

    found = materialize(tournament_report_of(*[read_table(spark, root, t) for t in ("tweets", "phrases", "team_aliases", "team_pairs")]), "report")
    write_csv(found, scratch_path(spark, "tournament-report"), partition_by="report")
    return found


def topic_home_countries_of(tweets: DataFrame, phrases: DataFrame) -> DataFrame:
    """Topic rows by the country on most tweets of their account; null where that is unknown."""
    places = tweets.select(F.col("user.id").alias("author"), F.col("place.country").alias("home")).dropna().groupBy("author", "home").count()
    homes = places.groupBy("author").agg(F.min_by("home", F.struct(-F.col("count"), "home")).alias("home"))
    topic = topic_rows(tweets, phrases).groupBy(F.col("user.id").alias("author")).agg(
        F.count("*").alias("tweets"), F.count("place.country").alias("geotagged"))
    return topic.join(homes, "author", "left").groupBy(F.col("home").alias("country")).agg(
        F.sum("tweets").alias("tweets"), F.sum("geotagged").alias("geotagged"), F.count("author").alias("accounts"))


def topic_home_countries(spark: SparkSession, root: str) -> DataFrame:
    """Where the tournament's audience lives, by the other geotags of each account."""
    return topic_home_countries_of(read_table(spark, root, "tweets"), read_table(spark, root, "phrases"))


TOPIC_HOME_COUNTRIES_SQL = f"""
WITH {TOPIC_SQL_CTE},
c AS (SELECT "user".id AS author, place.country AS country, count(*) AS n FROM tweets WHERE "user".id IS NOT NULL AND place.country IS NOT NULL GROUP BY 1, 2),
h AS (SELECT author, country FROM c QUALIFY row_number() OVER (PARTITION BY author ORDER BY n DESC, country) = 1)
SELECT h.country, count(*)::BIGINT AS tweets, count(place.country)::BIGINT AS geotagged, count(DISTINCT "user".id)::BIGINT AS accounts
FROM topic LEFT JOIN h ON h.author = "user".id GROUP BY 1
"""

"""Each query against its DuckDB reference SQL over the same Parquet tables."""

import pytest

from bilby.plans import case_study, exports, imputation, modelling, network, prep, sales, topics, tweets
from tests.conftest import data_dir
from tests.oracle import compare, duckdb_views

PAIRS = {
    "language_ranking": (tweets.language_ranking, tweets.LANGUAGE_RANKING_SQL),
    "author_activity": (tweets.author_activity, tweets.AUTHOR_ACTIVITY_SQL),
    "mean_tweets_per_author": (tweets.mean_tweets_per_author, tweets.MEAN_TWEETS_PER_AUTHOR_SQL),
    "account_statistics": (tweets.account_statistics, tweets.ACCOUNT_STATISTICS_SQL),
    "shared_screen_names": (tweets.shared_screen_names, tweets.SHARED_SCREEN_NAMES_SQL),
    "hashtag_sets": (tweets.hashtag_sets, tweets.HASHTAG_SETS_SQL),
    "hashtag_tweets": (tweets.hashtag_tweets, tweets.HASHTAG_TWEETS_SQL),
    "hashtag_volume": (tweets.hashtag_volume, tweets.HASHTAG_VOLUME_SQL),
    "hashtag_authors": (tweets.hashtag_authors, tweets.HASHTAG_AUTHORS_SQL),
    "url_sets": (tweets.url_sets, tweets.URL_SETS_SQL),
    "domain_ranking": (tweets.domain_ranking, tweets.DOMAIN_RANKING_SQL),
    "authors_by_bio": (tweets.authors_by_bio, tweets.AUTHORS_BY_BIO_SQL),
    "authors_by_bio_verified": (tweets.authors_by_bio_verified, tweets.AUTHORS_BY_BIO_VERIFIED_SQL),
    "authors_by_site_edu_au": (tweets.authors_by_site_edu_au, tweets.AUTHORS_BY_SITE_EDU_AU_SQL),
    "authors_by_site_edu_au_verified": (tweets.authors_by_site_edu_au_verified,
                                        tweets.AUTHORS_BY_SITE_EDU_AU_VERIFIED_SQL),
    "authors_by_site_edu": (tweets.authors_by_site_edu, tweets.AUTHORS_BY_SITE_EDU_SQL),
    "authors_by_site_edu_au_broad": (tweets.authors_by_site_edu_au_broad, tweets.AUTHORS_BY_SITE_EDU_AU_BROAD_SQL),
    "site_rule_counts": (tweets.site_rule_counts, tweets.SITE_RULE_COUNTS_SQL),
    "hashtag_ranking": (tweets.hashtag_ranking, tweets.HASHTAG_RANKING_SQL),
    "retweet_share_by_language": (topics.retweet_share_by_language, topics.RETWEET_SHARE_BY_LANGUAGE_SQL),
    "geotag_rate_by_language": (topics.geotag_rate_by_language, topics.GEOTAG_RATE_BY_LANGUAGE_SQL),
    "weekly_price_by_city": (sales.weekly_price_by_city, sales.WEEKLY_PRICE_BY_CITY_SQL),
    "topic_extract": (topics.topic_extract, topics.TOPIC_EXTRACT_SQL),
    "topic_extract_tags": (topics.topic_extract_tags, topics.TOPIC_EXTRACT_TAGS_SQL),
    "topic_authors": (topics.topic_authors, topics.TOPIC_AUTHORS_SQL),
    "topic_author_tags": (topics.topic_author_tags, topics.TOPIC_AUTHOR_TAGS_SQL),
    "peak_seconds": (topics.peak_seconds, topics.PEAK_SECONDS_SQL),
    "hourly_volume": (topics.hourly_volume, topics.HOURLY_VOLUME_SQL),
    "monthly_volume": (topics.monthly_volume, topics.MONTHLY_VOLUME_SQL),
    "team_popularity": (topics.team_popularity, topics.TEAM_POPULARITY_SQL),
    "team_popularity_by_month": (topics.team_popularity_by_month, topics.TEAM_POPULARITY_BY_MONTH_SQL),
    "exclusion_effect": (topics.exclusion_effect, topics.EXCLUSION_EFFECT_SQL),
    "pair_popularity": (topics.pair_popularity, topics.PAIR_POPULARITY_SQL),
    "language_share": (topics.language_share, topics.LANGUAGE_SHARE_SQL),
    "country_share": (topics.country_share, topics.COUNTRY_SHARE_SQL),
    "geotag_propensity": (topics.geotag_propensity, topics.GEOTAG_PROPENSITY_SQL),
    "top_accounts": (topics.top_accounts, topics.TOP_ACCOUNTS_SQL),
    "author_lookup": (topics.author_lookup, topics.AUTHOR_LOOKUP_SQL),
    "export_topic_report": (exports.export_topic_report, exports.EXPORT_TOPIC_REPORT_SQL),
    "clean_sales": (sales.clean_sales, sales.CLEAN_SALES_SQL),
    "cardinality_profile": (sales.cardinality_profile, sales.CARDINALITY_PROFILE_SQL),
    "profile_columns": (sales.profile_columns, sales.PROFILE_COLUMNS_SQL),
    "numeric_summary": (sales.numeric_summary_query, sales.NUMERIC_SUMMARY_SQL),
    "box_stats": (sales.box_stats_query, sales.BOX_STATS_SQL),
    "price_threshold_counts": (sales.price_threshold_counts, sales.PRICE_THRESHOLD_COUNTS_SQL),
    "pairwise_profile": (sales.pairwise_profile, sales.PAIRWISE_PROFILE_SQL),
    "before_after": (sales.before_after, sales.BEFORE_AFTER_SQL),
    "price_series": (sales.price_series, sales.PRICE_SERIES_SQL),
    "weekly_price": (sales.weekly_price, sales.WEEKLY_PRICE_SQL),
    "monthly_price_by_city": (sales.monthly_price_by_city, sales.MONTHLY_PRICE_BY_CITY_SQL),
    "monthly_price_by_area": (sales.monthly_price_by_area, sales.MONTHLY_PRICE_BY_AREA_SQL),
    "drill_down_price": (sales.drill_down_price, sales.DRILL_DOWN_PRICE_SQL),
    "median_price_by_city": (sales.median_price_by_city, sales.MEDIAN_PRICE_BY_CITY_SQL),
    "location_value_totals": (sales.location_value_totals, sales.LOCATION_VALUE_TOTALS_SQL),
    "sale_density": (sales.sale_density, sales.SALE_DENSITY_SQL),
    "price_by_bedrooms": (sales.price_by_bedrooms, sales.PRICE_BY_BEDROOMS_SQL),
    "price_by_bedrooms_faceted": (sales.price_by_bedrooms_faceted, sales.PRICE_BY_BEDROOMS_FACETED_SQL),
    "label_encode_types": (prep.label_encode_types, prep.LABEL_ENCODE_TYPES_SQL),
    "one_hot_sales": (prep.one_hot_sales, prep.ONE_HOT_SALES_SQL),
    "distance_features": (prep.distance_features, prep.DISTANCE_FEATURES_SQL),
    "standardize_features": (prep.standardize_features, prep.STANDARDIZE_FEATURES_SQL),
    "min_max_features": (prep.min_max_features, prep.MIN_MAX_FEATURES_SQL),
    "row_index": (prep.row_index, prep.ROW_INDEX_SQL),
    "contiguous_folds": (prep.contiguous_folds, prep.CONTIGUOUS_FOLDS_SQL),
    "shuffled_folds": (prep.shuffled_folds, prep.SHUFFLED_FOLDS_SQL),
    "sample_sales": (prep.sample_sales, prep.SAMPLE_SALES_SQL),
    "knn_neighbours": (imputation.knn_neighbours, imputation.KNN_NEIGHBOURS_SQL),
    "impute_prices": (imputation.impute_prices, imputation.IMPUTE_PRICES_SQL),
    "sample_sales_exact": (prep.sample_sales_exact, prep.SAMPLE_SALES_EXACT_SQL),
    "stalled_markets": (sales.stalled_markets, sales.STALLED_MARKETS_SQL),
    "weekly_price_and_cases": (sales.weekly_price_and_cases, sales.WEEKLY_PRICE_AND_CASES_SQL),
    "local_price_outliers": (sales.local_price_outliers, sales.LOCAL_PRICE_OUTLIERS_SQL),
    "encode_model_table": (modelling.encode_model_table, modelling.ENCODE_MODEL_TABLE_SQL),
    "author_profiles": (network.author_profiles, network.AUTHOR_PROFILES_SQL),
    "retweet_reach": (network.retweet_reach, network.RETWEET_REACH_SQL),
    "related_hashtags": (network.related_hashtags, network.RELATED_HASHTAGS_SQL),
    "trending_hashtags": (network.trending_hashtags, network.TRENDING_HASHTAGS_SQL),
    "log_audit": (network.log_audit, network.LOG_AUDIT_SQL),
    "match_share_of_voice": (topics.match_share_of_voice, topics.MATCH_SHARE_OF_VOICE_SQL),
    "topic_home_countries": (topics.topic_home_countries, topics.TOPIC_HOME_COUNTRIES_SQL),
    "like_for_like_prices": (case_study.like_for_like_prices, case_study.LIKE_FOR_LIKE_PRICES_SQL),
    "case_price_delay": (case_study.case_price_delay, case_study.CASE_PRICE_DELAY_SQL),
    "attach_cases": (modelling.attach_cases, modelling.ATTACH_CASES_SQL),
    "train_test_split": (modelling.train_test_split, modelling.TRAIN_TEST_SPLIT_SQL),
    "validation_split": (modelling.validation_split, modelling.VALIDATION_SPLIT_SQL),
}

_CONS = {}


def _con(name):
    if name not in _CONS:
        _CONS[name] = duckdb_views(data_dir(name))
    return _CONS[name]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(PAIRS))
def test_matches_reference_sql(spark, query, dataset):
    fn, sql = PAIRS[query]
    compare(fn(spark, data_dir(dataset)), _con(dataset), sql)

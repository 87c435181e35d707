"""Test each query expressible in SQL against its reference SQL on edge-case data."""

import pytest

from dwellscope.jobs import facilities, recommendations
from dwellscope.plans import (
    browsing,
    browsing_sql,
    cleaning,
    cleaning_sql,
    coverage,
    coverage_sql,
    encodings,
    encodings_sql,
    exchange,
    exchange_sql,
    features,
    features_sql,
    lookalikes,
    lookalikes_sql,
    lookups,
    lookups_sql,
    maps,
    maps_sql,
    preferences,
    preferences_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    recommender,
    recommender_sql,
    rules,
    rules_sql,
)
from dwellscope.streaming import requests, scoring, totals
from tests.comparison import assert_same_rows, assert_scalable_plan, run_sql

SQL = {
    facilities.hospital_coverage_by_area: coverage_sql.RANKED_AREA_COVERAGE,
    coverage.hospital_coverage_flags: coverage_sql.COVERAGE_FLAGS,
    totals.hospital_coverage_stream: coverage_sql.AREA_COVERAGE,
    coverage.uncovered_listings: coverage_sql.UNCOVERED_LISTINGS,
    coverage.uncovered_share: coverage_sql.UNCOVERED_SHARE,
    coverage.uncovered_town_population: coverage_sql.UNCOVERED_RESIDENTS,
    coverage.amenity_coverage_by_area: coverage_sql.AMENITY_COVERAGE,
    cleaning.clean_listing_categories: cleaning_sql.NORMAL_CATEGORIES,
    cleaning.apply_address_fixes: cleaning_sql.FIXED_LOCATIONS,
    cleaning.fit_imputation_lookups: cleaning_sql.IMPUTATION_LOOKUPS,
    cleaning.clean_listings: cleaning_sql.CLEAN_LISTINGS,
    quality.validate_listings: quality_sql.LISTING_PROBLEMS,
    quality.distinct_adverts: quality_sql.DISTINCT_ADVERTS,
    lookups.fit_group_lookups: lookups_sql.GROUP_LOOKUPS,
    totals.group_lookups_stream: lookups_sql.DISTRICT_MEANS,
    lookups.fit_area_lookups: lookups_sql.AREA_LOOKUPS,
    scoring.scoring_features_stream: features_sql.FROZEN_SCORING_FEATURES,
    features.min_station_distance: features_sql.STATION_DISTANCES,
    encodings.aligned_feature_vectors: encodings_sql.ALIGNED_VECTORS,
    encodings.one_hot_categories: encodings_sql.ONE_HOT_CATEGORIES,
    encodings.factorize_categories: encodings_sql.CATEGORY_CODES,
    encodings.price_information_raw: encodings_sql.RAW_PRICE_MUTUAL_INFORMATION,
    encodings.price_information_features: encodings_sql.FEATURE_PRICE_MUTUAL_INFORMATION,
    profiles.listing_table_info: profiles_sql.TABLE_INFO,
    profiles.missing_values_report: profiles_sql.MISSING_VALUES,
    profiles.describe_listings: profiles_sql.COLUMN_SUMMARIES,
    profiles.listing_box_stats: profiles_sql.BOX_STATS,
    profiles.category_value_counts: profiles_sql.VALUE_COUNTS,
    exchange.listings_csv_round_trip: exchange_sql.EXPORTED_LISTINGS,
    maps.project_listing_points: maps_sql.PROJECTED_POINTS,
    maps.listing_density_grid: maps_sql.DENSITY_GRID,
    browsing.browsing_history: browsing_sql.BROWSING_HISTORY,
    totals.browsing_history_stream: browsing_sql.BROWSING_HISTORY,
    preferences.listing_bands: preferences_sql.LISTING_BANDS,
    preferences.resolve_request_stations: preferences_sql.REQUEST_STATIONS,
    preferences.preference_vectors: preferences_sql.PREFERENCE_VECTORS,
    preferences.preference_matches: preferences_sql.PREFERENCE_MATCHES,
    requests.preference_matches_stream: preferences_sql.MATCHES_FOR_KNOWN_STATIONS,
    preferences.similar_listings_cosine: preferences_sql.SIMILAR_LISTINGS,
    recommender.history_matches: recommender_sql.HISTORY_MATCHES,
    lookalikes.nearest_listings_search: lookalikes_sql.NEAREST_PRICED_LISTINGS,
    lookalikes.listing_neighbour_graph: lookalikes_sql.NEIGHBOUR_GRAPH,
    lookalikes.history_neighbours: lookalikes_sql.VISITED_NEIGHBOURS,
    rules.listing_tokens: rules_sql.LISTING_TOKENS,
    rules.frequent_itemsets: rules_sql.FREQUENT_ITEMSETS,
    rules.association_rules: rules_sql.ASSOCIATION_RULES,
    rules.matched_rules: rules_sql.TRIGGERED_RULES,
    recommendations.rule_recommendations: rules_sql.RULE_RECOMMENDATIONS,
}

# Together, these queries cover every operator whose plan depends on input size.
SIZE_DEPENDENT = [
    lookups.fit_group_lookups,
    encodings.factorize_categories,
    profiles.category_value_counts,
    profiles.listing_box_stats,
    coverage.amenity_coverage_by_area,
    lookalikes.history_neighbours,
    recommender.history_matches,
    totals.group_lookups_stream,
]


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, query):
    expected = run_sql(SQL[query], odd_dir)
    assert len(expected) > 0
    result_df = query(spark, odd_dir)
    assert_scalable_plan(result_df)
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=lambda query: query.__name__)
def test_large_input_plan_matches_reference_sql(spark, odd_dir, as_if_large, query):
    assert_same_rows(query(spark, odd_dir).toArrow(), run_sql(SQL[query], odd_dir))

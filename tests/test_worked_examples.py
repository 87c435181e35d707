"""Test the listing queries' business rules on small inputs with hand-computed results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from dwellscope.jobs.recommendations import rule_recommendations
from dwellscope.plans import cleaning, encodings, lookups, preferences, quality, rules
from dwellscope.sources.schemas import INPUT_SCHEMAS

LEASE = "99-year leasehold"


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Omitted tables are empty and omitted columns are null."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        for name, schema in INPUT_SCHEMAS.items():
            table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
            pq.write_table(table, tmp_path / f"{name}.parquet")
        result_df = query(spark, str(tmp_path))
        return sorted(map(tuple, result_df.select(*columns or ["*"]).collect()))

    return run_query


def test_imputation_runs_after_category_cleaning_and_before_address_fixes(run):
    listings = rows(
        "listing_id address property_type tenure built_year num_beds total_num_units subzone",
        (1, "a", "Condo", "freehold", 1990, 2, 10, "bay"),
        (2, "a", " condo", "999-year leasehold", 2000, 3, 30, "bay"),
        (3, "a", "CONDO", None, None, math.nan, None, "bay"),
        (4, "fixed", "condo", LEASE, None, None, None, None),
        (5, "a", "hdb", "freehold", 1980, 4, None, "hill"),
        (6, "a", "HDB 4 rooms", None, None, None, None, "hill"),
        (7, "a", "castle", None, None, None, None, "moor"),
    )
    columns = [
        "listing_id",
        "tenure",
        "built_year",
        "num_beds",
        "total_num_units",
        "subzone",
    ]
    fixes = rows("address subzone", ("fixed", "bay"))
    assert run(
        cleaning.clean_listings, *columns, listings=listings, address_fixes=fixes
    ) == [
        (1, "freehold", 1990, 2, 10, "bay"),
        (2, "freehold", 2000, 3, 30, "bay"),
        (3, "freehold", 1995, 2.5, 20, "bay"),
        (4, LEASE, 2022, 2.5, 20, "bay"),
        (5, "freehold", 1980, 4, 20, "hill"),
        (6, LEASE, 1980, 4, 20, "hill"),
        (7, None, 2022, None, 20, "moor"),
    ]


def test_address_fix_updates_location_only_with_both_coordinates(run):
    listings = rows(
        "listing_id address lat lng subzone planning_area",
        (1, "whole", 1, 2, "own", None),
        (2, "half", 1, 2, "", "own"),
        (3, "Whole", 1, 2, None, None),
        (4, None, None, 2, None, None),
    )
    fixes = rows(
        "address lat lng subzone planning_area",
        ("whole", 5, 6, "bay", "north"),
        ("half", 5, math.nan, "bay", "north"),
        ("unused", 5, 6, "bay", "north"),
    )
    assert run(
        cleaning.apply_address_fixes, listings=listings, address_fixes=fixes
    ) == [
        (1, 5, 6, "own", "north", True),
        (2, 1, 2, "", "own", False),
        (3, 1, 2, None, None, False),
        (4, None, 2, None, None, False),
    ]


def test_imputation_fits_modes_and_medians_before_address_fixes(run):
    listings = rows(
        "listing_id address property_type tenure num_beds num_baths built_year subzone",
        (1, "a", "Condo", "freehold", 1, None, 1990, "bay"),
        (2, "a", "condo", "103-year leasehold", 2, None, 1991, "bay"),
        (3, "fixed", "condo", None, 9, math.inf, 2020, None),
        (4, "a", None, "freehold", 5, 5, None, "Bay"),
    )
    fixes = rows("address subzone", ("fixed", "bay"))
    assert run(
        cleaning.fit_imputation_lookups, listings=listings, address_fixes=fixes
    ) == [
        ("built_year", "bay", None, 1990.5, 2),
        ("num_beds", "condo", None, 2, 3),
        ("tenure", "condo", LEASE, None, 2),
    ]


def test_group_statistics_count_corrected_rows_and_invalid_prices(run):
    listings = rows(
        "listing_id address property_type subzone price size_sqft",
        (1, "a", "Condo", "bay", -1, 100),
        (2, "a", "condo ", "bay", 4, None),
        (3, "fixed", None, None, 30, 201),
        (4, "a", None, "Bay", math.nan, None),
    )
    fixes = rows("address subzone planning_area", ("fixed", "bay", "north"))
    assert run(lookups.fit_group_lookups, listings=listings, address_fixes=fixes) == [
        ("planning_area", "north", 1, 30, 30, 201, 201),
        ("property_type", "condo", 2, 1.5, 1.5, 100, 100),
        ("subzone", "Bay", 1, None, None, None, None),
        ("subzone", "bay", 3, 11, 4, 150.5, 150.5),
    ]


def test_area_density_is_ratio_of_sums_and_mall_count_is_null_without_malls(run):
    subzones = rows(
        "name planning_area population area_size",
        ("a", "north", 90, 1),
        ("b", "north", 0, 3),
        ("c", "north", None, 5),
        ("d", "reef", 7, 0),
    )
    amenities = rows(
        "amenity_id kind planning_area",
        (1, "mall", "north"),
        (2, "mall", "north"),
        (3, "mall", "south"),
        (4, "mrt", "reef"),
        (5, "mall", None),
    )
    assert run(lookups.fit_area_lookups, subzones=subzones, amenities=amenities) == [
        ("north", 10, 2),
        ("reef", None, None),
        ("south", None, 1),
    ]


def test_validation_reports_all_errors_per_listing(run):
    valid_listing = {
        "property_type": "condo",
        "size_sqft": 9,
        "price": 9,
        "lat": 1,
        "lng": 180,
    }
    overrides = [
        {"tenure": "946-year leasehold", "num_beds": 0},
        {"property_type": None, "tenure": "Freehold"},
        {"size_sqft": 0, "tenure": "1 year"},
        {"num_beds": 0, "num_baths": 0},
        {"price": math.nan},
        {"lat": 90},
        {"lat": 90, "address": "fixed"},
    ]
    listings = [
        valid_listing | override | {"listing_id": i}
        for i, override in enumerate(overrides)
    ]
    fixes = rows("address lat lng", ("fixed", 1, 2))
    tables = {
        "listings": listings,
        "unpriced_listings": listings[4:],
        "address_fixes": fixes,
    }
    assert run(quality.validate_listings, **tables) == [
        ("listings", 1, "no_property_type"),
        ("listings", 1, "unknown_tenure"),
        ("listings", 2, "bad_size"),
        ("listings", 3, "no_rooms"),
        ("listings", 4, "bad_price"),
        ("listings", 5, "bad_point"),
        ("unpriced_listings", 5, "bad_point"),
    ]


def test_advert_deduplication_ignores_id_and_url(run):
    listings = rows(
        "listing_id property_details_url address price furnishing num_beds",
        (9, "x", "a", 5, None, None),
        (2, "y", "a", 5, None, math.nan),
        (3, "x", "a", 5.01, None, None),
        (4, "x", "a", 5, "", None),
        (5, "x", "A", 5, None, None),
    )
    assert run(quality.distinct_adverts, listings=listings) == [
        (2, 2, "a", 5),
        (3, 1, "a", 5.01),
        (4, 1, "a", 5),
        (5, 1, "A", 5),
    ]


def test_station_matching_ignores_case_but_not_whitespace_or_accents(run):
    amenities = rows(
        "amenity_id kind name lat lng",
        (1, "mrt", "Quay", None, 2),
        (2, "lrt", "QUAY", 3, 4),
        (3, "mrt", "Quay", 5, 6),
        (4, "mall", "Arcade", 1, 2),
        (5, "mrt", "Été", 7, 8),
    )
    station_names = ["quay", " quay", "arcade", "ÉTÉ", "ete", None]
    requests = 2 * rows("request_id station_name", *enumerate(station_names))
    unmatched = ("unknown_station", None, None, None)
    tables = {"amenities": amenities, "search_requests": requests}
    assert run(preferences.resolve_request_stations, **tables) == [
        (0, "ok", 2, 3, 4),
        (1, *unmatched),
        (2, *unmatched),
        (3, "ok", 5, 7, 8),
        (4, *unmatched),
        (5, *unmatched),
    ]


def test_tokens_use_right_closed_bins_and_integer_values(run):
    listings = rows(
        "listing_id size_sqft num_beds num_baths",
        (1, 200, 1, 1),
        (2, 351, 2.5, 1),
        (3, 2901, 1, 0),
        (4, None, None, None),
    )
    assert run(rules.listing_tokens, listings=listings) == [
        (
            1,
            [
                "size_per_room_binned_str_1",
                "num_baths_1",
                "num_beds_1",
                "size_sqft_200",
            ],
        ),
        (
            2,
            [
                "size_per_room_binned_str_2",
                "num_baths_1",
                "num_beds_2",
                "size_sqft_351",
            ],
        ),
        (3, ["num_baths_0", "num_beds_1", "size_sqft_2901"]),
        (4, []),
    ]


def test_category_codes_are_ordered_by_min_listing_id(run):
    addresses = {5: "a", 4: "", 3: None, 2: "b", 6: "b", 7: "B"}
    listings = rows("listing_id address", *addresses.items())
    actual = run(
        encodings.factorize_categories, "listing_id", "address_code", listings=listings
    )
    assert actual == [(2, 0), (3, -1), (4, 1), (5, 2), (6, 0), (7, 3)]


# Listings 2 to 5 share three tokens, and listing 1 has one of them. No other token is frequent.
RULE_TABLES = {
    "listings": rows(
        "listing_id num_beds num_baths size_sqft",
        (1, 1, None, None),
        *((n, 1, 2, 9000) for n in range(2, 6)),
        *((n, None, None, n) for n in range(6, 13)),
    ),
    "listing_views": rows(
        "user_id listing_id", (7, 1), (7, 1), (8, 1), (8, 5), (9, 6), (None, 4), (9, 99)
    ),
}


def test_any_antecedent_token_triggers_rule(run):
    actual = run(rules.matched_rules, **RULE_TABLES)
    lift = pytest.approx(2.4)
    assert [row[1:] for row in actual if row[0] == 7] == [
        ("num_baths_2,num_beds_1", "size_sqft_9000", 1, 3, 1),
        ("num_beds_1", "num_baths_2", 0.8, lift, 1),
        ("num_beds_1", "size_sqft_9000", 0.8, lift, 1),
        ("num_beds_1,size_sqft_9000", "num_baths_2", 1, 3, 1),
    ]
    assert sorted(row[-1] for row in actual if row[0] == 8) == [1] * 5 + [2] * 4
    assert len(actual) == 13


def test_rules_recommend_first_listings_containing_all_rule_tokens(run):
    assert run(rule_recommendations, **RULE_TABLES) == [
        (viewed_id, rank, rank + 1) for viewed_id in (1, 4, 5) for rank in (1, 2, 3)
    ]

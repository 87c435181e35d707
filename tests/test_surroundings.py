"""Test each listing's nearest amenities and facilities against a brute-force search."""

import numpy as np
import pytest
from dwellscope.plans import surroundings
from dwellscope.plans.directory import geocode_entries
from dwellscope.plans.shared_sql import ALL_LISTINGS, with_address_fixes
from dwellscope.sources.batch_table import BatchTable
from tests.comparison import run_sql
from tests.site_finders import make_amenity_finder, make_nearest_site_finder


@pytest.fixture(scope="module")
def points(odd_dir) -> dict[tuple[str, int], tuple]:
    rows = run_sql(f"FROM {with_address_fixes(ALL_LISTINGS)}", odd_dir).to_pylist()
    return {
        (row["source"], row["listing_id"]): (row["lat"], row["lng"]) for row in rows
    }


def test_distance_summary(spark, odd_dir, odd_tables, points):
    find_nearest = make_amenity_finder(odd_tables, "mall")
    distances = [
        find_nearest(point)[0]
        for (source, _), point in points.items()
        if source == "listings"
    ]
    expected_metres = [
        distance.expected for distance in distances if distance is not None
    ]
    summary_df = surroundings.amenity_distance_summary(spark, odd_dir)
    row = summary_df.where("column_name = 'dist_meters_to_nearest_mall'").first()
    assert (row.value_count, row.p50) == (
        len(expected_metres),
        pytest.approx(np.median(expected_metres)),
    )


def test_nearest_directory_facility(spark, odd_dir, odd_tables, points):
    entries_df = geocode_entries(
        odd_tables["directory_pages"], odd_tables["geocoder_responses"]
    )
    find_nearest = make_nearest_site_finder(
        entries_df.orderBy("name").collect(), "name"
    )
    expected = [
        (key, *find_nearest(point)[::-1])
        for (source, key), point in points.items()
        if source == "listings"
    ]
    result_df = surroundings.nearest_directory_facility(spark, odd_dir)
    assert sorted(result_df.collect()) == sorted(expected)


def test_incremental_station_refresh_matches_full_rebuild(
    spark, odd_dir, odd_tables, points
):
    find_nearest = make_amenity_finder(odd_tables, "mrt", "code")
    raw_points = {
        ("listings", row.listing_id): (row.lat, row.lng)
        for row in odd_tables["listings"].collect()
    }
    actions = {
        key: "kept" if raw_points[key] == points[key] else "updated"
        for key in raw_points
    }
    expected = [
        (*key, *find_nearest(points[key])[::-1], actions.get(key, "inserted"))
        for key in sorted(points)
    ]
    assert "updated" in actions.values()
    assert (
        sorted(surroundings.nearest_station_refresh(spark, odd_dir).collect())
        == expected
    )


def test_refresh_writes_only_new_and_changed_rows(spark, odd_tables, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        surroundings.STATION_TABLE_SCHEMA,
        surroundings.STATION_TABLE_KEY,
    )
    initial_rows = [("a", 1, 1.3, 163.7), ("a", 2, 1.3, 163.8), ("a", 3, None, None)]
    updated_rows = [
        initial_rows[0],
        ("a", 2, 1.4, 163.9),
        initial_rows[2],
        ("b", 1, 1.3, 163.7),
    ]
    for rows in (initial_rows, updated_rows, updated_rows):
        listings_df = spark.createDataFrame(
            rows, "source string, listing_id long, lat double, lng double"
        )
        surroundings.refresh_stations(table, listings_df, odd_tables["amenities"])
    assert [spark.read.parquet(f"{tmp_path}/batch={n}").count() for n in range(3)] == [
        3,
        2,
        0,
    ]
    actions = [row.action for row in sorted(table.read().collect())]
    assert actions == ["kept", "updated", "kept", "inserted"]

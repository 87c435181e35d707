"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col, lit, signum

from dwellscope.functions import bands, categories, geo, numbers


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on ``value`` against ``{input: expected}`` cases."""

    def check_cases(expression, data_type: str, cases: dict) -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert [row[0] for row in df.select(expression).collect()] == list(
            cases.values()
        )

    return check_cases


def test_normalize_property_type(check):
    cases = {
        "HDB 4 Rooms": "hdb",
        "hdb 4 room": "hdb 4 room",
        "hdb 4 room\t": "hdb",
        "hdb 4 room\n": "hdb 4 room",
        "hdb 4 room\r": "hdb",
        "12 rooms": "1",
        "\u00a0Land Only\u3000": "landed",
        "Shophouse / shophouse": "walk-up / walk-up",
        "İKİZ ΟΙΚΟΣ": "İKİZ ΟΙΚΟΣ".lower(),
        " ": "",
        None: None,
    }
    check(categories.normalize_property_type("value"), "string", cases)


def test_normalize_tenure(check):
    cases = {
        "103-year leasehold": "99-year leasehold",
        "999-year leasehold": "freehold",
        "99-year leasehold": "99-year leasehold",
        "99-year leasehold ": "freehold",
        "Freehold": "Freehold",
        None: None,
    }
    check(categories.normalize_tenure("value"), "string", cases)


def test_band_upper_bounds_are_inclusive(check):
    cases = {
        0.0: None,
        300_000.0: "Below 300K",
        300_001.0: "300K-500K",
        9e9: "Above 900K",
        None: None,
    }
    check(bands.PRICE_BANDS.of("value"), "double", cases)


def test_sales_types(check):
    check(
        bands.sales_type("value", 2022),
        "int",
        {2022: "Resale", 2023: "New", None: "Resale"},
    )


def test_lease_bands_apply_only_to_hdb_flats(check):
    cases = {
        1923: None,
        1983: "Below 60",
        1984: "60-70",
        2022: "90-99",
        2023: "Non-HDB",
        None: None,
    }
    check(bands.lease_band(lit("hdb"), "value", 2022), "int", cases)
    non_hdb_cases = {"hdb executive": "Non-HDB", None: "Non-HDB"}
    check(bands.lease_band("value", lit(None), 2022), "string", non_hdb_cases)


def test_parse_decimal(check):
    invalid_cases = dict.fromkeys(
        ["Not Found", "", "NaN", "Infinity", "1.5f", "0x1p3", "1e999", None]
    )
    check(
        numbers.parse_decimal("value"),
        "string",
        {" 1.5 ": 1.5, "-.5": -0.5, **invalid_cases},
    )


def test_parse_kilometres(check):
    invalid_cases = dict.fromkeys(["no route", "", "-1", "1.", "1e3", "1\n", None])
    check(
        numbers.parse_kilometres("value"),
        "string",
        {"2.5 km": 2.5, "10km": 10.0, **invalid_cases},
    )


def test_percentage_rounds_half_to_even(check):
    check(
        numbers.percentage("value", lit(800), 2), "int", {1: 0.12, 3: 0.38, 800: 100.0}
    )
    check(numbers.percentage(lit(1), "value", 2), "int", {0: None})


def test_mean_ignores_nulls(check):
    mean = numbers.mean_ignoring_nulls([col("value")[0], col("value")[1]])
    check(
        mean, "array<double>", {(1.0, 2.0): 1.5, (None, 2.0): 2.0, (None, None): None}
    )


def test_is_valid_coordinate(check):
    cases = {89.9: True, 90.0: False, math.nan: False, None: False}
    check(geo.is_valid_coordinate("value", lit(180.0)), "double", cases)


def test_mercator_preserves_latitude_sign(check):
    check(signum(geo.mercator_y("value")), "double", {0.0: 0, 1e-300: 1, -1e-300: -1})


def test_mercator_round_trip(check):
    cases = {lat: pytest.approx(lat, abs=1e-12) for lat in (-89.999, -41.5, 1.35, 60.0)}
    check(geo.mercator_lat(geo.mercator_y("value")), "double", cases)

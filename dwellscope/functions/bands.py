"""Bucketing for the search form filters: sale type, price, size and remaining lease."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from dwellscope.functions.categories import (
    FREEHOLD,
    LEASE_YEARS,
    LEASEHOLD,
    PUBLIC_FLAT,
)
from dwellscope.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled ranges, each with an exclusive lower and inclusive upper bound."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def of(self, value: ColumnOrName) -> Column:
        """Return the band label for ``value``, or null if it is null or out of range."""
        value = as_column(value)
        band = when(value <= self.edges[0], None)
        for upper_edge, label in zip(self.edges[1:], self.labels, strict=True):
            band = band.when(value <= upper_edge, label)
        return band


# Options available to buyers on the search form.
RESALE, NEW = SALES_TYPES = ("Resale", "New")
PRICE_BANDS = Bands(
    edges=(0, 300_000, 500_000, 700_000, 900_000, math.inf),
    labels=("Below 300K", "300K-500K", "500K-700K", "700K-900K", "Above 900K"),
)
SIZE_BANDS = Bands(
    edges=(0, 2000, 5000, 8000, 10_000, math.inf),
    labels=("Below 2000", "2000-5000", "5000-8000", "8000-10000", "Above 10000"),
)
LEASE_BANDS = Bands(
    edges=(0, 60, 70, 80, 90, 99, 999),
    labels=("Below 60", "60-70", "70-80", "80-90", "90-99", "Non-HDB"),
)


def sales_type(built_year: ColumnOrName, as_of_year: int) -> Column:
    """Return ``NEW`` if built after ``as_of_year``, otherwise ``RESALE`` (including null years)."""
    return when(as_column(built_year) > as_of_year, NEW).otherwise(RESALE)


def lease_band(
    property_type: ColumnOrName, built_year: ColumnOrName, as_of_year: int
) -> Column:
    """Return the remaining-lease band for public flats, and the last band for all other types."""
    remaining_years = as_column(built_year) + LEASE_YEARS[LEASEHOLD] - as_of_year
    is_public = as_column(property_type) == PUBLIC_FLAT
    return when(is_public, LEASE_BANDS.of(remaining_years)).otherwise(
        LEASE_BANDS.of(lit(LEASE_YEARS[FREEHOLD]))
    )

"""Normalisation of a listing's free-text property type and tenure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

from dwellscope.functions.columns import ColumnOrName, as_column

LEASEHOLD = "99-year leasehold"
FREEHOLD = "freehold"

# Lease term in years for each normalised tenure.
LEASE_YEARS = {LEASEHOLD: 99, FREEHOLD: 999}

# Public flats are always sold on a 99-year lease.
PUBLIC_FLAT = "hdb"
PUBLIC_FLAT_TYPES = (PUBLIC_FLAT, "hdb executive")

# Maps rare property types to the common type that replaces them.
TYPE_SYNONYMS = {"land only": "landed", "shophouse": "walk-up"}

_ROOM_COUNT_PATTERN = r"\p{Nd} room[^\n]"
_EDGE_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_THREE_DIGIT_LEASE_LENGTH = len("999-year leasehold")


def normalize_property_type(text: ColumnOrName) -> Column:
    """Lowercase, remove the room count, trim and map synonyms: ``HDB 4 Rooms`` becomes ``hdb``."""
    text = lower(text)
    text = when(
        text.contains(" room"), regexp_replace(text, _ROOM_COUNT_PATTERN, "")
    ).otherwise(text)
    text = regexp_replace(text, _EDGE_WHITESPACE_PATTERN, "")
    for rare_type, common_type in TYPE_SYNONYMS.items():
        text = replace(text, lit(rare_type), lit(common_type))
    return text


def normalize_tenure(text: ColumnOrName) -> Column:
    """Normalise leases of 100-199 years to 99-year leasehold, and longer ones to freehold."""
    text = as_column(text)
    return (
        when(text.startswith("1"), LEASEHOLD)
        .when(length(text) == _THREE_DIGIT_LEASE_LENGTH, FREEHOLD)
        .otherwise(text)
    )


def lease_years(tenure: ColumnOrName) -> Column:
    """Return the lease term in years for a normalised tenure, or null for any other value."""
    tenure = as_column(tenure)
    return coalesce(
        *(when(tenure == name, years) for name, years in LEASE_YEARS.items())
    )

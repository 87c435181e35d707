"""Feature tables for price models, recommenders and market analyses."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.types import StructField, StructType

from dwellscope.functions.categories import FREEHOLD, LEASEHOLD, lease_years
from dwellscope.functions.numbers import finite_or_null, parse_kilometres
from dwellscope.operators.encoding import column_means, fill_nulls
from dwellscope.plans.cleaning import (
    AS_OF_YEAR,
    clean,
    enrich,
    make_hot_point_provider,
    load_corrected_listings,
)
from dwellscope.plans.lookups import Lookups, group_lookup
from dwellscope.plans.quality import repair_or_remove
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import DOUBLE, INT, LONG, TEXT, schema
from dwellscope.sources.tables import Tables, literal_table
from dwellscope.workspace import materialize

SCORING_FEATURES_SCHEMA = schema(
    listing_id=LONG,
    property_type=TEXT,
    subzone=TEXT,
    planning_area=TEXT,
    built_year=DOUBLE,
    num_beds=DOUBLE,
    num_baths=DOUBLE,
    size_sqft=LONG,
    total_num_units=DOUBLE,
    lat=DOUBLE,
    lng=DOUBLE,
    active_years=DOUBLE,
    planning_area_density=DOUBLE,
    remaining_lease=DOUBLE,
    mean_subzone_price=DOUBLE,
    mean_subzone_sqft=DOUBLE,
    mean_property_sqft=DOUBLE,
    mean_planning_sqft=DOUBLE,
    planning_area_mean=DOUBLE,
    total_rooms=DOUBLE,
    size_per_room=DOUBLE,
    mean_property_type=DOUBLE,
    distance=DOUBLE,
    num_shopping_malls=DOUBLE,
    tenure_99_year_leasehold=INT,
    tenure_freehold=INT,
)
TRAINING_FEATURES_SCHEMA = StructType(
    [*SCORING_FEATURES_SCHEMA, StructField("price", DOUBLE)]
)

# All numeric columns except listing_id, which is the first field.
MODEL_INPUTS = tuple(
    column.name for column in SCORING_FEATURES_SCHEMA[1:] if column.dataType != TEXT
)

# Names of the aggregate price and size features, keyed by grouping column.
PRICE_FEATURES = {
    "subzone": "mean_subzone_price",
    "planning_area": "planning_area_mean",
    "property_type": "mean_property_type",
}
SIZE_FEATURES = {
    "subzone": "mean_subzone_sqft",
    "planning_area": "mean_planning_sqft",
    "property_type": "mean_property_sqft",
}

# Nulls in these columns are imputed with the column mean. Other columns keep their nulls.
MEAN_IMPUTED_COLUMNS = (
    "total_num_units",
    "mean_subzone_price",
    "planning_area_mean",
    *SIZE_FEATURES.values(),
    "distance",
    "num_shopping_malls",
)
FALLBACK_MEANS = "fallback_means"

_SETTINGS = "settings"
_SETTINGS_SCHEMA = schema(json=TEXT)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature settings shared by training and scoring runs.

    ``borrowed_areas`` maps a planning area with no priced listings to the neighbouring area used
    as its price proxy. With ``repair_training_rows``, implausible priced listings are repaired
    or removed before fitting.
    """

    as_of_year: int = AS_OF_YEAR
    group_statistic: Literal["mean", "median"] = "mean"
    borrowed_areas: Mapping[str, str] = field(
        default_factory=lambda: {"velmoquay": "tarniveld"}
    )
    repair_training_rows: bool = False

    def __post_init__(self) -> None:
        if self.group_statistic not in ("mean", "median"):
            raise ValueError(
                f"The group statistic is mean or median, not {self.group_statistic}."
            )

    @property
    def needs_medians(self) -> bool:
        """Whether the group lookups must include medians."""
        return self.group_statistic == "median"

    def save(self, store: OutputWriter) -> None:
        """Save the settings alongside the lookups that were fitted with them."""
        row = [json.dumps(asdict(self), default=dict)]
        store.table(_SETTINGS, literal_table(store.spark, [row], _SETTINGS_SCHEMA))

    @classmethod
    def for_scoring(
        cls, store: OutputWriter, requested: FeatureSettings | None = None
    ) -> FeatureSettings:
        """Return the saved settings, or ``requested`` after validating that it is compatible."""
        if not store.has(_SETTINGS):
            raise ValueError(
                f"{store.folder} holds no complete lookups. Fit them again."
            )
        stored = cls(
            **json.loads(store.read_table(_SETTINGS, _SETTINGS_SCHEMA).first().json)
        )
        for name in ("as_of_year", "group_statistic"):
            expected = getattr(stored, name)
            actual = getattr(requested or stored, name)
            if expected != actual:
                raise ValueError(
                    f"The lookups were fitted with {name}={expected}, not {actual}."
                )
        return requested or stored


DEFAULT_SETTINGS = FeatureSettings()


def shortest_station_distances(station_distances: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` in km per point, compared numerically, not as strings."""
    routes = station_distances.select("lat_x", "lng_x", parse_kilometres("distance"))
    return (
        routes.toDF("lat", "lng", "distance")
        .groupBy("lat", "lng")
        .agg(F.min("distance").alias("distance"))
    )


def derive_features(
    listings: DataFrame,
    address_fixes: DataFrame,
    stations: DataFrame,
    lookups: Lookups,
    settings: FeatureSettings,
) -> DataFrame:
    """Clean raw listings and add all features, without imputing ``MEAN_IMPUTED_COLUMNS``.

    Rows are transformed independently, so ``listings`` can be a streaming micro-batch.
    """
    df = clean(listings, address_fixes, lookups.imputation, settings.as_of_year)
    for key, price_feature in PRICE_FEATURES.items():
        statistics = {
            price_feature: f"{settings.group_statistic}_price",
            SIZE_FEATURES[key]: f"{settings.group_statistic}_sqft",
        }
        df = enrich(df, group_lookup(lookups.groups, key, **statistics), key)
    df = enrich(df, lookups.areas, "planning_area")
    df = enrich(
        df,
        stations,
        "lat",
        "lng",
        hot_keys=make_hot_point_provider(listings, address_fixes),
    )

    built_year = col("built_year")
    tenure = col("tenure")
    total_rooms = finite_or_null(col("num_beds") + col("num_baths"))
    derived_columns = {
        "active_years": settings.as_of_year - built_year,
        "remaining_lease": built_year - settings.as_of_year + lease_years(tenure),
        "total_rooms": total_rooms,
        "size_per_room": finite_or_null(try_divide("size_sqft", total_rooms)),
        "num_shopping_malls": col("num_shopping_malls").cast("double"),
        "tenure_99_year_leasehold": tenure.eqNullSafe(LEASEHOLD).cast("int"),
        "tenure_freehold": tenure.eqNullSafe(FREEHOLD).cast("int"),
    }
    output_schema = (
        TRAINING_FEATURES_SCHEMA
        if "price" in listings.columns
        else SCORING_FEATURES_SCHEMA
    )
    return df.withColumns(derived_columns).select(*output_schema.names)


def get_proxy_area_prices(
    df: DataFrame, proxy_areas: Mapping[str, str]
) -> dict[str, float | None]:
    """Map each area to the maximum ``planning_area_mean`` of its proxy area in ``df``."""
    proxy_df = df.where(col("planning_area").isin(*proxy_areas.values()))
    prices = dict(proxy_df.groupBy("planning_area").max("planning_area_mean").collect())
    return {area: prices.get(proxy_area) for area, proxy_area in proxy_areas.items()}


def with_area_prices(
    features: DataFrame, prices: Mapping[str, float | None]
) -> DataFrame:
    """Override ``planning_area_mean`` for the areas in ``prices``."""
    area_mean = col("planning_area_mean")
    for area, price in prices.items():
        area_mean = when(col("planning_area") == area, price).otherwise(area_mean)
    return features.withColumn("planning_area_mean", area_mean)


def prepare_training_tables(tables: Tables, settings: FeatureSettings) -> Tables:
    """Return the training tables, repairing or removing implausible priced listings if enabled."""
    if not settings.repair_training_rows:
        return tables
    return tables.with_table(
        "listings", materialize(repair_or_remove(tables["listings"]))
    )


def training_features(tables: Tables, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Build priced listing features for one-off use. Selecting fewer ``columns`` is cheaper."""
    lookups = Lookups.fit(tables, OutputWriter(tables.spark))
    return _build_imputed_features(
        tables, "listings", lookups, DEFAULT_SETTINGS, columns
    )[0]


def fit_lookups(
    tables: Tables, store: OutputWriter, settings: FeatureSettings
) -> Lookups:
    """Fit the lookups and save them to ``store`` with the settings that scoring must reuse."""
    lookups = Lookups.fit(tables, store, settings.needs_medians)
    settings.save(store)
    return lookups


def fit_features(
    tables: Tables, store: OutputWriter, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build priced listing features, saving the lookups and fallback means to ``store``."""
    tables = prepare_training_tables(tables, settings)
    lookups = fit_lookups(tables, store, settings)
    features, means = _build_imputed_features(tables, "listings", lookups, settings)
    store.numbers(FALLBACK_MEANS, means)
    return features


def scoring_features(
    tables: Tables, store: OutputWriter, settings: FeatureSettings | None = None
) -> DataFrame:
    """Build unpriced listing features from saved lookups, imputing with scoring-set means."""
    settings = FeatureSettings.for_scoring(store, settings)
    features, _ = _build_imputed_features(
        tables, "unpriced_listings", Lookups.load(store), settings
    )
    return with_area_prices(
        features, get_proxy_area_prices(features, settings.borrowed_areas)
    )


def _build_imputed_features(
    tables: Tables,
    table_name: str,
    lookups: Lookups,
    settings: FeatureSettings,
    columns: Sequence[str] = ("*",),
) -> tuple[DataFrame, dict[str, float | None]]:
    stations = shortest_station_distances(tables["station_distances"])
    listings = tables.spread(table_name)
    address_fixes = tables["address_fixes"]
    derived = derive_features(listings, address_fixes, stations, lookups, settings)
    features = materialize(derived.select(*columns))
    means = column_means(
        features, [name for name in MEAN_IMPUTED_COLUMNS if name in features.columns]
    )
    return fill_nulls(features, means), means


def min_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's shortest route distance to a station, flagging mean-imputed values."""
    tables = Tables(spark, data_dir)
    stations = shortest_station_distances(tables["station_distances"])
    hot_keys = make_hot_point_provider(tables["listings"], tables["address_fixes"])
    enriched = enrich(
        load_corrected_listings(tables), stations, "lat", "lng", hot_keys=hot_keys
    )
    distances = materialize(enriched.select("listing_id", "distance"))
    flagged = distances.withColumn("imputed", col("distance").isNull())
    return fill_nulls(flagged, column_means(distances, ["distance"]))

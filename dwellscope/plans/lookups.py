"""Lookup tables fitted on priced listings and used to enrich any listing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from dwellscope.concurrency import run_concurrently
from dwellscope.operators.quantiles import (
    count_values,
    cumulative_distribution,
    quantile,
)
from dwellscope.plans.cleaning import (
    IMPUTATION_LOOKUPS_SCHEMA,
    fit_imputation,
    load_corrected_listings,
    normalise_categories,
)
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import DOUBLE, LONG, TEXT, schema
from dwellscope.sources.tables import Tables

GROUP_COLUMNS = ("subzone", "planning_area", "property_type")

GROUP_LOOKUPS_SCHEMA = schema(
    group_column=TEXT,
    group_value=TEXT,
    listing_count=LONG,
    mean_price=DOUBLE,
    median_price=DOUBLE,
    mean_sqft=DOUBLE,
    median_sqft=DOUBLE,
)
GROUP_SUMS_SCHEMA = schema(
    group_column=TEXT,
    group_value=TEXT,
    listing_count=LONG,
    price_sum=DOUBLE,
    price_count=LONG,
    sqft_sum=DOUBLE,
    sqft_count=LONG,
)
AREA_LOOKUPS_SCHEMA = schema(
    planning_area=TEXT, planning_area_density=DOUBLE, num_shopping_malls=LONG
)

GROUP_KEY = ["group_column", "group_value"]
GROUP_MEANS_COLUMNS = [*GROUP_KEY, "listing_count", "mean_price", "mean_sqft"]


@dataclass(frozen=True)
class Lookups:
    """The lookup tables used for feature engineering, read from a store on disk."""

    imputation: DataFrame
    groups: DataFrame
    areas: DataFrame

    @classmethod
    def fit(
        cls, tables: Tables, store: OutputWriter, include_medians: bool = False
    ) -> Lookups:
        """Fit all lookups and overwrite those in ``store``. Group medians need an extra sort."""
        listings = tables["listings"]
        normalised_listings = load_listings_for_grouping(tables)
        lookup_tables = run_concurrently(
            tables.spark,
            lambda: fit_imputation(listings, store),
            lambda: fit_groups(normalised_listings, store, include_medians),
            lambda: fit_areas(tables["subzones"], tables["amenities"], store),
        )
        return cls(*lookup_tables)

    @classmethod
    def load(cls, store: OutputWriter) -> Lookups:
        """Load the lookups that a previous ``fit`` saved to ``store``."""
        return cls(
            store.read_table("imputation", IMPUTATION_LOOKUPS_SCHEMA),
            store.read_table("groups", GROUP_LOOKUPS_SCHEMA),
            store.read_table("areas", AREA_LOOKUPS_SCHEMA),
        )


def load_listings_for_grouping(tables: Tables) -> DataFrame:
    """Load the priced listings with their grouping keys normalised and filled in."""
    return normalise_categories(load_corrected_listings(tables))


def group_sums(
    listings: DataFrame, columns: tuple[str, ...] = GROUP_COLUMNS
) -> DataFrame:
    """Compute the ``GROUP_SUMS_SCHEMA`` aggregates per value of each column, in a single pass."""
    grouped = _unpivot_group_columns(listings, columns).groupBy(*GROUP_KEY)
    sums = [
        agg_func(measure)
        for measure in ("price", "sqft")
        for agg_func in (F.sum, count)
    ]
    return grouped.agg(count("*"), *sums).toDF(*GROUP_SUMS_SCHEMA.names)


def with_means(sums: DataFrame) -> DataFrame:
    """Add the mean price and size to a DataFrame with ``GROUP_SUMS_SCHEMA``."""
    return sums.withColumns(
        {
            f"mean_{name}": try_divide(f"{name}_sum", f"{name}_count")
            for name in ("price", "sqft")
        }
    )


def group_means(listings: DataFrame) -> DataFrame:
    """Compute the count, mean price and mean size per subzone, planning area and property type."""
    return with_means(group_sums(listings)).select(*GROUP_MEANS_COLUMNS)


def group_lookup(groups: DataFrame, column: str, **statistics: str) -> DataFrame:
    """Return the lookup keyed by ``column``. ``statistics`` maps aliases to source columns."""
    filtered = groups.where(col("group_column") == column)
    return filtered.select("group_value", *statistics.values()).toDF(
        column, *statistics
    )


def fit_groups(
    listings: DataFrame, store: OutputWriter, include_medians: bool = True
) -> DataFrame:
    """Fit and save price and size statistics per subzone, planning area and property type."""
    statistics = group_means(listings)
    if include_medians:
        statistics = statistics.join(_group_medians(listings), GROUP_KEY, "left")
    store.table("groups", statistics, split_by="group_column")
    return store.read_table("groups", GROUP_LOOKUPS_SCHEMA)


def fit_areas(
    subzones: DataFrame, amenities: DataFrame, store: OutputWriter
) -> DataFrame:
    """Fit and save population density (per square kilometre) and mall count per planning area.

    An area without malls has null rather than 0, so that features treat it as unknown.
    """
    subzone_stats = subzones.select("planning_area", "population", "area_size")
    malls = amenities.where(col("kind") == "mall").selectExpr(
        "planning_area", "1 AS malls"
    )
    areas = (
        subzone_stats.unionByName(malls, allowMissingColumns=True)
        .dropna(subset=["planning_area"])
        .groupBy("planning_area")
        .agg(
            expr(
                "try_divide(sum(double(population)), sum(area_size)) AS planning_area_density"
            ),
            F.sum("malls").alias("num_shopping_malls"),
        )
    )
    return store.table("areas", areas)


def _unpivot_group_columns(listings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    selected = listings.selectExpr(*columns, "price", "double(size_sqft) AS sqft")
    return selected.unpivot(["price", "sqft"], list(columns), *GROUP_KEY).dropna(
        subset=GROUP_KEY
    )


def _group_medians(listings: DataFrame) -> DataFrame:
    keys = [*GROUP_KEY, "measure"]
    measures = ["price", "sqft"]
    values = _unpivot_group_columns(listings, GROUP_COLUMNS).unpivot(
        GROUP_KEY, measures, "measure", "value"
    )
    return (
        cumulative_distribution(count_values(values, keys), keys)
        .groupBy(*GROUP_KEY)
        .pivot("measure", measures)
        .agg(quantile(0.5))
        .toDF(*GROUP_KEY, "median_price", "median_sqft")
    )


def fit_group_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the price and size statistics per listing group."""
    return fit_groups(
        load_listings_for_grouping(Tables(spark, data_dir)), OutputWriter(spark)
    )


def fit_area_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the population density and mall count per planning area."""
    tables = Tables(spark, data_dir)
    return fit_areas(tables["subzones"], tables["amenities"], OutputWriter(spark))

"""Clean raw listings: normalize categories, impute missing values and correct locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dwellscope.functions.categories import (
    LEASEHOLD,
    PUBLIC_FLAT_TYPES,
    normalize_property_type,
    normalize_tenure,
)
from dwellscope.operators.encoding import column_means, fill_nulls
from dwellscope.operators.joins import (
    HotKeyProvider,
    find_hot_key_hashes,
    key_hash_isin,
    join_lookup,
    key_hash_sql,
)
from dwellscope.operators.quantiles import cumulative_distribution, quantile
from dwellscope.sources.batch_table import BatchTable
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import DOUBLE, LONG, TEXT, schema
from dwellscope.sources.tables import Tables
from dwellscope.workspace import scratch_path

AS_OF_YEAR = 2022

LOCATION = ("lat", "lng", "subzone", "planning_area")
MEASURES = ("built_year", "num_beds", "num_baths", "size_sqft", "total_num_units")

IMPUTATION_LOOKUPS_SCHEMA = schema(
    lookup=TEXT, lookup_key=TEXT, text_value=TEXT, number_value=DOUBLE, value_count=LONG
)
# Maps each imputed column to the grouping key used to compute its fill value.
_IMPUTATION_KEYS = {
    "tenure": "property_type",
    "num_beds": "property_type",
    "num_baths": "property_type",
    "built_year": "subzone",
}


def enrich(
    listings: DataFrame,
    lookup: DataFrame,
    *join_keys: str,
    hot_keys: HotKeyProvider | None = None,
) -> DataFrame:
    """Join a lookup table to listings, handling skewed join keys."""
    return join_lookup(
        listings, lookup, join_keys, spread_by=["listing_id"], hot_keys=hot_keys
    )


def normalise_categories(listings: DataFrame) -> DataFrame:
    """Normalize the free-text property type and tenure to canonical values."""
    return listings.withColumns(
        {
            "property_type": normalize_property_type("property_type"),
            "tenure": normalize_tenure("tenure"),
        }
    )


def fix_locations(listings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply manual corrections by exact address match, flagging modified rows as ``changed``.

    Coordinates are overwritten only if the fix has both. Subzone and planning area only fill nulls.
    """
    fixes = fixes.select("address", struct(*LOCATION).alias("fix"))
    has_coordinates = "fix.lat IS NOT NULL AND fix.lng IS NOT NULL"
    exprs = {
        "lat": f"IF({has_coordinates}, fix.lat, lat)",
        "lng": f"IF({has_coordinates}, fix.lng, lng)",
        "subzone": "coalesce(subzone, fix.subzone)",
        "planning_area": "coalesce(planning_area, fix.planning_area)",
    }
    exprs["changed"] = " OR ".join(
        f"NOT ({name} <=> {expr})" for name, expr in exprs.items()
    )
    columns = {name: F.expr(expr) for name, expr in exprs.items()}
    return enrich(listings, fixes, "address").withColumns(columns).drop("fix")


def make_hot_point_provider(listings: DataFrame, fixes: DataFrame) -> HotKeyProvider:
    """Build a hot key provider for corrected coordinates that avoids running the fixes join.

    The hot keys are the frequent raw coordinates plus the corrected coordinates of hot addresses.
    """

    def find_hot_point_hashes() -> list[int]:
        point_key = ["lat", "lng"]
        hot_address_hashes = find_hot_key_hashes(listings, ["address"])
        hot_address_fixes = fixes.where(
            key_hash_isin(listings, ["address"], hot_address_hashes)
        )
        hash_rows = hot_address_fixes.selectExpr(
            key_hash_sql(listings, point_key)
        ).take(len(hot_address_hashes))
        return [
            *find_hot_key_hashes(listings, point_key),
            *(row[0] for row in hash_rows),
        ]

    return find_hot_point_hashes


def load_corrected_listings(tables: Tables, source: str = "listings") -> DataFrame:
    """Load a raw listing table and apply the address fixes."""
    return fix_locations(tables[source], tables["address_fixes"])


def fit_imputation(listings: DataFrame, writer: OutputWriter) -> DataFrame:
    """Fit imputation lookups on raw listings and save them.

    The lookups hold the tenure mode and the median beds and baths per property type, and the
    median built year per subzone.
    """
    stack_args = ", ".join(
        f"'{name}', {key}, {f'{name}, NULL' if name == 'tenure' else f'NULL, {name}'}"
        for name, key in _IMPUTATION_KEYS.items()
    )
    group_keys = ["lookup", "lookup_key"]
    unpivoted = (
        normalise_categories(listings)
        .selectExpr(f"stack({len(_IMPUTATION_KEYS)}, {stack_args})")
        .toDF(*group_keys, "text", "value")
        .where("lookup_key IS NOT NULL AND (text IS NOT NULL OR value IS NOT NULL)")
    )
    lookups = (
        cumulative_distribution(
            unpivoted.groupBy(*group_keys, "text", "value").count(), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.min(struct(-col("count"), "text"))["text"].alias("text_value"),
            quantile(0.5).alias("number_value"),
            F.sum("count").alias("value_count"),
        )
    )
    return writer.table("imputation", lookups, split_by="lookup")


def impute(listings: DataFrame, lookups: DataFrame, as_of_year: int) -> DataFrame:
    """Impute missing tenure, beds, baths and built year. Categories must already be normalized."""

    def pivot_lookups(join_key: str, **value_columns: str) -> DataFrame:
        aggregations = (
            F.expr(
                f"max(IF(lookup = '{name}', {value_column}, NULL)) AS typical_{name}"
            )
            for name, value_column in value_columns.items()
        )
        selected_lookups = lookups.where(col("lookup").isin(*value_columns))
        return selected_lookups.groupBy(col("lookup_key").alias(join_key)).agg(
            *aggregations
        )

    by_type = pivot_lookups(
        "property_type",
        tenure="text_value",
        num_beds="number_value",
        num_baths="number_value",
    )
    by_subzone = pivot_lookups("subzone", built_year="number_value")
    public_flat_tenure = when(col("property_type").isin(*PUBLIC_FLAT_TYPES), LEASEHOLD)
    imputed_columns = {
        "tenure": coalesce("tenure", public_flat_tenure, "typical_tenure"),
        "num_beds": coalesce("num_beds", "typical_num_beds"),
        "num_baths": coalesce("num_baths", "typical_num_baths"),
        "built_year": coalesce(
            "built_year", "typical_built_year", lit(float(as_of_year))
        ),
    }
    joined = enrich(enrich(listings, by_type, "property_type"), by_subzone, "subzone")
    return joined.withColumns(imputed_columns).drop(
        *(f"typical_{name}" for name in imputed_columns)
    )


def clean(
    listings: DataFrame,
    fixes: DataFrame,
    lookups: DataFrame,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Apply row-level cleaning: normalize categories, impute nulls, then correct locations.

    Order matters: a subzone supplied only by a fix is not used to impute the built year.
    """
    return fix_locations(
        impute(normalise_categories(listings), lookups, as_of_year), fixes
    )


def merge_address_fixes(target_table: BatchTable, fixes: DataFrame) -> None:
    """Upsert location fixes into a listing table. Idempotent, as only changed rows are written."""
    target_table.write(fix_locations(target_table.read(), fixes).where("changed"))


def clean_listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized property type and tenure of every priced listing."""
    listings = normalise_categories(Tables(spark, data_dir)["listings"])
    return listings.select("listing_id", "property_type", "tenure")


def apply_address_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write listing locations to a table, merge in the address fixes and return the result."""
    tables = Tables(spark, data_dir)
    listings = tables["listings"]
    locations = listings.selectExpr(
        "listing_id", "address", *LOCATION, "false AS changed"
    )
    target_table = BatchTable(
        spark, scratch_path(spark, "locations"), locations.schema, ["listing_id"]
    )
    target_table.write(locations)
    merge_address_fixes(target_table, tables["address_fixes"])
    return target_table.read().drop("address")


def fit_imputation_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the per-group imputation values, then read them back."""
    return fit_imputation(Tables(spark, data_dir)["listings"], OutputWriter(spark))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced listings with normalized categories, imputed nulls and corrected locations."""
    tables = Tables(spark, data_dir)
    listings = tables["listings"]
    lookups = fit_imputation(listings, OutputWriter(spark))
    cleaned = clean(listings, tables["address_fixes"], lookups)
    return fill_nulls(cleaned, column_means(listings, ["total_num_units"])).select(
        "listing_id", "property_type", "tenure", *MEASURES, *LOCATION, "price"
    )

"""Listing feature vectors, categorical encodings and mutual information with price."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import StructType

from dwellscope.operators.encoding import (
    MAX_VOCABULARY_SIZE,
    column_means,
    factorize,
    fit_vocabularies,
    target_encode_out_of_fold,
    one_hot,
)
from dwellscope.operators.information import mutual_information
from dwellscope.operators.splits import FOLDS, fold_of
from dwellscope.operators.trees import feature_array
from dwellscope.plans.cleaning import MEASURES, normalise_categories
from dwellscope.plans.features import (
    MODEL_INPUTS,
    PRICE_FEATURES,
    SCORING_FEATURES_SCHEMA,
    fit_features,
    scoring_features,
    training_features,
)
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import check_schema
from dwellscope.sources.tables import Tables

_FACTORIZED_COLUMNS = ("address", "property_type", "subzone", "planning_area")


def fit_input_means(training: DataFrame) -> dict[str, float]:
    """Compute each model input's fill value: its training mean, or 0 if it has no values."""
    return {
        name: mean or 0.0 for name, mean in column_means(training, MODEL_INPUTS).items()
    }


def impute_model_inputs(
    features: DataFrame, input_means: Mapping[str, float]
) -> DataFrame:
    """Cast model inputs to double and impute nulls. Raises if an input column is missing."""
    expected_schema = StructType(
        [SCORING_FEATURES_SCHEMA[name] for name in MODEL_INPUTS]
    )
    check_schema("feature table", features.schema, expected_schema)
    return features.withColumns(
        {
            name: expr(f"coalesce(double({name}), {input_means[name]!r}D)")
            for name in MODEL_INPUTS
        }
    )


def aligned_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for priced and unpriced listings with a consistent feature order."""
    tables = Tables(spark, data_dir)
    writer = OutputWriter(spark)
    training = fit_features(tables, writer)
    scoring = scoring_features(tables, writer).withColumn(
        "source", lit("unpriced_listings")
    )
    combined = training.withColumn("source", lit("listings"))
    combined = combined.unionByName(scoring, allowMissingColumns=True)
    return impute_model_inputs(combined, fit_input_means(training)).select(
        "source",
        "listing_id",
        feature_array(MODEL_INPUTS).alias("features"),
        col("price").alias("label"),
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, max_values: int = MAX_VOCABULARY_SIZE
) -> DataFrame:
    """One-hot encode tenure and property type using vocabularies fitted on priced listings."""
    tables = Tables(spark, data_dir)
    output_names = {"tenure": "tenure_flags", "property_type": "type_flags"}
    priced = normalise_categories(tables["listings"])
    vocabularies = fit_vocabularies(priced, list(output_names), max_values)
    columns = [
        one_hot(name, vocabularies[name]).alias(alias)
        for name, alias in output_names.items()
    ]
    return tables.per_listing_source(
        lambda listings: normalise_categories(listings).select("listing_id", *columns)
    )


def factorize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw string columns as dense integer codes, in order of first appearance."""
    listings = Tables(spark, data_dir)["listings"].select(
        "listing_id", *_FACTORIZED_COLUMNS
    )
    encoded = factorize(listings, _FACTORIZED_COLUMNS, "listing_id")
    return encoded.select(
        "listing_id", *(f"{name}_code" for name in _FACTORIZED_COLUMNS)
    )


def out_of_fold_price_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each listing's planning area and subzone with the out-of-fold mean price."""
    listings = Tables(spark, data_dir)["listings"].withColumn(
        "fold", fold_of("listing_id")
    )
    encodings = {PRICE_FEATURES[key]: key for key in ("planning_area", "subzone")}
    encoded = target_encode_out_of_fold(
        listings, encodings, "price", FOLDS, "listing_id"
    )
    out_of_fold_columns = [get(name, "fold").alias(name) for name in encodings]
    return encoded.select("listing_id", "fold", *out_of_fold_columns)


def price_information_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw numeric columns by mutual information with price."""
    listings = Tables(spark, data_dir).spread("listings")
    return mutual_information(listings, [*MEASURES, "lat", "lng"], "price")


def price_information_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all engineered features, including categoricals, by mutual information with price."""
    feature_names = [
        name for name in SCORING_FEATURES_SCHEMA.names if name != "listing_id"
    ]
    return mutual_information(
        training_features(Tables(spark, data_dir)), feature_names, "price"
    )

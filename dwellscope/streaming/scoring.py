"""Streaming feature engineering and price prediction for unpriced listings.

All fallback values are fixed at training time, so a listing's result never depends on its batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from dwellscope.operators.encoding import fill_nulls
from dwellscope.operators.joins import prune_lookup
from dwellscope.operators.tuning import NO_LIMITS, Budget
from dwellscope.plans.cleaning import fix_locations
from dwellscope.plans.features import (
    DEFAULT_SETTINGS,
    FALLBACK_MEANS,
    SCORING_FEATURES_SCHEMA,
    FeatureSettings,
    get_proxy_area_prices,
    derive_features,
    fit_features,
    shortest_station_distances,
    with_area_prices,
)
from dwellscope.plans.lookups import Lookups, group_lookup
from dwellscope.plans.pricing import MODELS, Ensemble, TrainingSet
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import DOUBLE, LONG, schema
from dwellscope.sources.tables import Tables
from dwellscope.streaming.sinks import AVAILABLE_NOW, TriggerConfig, append_stream
from dwellscope.workspace import materialize, releasing_scratch

PREDICTIONS_SCHEMA = schema(listing_id=LONG, predicted=DOUBLE)

_SCORING_MODEL = "boost_b"
_INPUT_MEANS = "input_means"


def load_feature_transform(
    tables: Tables, artifacts: OutputWriter, settings: FeatureSettings | None
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that computes listing features from a training run's ``artifacts``."""
    settings, lookups = FeatureSettings.for_scoring(artifacts, settings), Lookups.load(
        artifacts
    )
    distances_df = materialize(shortest_station_distances(tables["station_distances"]))
    area_prices = group_lookup(
        lookups.groups,
        "planning_area",
        planning_area_mean=f"{settings.group_statistic}_price",
    )
    proxy_prices = get_proxy_area_prices(area_prices, settings.borrowed_areas)
    fallback_means = artifacts.read_numbers(FALLBACK_MEANS)

    def compute_features(batch_df: DataFrame) -> DataFrame:
        fixes_df = prune_lookup(batch_df, tables["address_fixes"], "address")
        batch_distances_df = prune_lookup(
            fix_locations(batch_df, fixes_df), distances_df, "lat", "lng"
        )
        features_df = derive_features(
            batch_df, fixes_df, batch_distances_df, lookups, settings
        )
        return with_area_prices(fill_nulls(features_df, fallback_means), proxy_prices)

    return compute_features


@releasing_scratch
def scoring_features_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    settings: FeatureSettings | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute features for incoming listings and append them to ``streamed_features``.

    ``lookup_dir`` is the ``lookups`` directory of a training run, whose settings then apply. If it
    is omitted, the first run fits lookups into the output directory and later runs reuse them.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputWriter(spark, output_dir)
    artifacts = OutputWriter(spark, lookup_dir or outputs.path("lookups"))
    if not lookup_dir and not artifacts.has(FALLBACK_MEANS):
        fit_features(tables, artifacts, settings or DEFAULT_SETTINGS)
    listings_df = tables.stream("unpriced_listings", pace.files_per_batch)
    compute_features = load_feature_transform(tables, artifacts, settings)
    return append_stream(
        listings_df,
        compute_features,
        SCORING_FEATURES_SCHEMA,
        outputs,
        "streamed_features",
        pace,
    )


@releasing_scratch
def price_scoring_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget = NO_LIMITS,
    settings: FeatureSettings | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Predict prices for incoming listings and append them to ``streamed_prices``.

    The first run trains a model and saves it with its lookups and settings as ``price_model``.
    Every run scores with the saved model.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputWriter(spark, output_dir)
    artifacts = outputs.subfolder("price_model")
    # The input means are written last, so they act as the model's completion marker.
    if not artifacts.has(_INPUT_MEANS):
        training_set = TrainingSet.of(
            fit_features(tables, artifacts, settings or DEFAULT_SETTINGS)
        )
        fitted = training_set.fit({_SCORING_MODEL: budget.cap(MODELS[_SCORING_MODEL])})
        fitted.models[_SCORING_MODEL].write().overwrite().save(artifacts.path("trees"))
        artifacts.numbers(_INPUT_MEANS, fitted.input_means)

    gbt_model = GBTRegressionModel.load(artifacts.path("trees"))
    ensemble = Ensemble(
        {_SCORING_MODEL: gbt_model}, artifacts.read_numbers(_INPUT_MEANS)
    )
    compute_features = load_feature_transform(tables, artifacts, settings)

    def predict_prices(batch_df: DataFrame) -> DataFrame:
        return ensemble.predict(compute_features(batch_df))

    listings_df = tables.stream("unpriced_listings", pace.files_per_batch)
    return append_stream(
        listings_df,
        predict_prices,
        PREDICTIONS_SCHEMA,
        outputs,
        "streamed_prices",
        pace,
    )

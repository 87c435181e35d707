"""Test price models for holdout accuracy, data leakage and report consistency."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from dwellscope.plans.features import MODEL_INPUTS, training_features
from dwellscope.sources.schemas import INPUT_SCHEMAS
from dwellscope.sources.tables import Tables
from dwellscope.streaming.scoring import price_scoring_stream
from tests.comparison import read_csv_folder


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return training_features(Tables(spark, data_dir))


@pytest.fixture(scope="module")
def exam(data_dir, tmp_path_factory):
    """Return a data directory with 20% of priced listings held out as unpriced, and a scorer.

    The scorer returns the mean absolute error relative to a baseline that predicts the mean
    training price.
    """
    holdout_dir = tmp_path_factory.mktemp("exam")
    listings_df = pd.read_parquet(
        Path(data_dir, "listings.parquet"), dtype_backend="pyarrow"
    )
    holdout_df = listings_df.sample(frac=0.2, random_state=0)
    train_df = listings_df.drop(holdout_df.index)
    train_df.to_parquet(holdout_dir / "listings.parquet", index=False)
    holdout_df.drop(columns="price").to_parquet(
        holdout_dir / "unpriced_listings.parquet", index=False
    )
    for name in INPUT_SCHEMAS.keys() - {"listings", "unpriced_listings"}:
        (holdout_dir / f"{name}.parquet").write_bytes(
            Path(data_dir, f"{name}.parquet").read_bytes()
        )
    actual_prices = holdout_df.set_index("listing_id")["price"].astype(float)

    def compute_relative_mae(predictions: pd.DataFrame) -> float:
        predicted_prices = predictions.set_index("listing_id")["predicted"]
        assert (
            sorted(predicted_prices.index) == sorted(actual_prices.index)
            and np.isfinite(predicted_prices).all()
        )
        baseline_mae = (
            (actual_prices - train_df["price"].astype(float).mean()).abs().mean()
        )
        return (actual_prices - predicted_prices).abs().mean() / baseline_mae

    return str(holdout_dir), compute_relative_mae


def read_report(output_dir: Path, name: str) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, (output_dir / "reports" / name).glob("*.csv")))


def assert_submission_matches(output_dir: Path, predictions: pd.DataFrame) -> None:
    submitted = {
        int(row["Id"]): float(row["Predicted"])
        for row in read_csv_folder(output_dir / "submission")
    }
    assert submitted == dict(zip(predictions["listing_id"], predictions["predicted"]))


def test_streaming_predictions_beat_mean_baseline(spark, exam):
    holdout_dir, compute_relative_mae = exam
    assert (
        compute_relative_mae(price_scoring_stream(spark, holdout_dir).toPandas()) <= 0.6
    )

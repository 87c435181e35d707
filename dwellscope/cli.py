"""Command-line interface: one subcommand per job, plus ``query`` for any analysis in ``plans``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dwellscope.jobs import (
    facilities,
    features,
    recommendations,
    registers,
    segmentation,
    submissions,
)
from dwellscope.operators.trees import TreeSpec
from dwellscope.plans.features import DEFAULT_SETTINGS
from dwellscope.session import build_session
from dwellscope.sources.outputs import OutputWriter
from dwellscope.streaming import requests, scoring, totals


def run_query(
    spark: SparkSession, input_dir: str, output_dir: str, name: str
) -> DataFrame:
    """Run one analysis, such as profiles.describe_listings, and write its result as Parquet."""
    module_name, _, function_name = name.rpartition(".")
    try:
        query = getattr(
            importlib.import_module(f"dwellscope.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"There is no query {name} in dwellscope.plans.") from None
    return OutputWriter(spark, output_dir).table(function_name, query(spark, input_dir))


JOBS: Mapping[str, Callable[..., DataFrame]] = {
    "import-registers": registers.import_registers,
    "training-features": features.prepare_training_features,
    "scoring-features": features.prepare_scoring_features,
    "amenity-features": features.amenity_features,
    "baseline-ensemble": submissions.baseline_ensemble_submission,
    "tune-models": submissions.run_tuning,
    "tuned-ensemble": submissions.run_tuned_ensemble,
    "log-price-model": submissions.run_log_price_model,
    "early-stopping": submissions.early_stopped_boosting,
    "recommend-hybrid": recommendations.hybrid_recommendations,
    "recommend-new-users": recommendations.new_user_recommendations,
    "recommend-nearby": recommendations.nearby_similar_recommendations,
    "recommend-by-rules": recommendations.rule_recommendations,
    "recommend-all": recommendations.recommendations_with_listings,
    "segment-market": segmentation.market_segmentation_study,
    "geocode-directory": facilities.geocode_facility_directory,
    "hospital-coverage": facilities.hospital_coverage_by_area,
    "directory-coverage": facilities.directory_coverage_by_area,
    "stream-history": totals.browsing_history_stream,
    "stream-lookups": totals.group_lookups_stream,
    "stream-coverage": totals.hospital_coverage_stream,
    "stream-requests": requests.preference_matches_stream,
    "stream-features": scoring.scoring_features_stream,
    "stream-prices": scoring.price_scoring_stream,
    "query": run_query,
}


@dataclass(frozen=True)
class CliOption:
    """A flag that sets a job's ``parameter``, or a single ``field`` if it is a settings object.

    The flag is added to every job that accepts the parameter.
    """

    parameter: str
    field: str | None
    parse: Callable[[str], Any]
    help: str

    @property
    def name(self) -> str:
        """The flag name in snake_case."""
        return self.field or self.parameter


def _parse_grid(text: str) -> list[TreeSpec]:
    return [TreeSpec(**params) for params in json.loads(text)]


OPTIONS = (
    CliOption("name", None, str, "module and function in dwellscope.plans"),
    CliOption(
        "features_dir",
        None,
        str,
        "output folder of the feature jobs; else they are rebuilt",
    ),
    CliOption(
        "lookup_dir",
        None,
        str,
        "lookups folder of training-features; else they are refitted",
    ),
    CliOption("seed", None, int, "seed of splits, trials and fits"),
    CliOption("k", None, int, "length of each list"),
    CliOption("lengths", "hybrid", int, "length of each request's list"),
    CliOption("lengths", "nearby", int, "length of each list of nearby lookalikes"),
    CliOption("lengths", "rules", int, "length of each list by association rules"),
    CliOption(
        "wishes",
        None,
        lambda text: text.split(","),
        "the form's fields that count, by commas",
    ),
    CliOption("radius", None, float, "reach of a facility in Web Mercator units"),
    CliOption(
        "patience", None, int, "trees without a lower error after which boosting stops"
    ),
    CliOption("max_rounds", None, int, "most trees to boost"),
    CliOption(
        "grid",
        None,
        _parse_grid,
        'JSON: [{"trees": 9, "max_depth": 5, "learning_rate": 0.1}]',
    ),
    CliOption(
        "settings", "as_of_year", int, "the year that ages and leases are counted to"
    ),
    CliOption("settings", "group_statistic", str, "mean or median"),
    CliOption(
        "settings",
        "borrowed_areas",
        json.loads,
        'JSON: {"unpriced area": "its neighbour"}',
    ),
    CliOption(
        "settings",
        "repair_training_rows",
        json.loads,
        "true: mend or drop implausible rows",
    ),
    CliOption("study", "radius", float, "reach of a hospital in Web Mercator units"),
    CliOption("study", "patches", json.loads, 'JSON: {"HOSPITAL NAME": [lat, lng]}'),
    CliOption("study", "exclusions", json.loads, 'JSON: ["NAME TO LEAVE OUT"]'),
    CliOption(
        "thresholds", "min_support", float, "least share of listings that fulfil a rule"
    ),
    CliOption("thresholds", "min_confidence", float, "least confidence of a rule"),
    CliOption("thresholds", "min_lift", float, "lift that a rule must exceed"),
    CliOption("budget", "trials", int, "search trials per model"),
    CliOption("budget", "max_trees", int, "cap on the trees of a model"),
    CliOption("budget", "max_depth", int, "cap on the depth of a tree"),
    CliOption("pace", "files_per_batch", int, "most files in one batch"),
    CliOption(
        "pace",
        "interval",
        str,
        "keep running, with a batch this often, such as '1 minute'",
    ),
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="dwellscope", description="Property-listing analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables and reports"
        )
        parameters = inspect.signature(job).parameters
        for option in OPTIONS:
            if option.parameter in parameters:
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=option.parse,
                    required=parameters[option.parameter].default
                    is inspect.Parameter.empty,
                    help=option.help,
                )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by ``args``, using the job's defaults for omitted flags."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs: dict[str, Any] = {}
    for option in OPTIONS:
        value = getattr(args, option.name, None)
        if value is None or option.parameter not in parameters:
            continue
        if option.field:
            settings = job_kwargs.get(
                option.parameter, parameters[option.parameter].default
            )
            # Scoring jobs have no default settings because they load them from the training run.
            value = replace(settings or DEFAULT_SETTINGS, **{option.field: value})
        job_kwargs[option.parameter] = value
    return job(spark, args.input, args.output, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dwellscope").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(args.master, spark_conf) as spark:
        run_job(spark, args).show()

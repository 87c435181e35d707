"""Match streaming search requests to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellscope.operators.similarity import SimilaritySearch
from dwellscope.plans.preferences import (
    MATCHES_PER_REQUEST,
    PREFERENCE_COLUMNS,
    filter_accepted_requests,
    match_requests,
    load_banded_listings,
    filter_rejected_requests,
    resolve_stations,
)
from dwellscope.sources.batch_table import BatchTable
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import DOUBLE, INT, LONG, TEXT, schema
from dwellscope.sources.tables import Tables
from dwellscope.streaming.sinks import AVAILABLE_NOW, TriggerConfig, process_stream
from dwellscope.workspace import materialize, releasing_scratch

MATCHES_SCHEMA = schema(request_id=LONG, rank=INT, listing_id=LONG, sim_score=DOUBLE)
UNKNOWN_STATIONS_SCHEMA = schema(request_id=LONG, user_id=LONG, station_name=TEXT)


@releasing_scratch
def preference_matches_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = MATCHES_PER_REQUEST,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate requests by ``request_id`` and find the top ``k`` matching listings for each.

    Appends matches to ``answers`` and rejected requests to ``unknown_stations``.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputWriter(spark, output_dir)
    search = SimilaritySearch.over(
        load_banded_listings(tables), "listing_id", PREFERENCE_COLUMNS, k
    )
    matches_sink = BatchTable(spark, outputs.path("answers"), MATCHES_SCHEMA)
    rejected_sink = BatchTable(
        spark, outputs.path("unknown_stations"), UNKNOWN_STATIONS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_df = materialize(resolve_stations(batch_df, tables["amenities"]))
        rejected_sink.write(filter_rejected_requests(resolved_df), batch_id)
        matches_sink.write(
            match_requests(filter_accepted_requests(resolved_df), search), batch_id
        )

    requests_df = tables.stream("search_requests", pace.files_per_batch).dropDuplicates(
        ["request_id"]
    )
    process_stream(requests_df, process_batch, outputs, "answers", pace)
    return matches_sink.read()

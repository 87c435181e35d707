"""Test cluster-based recommenders against results recomputed from the same location clusters."""

from collections import defaultdict

import pytest

from dwellscope.jobs import recommendations
from dwellscope.plans import locations, recommender
from dwellscope.plans.cleaning_sql import CLEAN_LISTINGS
from dwellscope.plans.features_sql import SCORING_FEATURES
from dwellscope.plans.lookalikes import SIZE_AND_ROOMS
from dwellscope.plans.preferences import PREFERENCE_COLUMNS
from dwellscope.plans.preferences_sql import REQUEST_STATIONS, banded_listings_sql
from dwellscope.plans.shared_sql import VIEWED_LISTINGS, HAS_VALID_COORDINATES
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    collect_ranked_lists,
    read_csv_folder,
    run_sql,
)
from tests.site_finders import make_amenity_finder


@pytest.fixture(scope="module")
def catalog(spark, odd_dir):
    return recommender.recommender_catalog(spark, odd_dir).toArrow()


@pytest.fixture(scope="module")
def clusters(spark, odd_dir):
    return {
        row.listing_id: row
        for row in locations.location_clusters(spark, odd_dir).collect()
    }


@pytest.fixture(scope="module")
def attributes(catalog, clusters) -> dict[int, tuple]:
    return {
        row["listing_id"]: (
            clusters[row["listing_id"]].cluster,
            *(row[name] for name in PREFERENCE_COLUMNS),
        )
        for row in catalog.to_pylist()
    }


@pytest.fixture(scope="module")
def requests(odd_dir, clusters) -> dict[int, dict]:
    """Return search requests with a known station, each labelled with that station's cluster."""
    centres = {
        row.cluster: (row.centre_lat, row.centre_lng) for row in clusters.values()
    }
    matched_requests_sql = f"FROM search_requests JOIN ({REQUEST_STATIONS}) USING (request_id) WHERE status = 'ok'"
    rows = run_sql(matched_requests_sql, odd_dir).to_pylist()
    for row in rows:
        [(row["cluster"], _)] = brute_force.nearest_neighbours(
            (row["lat"], row["lng"]), centres, 1
        )
    return {row["request_id"]: row for row in rows}


def expected_cluster_recommendations(
    requests: dict, catalog, clusters: dict, preference_columns
) -> dict[int, list]:
    by_cluster = defaultdict(dict)
    for row in catalog.to_pylist():
        cluster = clusters[row["listing_id"]].cluster
        by_cluster[cluster][row["listing_id"]] = (
            cluster,
            *(row[name] for name in preference_columns),
        )
    return {
        request_id: brute_force.most_similar(
            [request[name] for name in ("cluster", *preference_columns)],
            by_cluster[request["cluster"]],
            5,
        )
        for request_id, request in requests.items()
    }


@pytest.fixture(scope="module")
def by_preference(requests, catalog, clusters) -> dict[int, list]:
    return expected_cluster_recommendations(
        requests, catalog, clusters, PREFERENCE_COLUMNS
    )


@pytest.fixture(scope="module")
def by_history(odd_dir, attributes) -> dict[int, dict]:
    viewed_by_user = defaultdict(list)
    for view in run_sql(f"FROM {VIEWED_LISTINGS}", odd_dir).to_pylist():
        if view["listing_id"] in attributes:
            viewed_by_user[view["user_id"]].append(attributes[view["listing_id"]])
    return {
        user_id: brute_force.pooled_top_k_scores(viewed_attributes, attributes, 10)
        for user_id, viewed_attributes in viewed_by_user.items()
    }


def test_catalog(odd_dir, odd_tables, catalog):
    columns = list(recommender.CATALOG_COLUMNS)
    expected_sql = f"SELECT {', '.join(columns)} FROM {banded_listings_sql(f'({CLEAN_LISTINGS})')} WHERE {HAS_VALID_COORDINATES}"
    assert_same_rows(catalog.select(columns), run_sql(expected_sql, odd_dir))
    find_nearest_mrt = make_amenity_finder(odd_tables, "mrt", "code", "name")
    for row in catalog.to_pylist():
        assert (row["nearest_mrt_code"], row["nearest_mrt"]) == find_nearest_mrt(
            (row["lat"], row["lng"])
        )[1:]


def test_new_user_recommendations(spark, odd_dir, requests, by_preference, tmp_path):
    rows = recommendations.new_user_recommendations(
        spark, odd_dir, str(tmp_path)
    ).collect()
    assert (
        collect_ranked_lists(rows, "request_id", "listing_id", "sim_score")
        == by_preference
    )
    assert all(row.cluster == requests[row.request_id]["cluster"] for row in rows)
    report_rows = read_csv_folder(tmp_path / "reports" / "unknown_stations")
    all_request_ids = run_sql(REQUEST_STATIONS, odd_dir)["request_id"].to_pylist()
    assert sorted(int(row["request_id"]) for row in report_rows) == sorted(
        all_request_ids - requests.keys()
    )


def test_room_counts_can_be_excluded_from_similarity(
    spark, odd_dir, requests, catalog, clusters
):
    band_columns = ["sales_type", "price_cat", "size_cat", "lease_cat"]
    rows = recommendations.new_user_recommendations(
        spark, odd_dir, wishes=band_columns
    ).collect()
    expected = expected_cluster_recommendations(
        requests, catalog, clusters, band_columns
    )
    assert (
        collect_ranked_lists(rows, "request_id", "listing_id", "sim_score") == expected
    )


def test_history_recommendations(spark, odd_dir, clusters, by_history):
    rows = recommender.history_recommendations(spark, odd_dir).collect()
    expected = {
        user_id: brute_force.sort_by_score(scores)
        for user_id, scores in by_history.items()
    }
    assert collect_ranked_lists(rows, "user_id", "listing_id", "sim_score") == expected
    assert all(row.cluster == clusters[row.listing_id].cluster for row in rows)


def test_hybrid_recommendations(
    spark, odd_dir, catalog, clusters, requests, by_preference, by_history, at_any_size
):
    stations = dict(
        zip(catalog["listing_id"].to_pylist(), catalog["nearest_mrt"].to_pylist())
    )
    expected = []
    for request_id, request in sorted(requests.items()):
        scores = dict(by_preference[request_id])
        sources = defaultdict(lambda: "preference")
        for listing_id, score in by_history.get(request["user_id"], {}).items():
            if round(score, 9) > round(scores.get(listing_id, -1), 9):
                scores[listing_id], sources[listing_id] = score, "history"
        for rank, (listing_id, score) in enumerate(
            brute_force.sort_by_score(scores)[:5], start=1
        ):
            recommendation = (listing_id, pytest.approx(score), sources[listing_id])
            location_fields = (
                request["cluster"],
                clusters[listing_id].cluster,
                stations[listing_id],
            )
            expected.append(
                (
                    request_id,
                    rank,
                    request["user_id"],
                    *recommendation,
                    *location_fields,
                )
            )
    assert {row[5] for row in expected} == {"preference", "history"}
    assert (
        sorted(recommendations.hybrid_recommendations(spark, odd_dir).collect())
        == expected
    )


def test_recommendations_are_enriched_with_listing_details(
    spark, odd_dir, catalog, tmp_path
):
    enriched_df = recommendations.recommendations_with_listings(
        spark, odd_dir, str(tmp_path)
    )
    jobs = {
        "hybrid": (recommendations.hybrid_recommendations, "request_id", "sim_score"),
        "nearby": (
            recommendations.nearby_similar_recommendations,
            "viewed_id",
            "distance",
        ),
        "rules": (recommendations.rule_recommendations, "viewed_id", "double(NULL)"),
    }
    for name, (job, query_id_column, score_expr) in jobs.items():
        columns = [
            f"{query_id_column} AS query_id",
            "listing_id",
            "rank",
            f"{score_expr} AS score",
        ]
        expected = job(spark, odd_dir).selectExpr(*columns).toArrow()
        actual_df = enriched_df.where(enriched_df["recommender"] == name).select(
            *expected.column_names
        )
        assert_same_rows(actual_df.toArrow(), expected)

    raw_listings = run_sql(
        "SELECT listing_id, title, address, property_name FROM listings", odd_dir
    )
    listing_details = defaultdict(dict)
    for table in (raw_listings, catalog, run_sql(CLEAN_LISTINGS, odd_dir)):
        for row in table.to_pylist():
            listing_details[row["listing_id"]] |= row
    for row in (
        enriched_df.drop("recommender", "query_id", "rank", "score")
        .distinct()
        .collect()
    ):
        assert row.asDict() == {
            name: listing_details[row.listing_id].get(name) for name in row.asDict()
        }
    assert read_csv_folder(tmp_path / "reports" / "unknown_stations")

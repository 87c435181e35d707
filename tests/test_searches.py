"""Test neighbour, site, facility and similarity searches against brute-force results."""

import math
import random

import numpy as np
import pytest

from dwellscope.functions.geodesic import geodesic_metres
from dwellscope.operators.nearest_site import with_nearest_sites
from dwellscope.operators.neighbours import BAND_WIDTH, NeighbourSearch
from dwellscope.operators.proximity import with_facility_distance
from dwellscope.operators.similarity import SimilaritySearch
from dwellscope.plans import lookalikes
from dwellscope.sources.tables import Tables
from tests import brute_force
from tests.comparison import collect_ranked_lists

AXES = ["x", "y", "z"]
EDGE_CASE_POINTS = [
    (None, 1.0),
    (95.0, 1.0),
    (1.0, 181.0),
    (-1.3, -16.2),
    (89.9, 0.0),
    (0.0, -180.0),
]


def generate_skewed_points(count: int, seed: int) -> dict[int, tuple]:
    """Generate an even mix of identical points, grid points with ties and multi-scale points."""
    rng = random.Random(seed)
    generators = [
        lambda: (3.0, 3.0, 0.0),
        lambda: tuple(float(rng.randrange(-3, 4)) for _ in AXES),
        lambda: tuple(rng.gauss(0, 10 ** rng.randrange(-7, 9)) for _ in AXES),
    ]
    return {key: rng.choice(generators)() for key in rng.sample(range(10**6), count)}


def create_df_with_ids(spark, rows_by_id: dict[int, tuple], columns_ddl: str):
    return spark.createDataFrame(
        [(key, *row) for key, row in rows_by_id.items()], f"id long, {columns_ddl}"
    )


def create_points_df(spark, points: dict[int, tuple]):
    return create_df_with_ids(spark, points, "x double, y double, z double")


@pytest.mark.parametrize("k", [1, 10, 40])
def test_neighbours_match_brute_force(spark, at_any_size, k):
    candidates = generate_skewed_points(900, seed=1)
    queries = generate_skewed_points(200, seed=2)
    search = NeighbourSearch.over(create_points_df(spark, candidates), "id", AXES, k)
    actual = search.join(create_points_df(spark, queries), "id").collect()
    expected = {
        key: brute_force.nearest_neighbours(point, candidates, k)
        for key, point in queries.items()
    }
    assert collect_ranked_lists(actual, "id", "neighbour_id", "distance") == expected


@pytest.mark.parametrize("count", [0, 1, 4])
def test_graph_is_complete_with_fewer_than_k_rows(spark, count):
    points_df = create_points_df(spark, generate_skewed_points(count, seed=3))
    search = NeighbourSearch.over(points_df, "id", AXES, 10)
    for graph in (
        search.graph(points_df, "id"),
        search.approximate_graph(points_df, "id", 0.9),
    ):
        edges = graph.collect()
        assert len(edges) == count**2
        assert all(
            (edge["rank"] == 1) == (edge.id == edge.neighbour_id) for edge in edges
        )


def recall(approximate: dict, exact: dict) -> float:
    hits = sum(
        distance.expected <= exact[key][-1][1].expected + 1e-6
        for key, edges in approximate.items()
        for _, distance in edges[1:]
    )
    return hits / sum(len(edges) - 1 for edges in exact.values())


def test_low_recall_falls_back_to_exact_search(spark):
    points_df = create_points_df(spark, generate_skewed_points(600, seed=4))
    search = NeighbourSearch.over(points_df, "id", AXES, 10)
    exact, without_fallback, with_fallback = (
        collect_ranked_lists(graph.collect(), "id", "neighbour_id", "distance")
        for graph in (
            search.graph(points_df, "id"),
            search.approximate_graph(points_df, "id", min_recall=0.0, band=1),
            search.approximate_graph(points_df, "id", min_recall=0.99, band=1),
        )
    )
    assert recall(without_fallback, exact) < 0.99 <= recall(with_fallback, exact)


def test_approximate_listing_graph_meets_min_recall(spark, odd_dir):
    exact, approximate = (
        collect_ranked_lists(
            query(spark, odd_dir).collect(), "listing_id", "neighbour_id", "distance"
        )
        for query in (
            lookalikes.listing_neighbour_graph,
            lookalikes.listing_neighbour_graph_approx,
        )
    )
    assert {key: edges[0] for key, edges in approximate.items()} == {
        key: (key, 0) for key in exact
    }
    assert recall(approximate, exact) >= 0.9


def test_approximate_graph_compares_fewer_pairs(spark, larger_dir):
    listings_df = lookalikes.select_size_features(Tables(spark, larger_dir)["listings"])
    search = NeighbourSearch.over(
        listings_df, "listing_id", lookalikes.SIZE_AND_ROOMS, 10
    )
    approximate_df = search.approximate_graph(listings_df, "listing_id", 0.9)
    assert "index" not in vars(search)
    graphs = (approximate_df, search.graph(listings_df, "listing_id"))
    ranked_lists = (
        collect_ranked_lists(g.collect(), "listing_id", "neighbour_id", "distance")
        for g in graphs
    )
    assert recall(*ranked_lists) >= 0.9

    exact_pair_counts = []

    def bounds_spy(pairs_df):
        exact_pair_counts.append(pairs_df.count())
        return search.index.euclidean_bounds(10)(pairs_df)

    search.index.search(listings_df, bounds_spy)
    assert search.band_lists(BAND_WIDTH).groupBy().sum("compared").first()[
        0
    ] < 0.8 * sum(exact_pair_counts)


def test_bands_stay_within_their_group(spark):
    points_df = spark.range(40).selectExpr(
        "id", "id % 2 AS side", "double(id) AS x", "0D AS y"
    )
    search = NeighbourSearch.over(points_df, "id", ["x", "y"], 3, by=["side"])
    approximate_df = search.approximate_graph(points_df, "id", min_recall=0.0)
    assert sorted(approximate_df.collect()) == sorted(
        search.graph(points_df, "id").collect()
    )


def create_locations_df(spark, locations: dict[int, tuple]):
    return create_df_with_ids(spark, locations, "lat double, lng double")


def generate_locations(count: int, seed: int) -> dict[int, tuple]:
    """Generate two location clusters, one on the antimeridian, plus duplicate and invalid points."""
    rng = random.Random(seed)
    locations = []
    for _ in range(count):
        lat, lng = rng.choice([(1.3, 163.8), (-17.0, 180.0)])
        stddev = rng.choice([0.002, 0.1])
        locations.append(
            (rng.gauss(lat, stddev), (rng.gauss(lng, stddev) + 180) % 360 - 180)
        )
    locations += [*locations[:20], *EDGE_CASE_POINTS[:3]]
    return dict(zip(rng.sample(range(10**6), len(locations)), locations))


def test_nearest_sites_match_brute_force(spark, at_any_size):
    rng = random.Random(5)
    uniform_points = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(60)]
    queries = generate_locations(150, seed=6) | dict(
        enumerate([*uniform_points, *EDGE_CASE_POINTS], start=10**6)
    )
    sites = generate_locations(600, seed=7)
    sites_df = create_locations_df(spark, sites).selectExpr(
        "*", "IF(id % 5 = 0, 'a', 'b') AS kind"
    )
    result_df = with_nearest_sites(
        create_locations_df(spark, queries), sites_df, ["a", "b", "c"], "id", "id"
    )

    results = result_df.collect()
    assert sorted(row.id for row in results) == sorted(queries)
    assert all(row.nearest_c is None for row in results)
    for kind in "ab":
        site_ids = [
            site_id
            for site_id in sorted(sites)
            if (site_id % 5 == 0) == (kind == "a")
            and brute_force.is_valid_coordinate(*sites[site_id])
        ]
        positions = brute_force.position(
            *np.array([sites[site_id] for site_id in site_ids]).T
        )
        for row in results:
            nearest = row[f"nearest_{kind}"]
            if not brute_force.is_valid_coordinate(row.lat, row.lng):
                assert nearest is None
                continue
            distances = geodesic_metres(
                np.tile(brute_force.position(row.lat, row.lng), (len(site_ids), 1)),
                positions,
            )
            assert (nearest.site.id, nearest.metres) == (
                site_ids[distances.argmin()],
                pytest.approx(distances.min()),
            )


def test_facility_distances_match_brute_force(spark, at_any_size):
    queries = generate_locations(300, seed=8)
    facilities = generate_locations(300, seed=9)
    input_dfs = (create_locations_df(spark, points) for points in (queries, facilities))
    result_df = with_facility_distance(*input_dfs, radius=1500, spread_by=["id"])
    projected_sites = [
        brute_force.mercator(*point)
        for point in facilities.values()
        if brute_force.is_valid_coordinate(*point)
    ]

    def get_expected_distance(point: tuple) -> float | None:
        if not brute_force.is_valid_coordinate(*point):
            return None
        min_distance = min(
            math.dist(brute_force.mercator(*point), site) for site in projected_sites
        )
        return pytest.approx(min_distance) if min_distance < 1500 else None

    assert sorted(result_df.select("id", "facility_distance").collect()) == [
        (key, get_expected_distance(queries[key])) for key in sorted(queries)
    ]


def test_facility_radius_is_exclusive(spark, at_any_size):
    facility_df = create_locations_df(spark, {0: (0.0, 0.0)})
    points_df = create_locations_df(spark, {1: (0.0, 1.0), 2: (0.0, 0.999999)})
    radius = brute_force.mercator(0.0, 1.0)[0]
    result_df = with_facility_distance(points_df, facility_df, radius, spread_by=["id"])
    assert [row.id for row in result_df.dropna().collect()] == [2]
    unmatched_df = with_facility_distance(
        points_df, facility_df.limit(0), radius, spread_by=["id"]
    )
    assert unmatched_df.dropna().isEmpty()


ATTRIBUTE_SCHEMA = "a string, b double, c int, d string"


def profiles(count: int, seed: int) -> dict[int, tuple]:
    rng = random.Random(seed)
    choices = [
        ["x", "x", "y", "", None],
        [0.0, -0.0, 2.5, None],
        [*range(9), None],
        ["x", None],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
    rows += [(None,) * 4, (f"only in {seed}", None, None, None)]
    return dict(zip(rng.sample(range(10**6), len(rows)), rows))


def test_similarity_rankings_match_brute_force(spark, at_any_size):
    catalog = profiles(300, seed=1)
    queries = profiles(150, seed=2)
    search = SimilaritySearch.over(
        create_df_with_ids(spark, catalog, ATTRIBUTE_SCHEMA), "id", "abcd", k=7
    )
    actual = search.join(
        create_df_with_ids(spark, queries, ATTRIBUTE_SCHEMA), "id"
    ).collect()
    expected = {
        key: brute_force.most_similar(query, catalog, 7)
        for key, query in queries.items()
    }
    assert collect_ranked_lists(actual, "id", "match_id", "sim_score") == expected


def test_pooled_scores_average_all_queries_per_owner(spark):
    catalog = profiles(300, seed=3)
    queries = profiles(90, seed=4)
    search = SimilaritySearch.over(
        create_df_with_ids(spark, catalog, ATTRIBUTE_SCHEMA), "id", "abcd", k=4
    )
    queries_df = create_df_with_ids(spark, queries, ATTRIBUTE_SCHEMA).selectExpr(
        "*", "id % 60 AS owner"
    )
    actual = (
        search.pool(queries_df, "owner")
        .select("owner", "match_id", "sim_score")
        .collect()
    )
    expected = []
    for owner in range(60):
        owner_queries = [query for key, query in queries.items() if key % 60 == owner]
        scores = brute_force.pooled_top_k_scores(owner_queries, catalog, 4)
        expected += [(owner, key, pytest.approx(scores[key])) for key in sorted(scores)]
    assert sorted(actual) == expected

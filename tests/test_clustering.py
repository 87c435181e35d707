"""Test k-means, silhouette, Ward, DBSCAN and components against reference implementations."""

import numpy as np
import pytest

from dwellscope.operators.clustering import kmeans
from dwellscope.operators.clustering.components import connected_components
from dwellscope.operators.clustering.dbscan import Dbscan
from dwellscope.operators.clustering.pca import fit_pca
from dwellscope.operators.clustering.point_cloud import Cells, PointCloud
from dwellscope.operators.clustering.silhouette import evaluate_cluster_counts
from dwellscope.operators.clustering.ward import cut_dendrogram, with_ward_segments
from tests import brute_force

XY = ["x", "y"]


def create_points_df(spark, points):
    rows = [(point_id, *map(float, point)) for point_id, point in enumerate(points)]
    return spark.createDataFrame(rows, "id long, x double, y double")


@pytest.fixture(scope="module")
def island() -> np.ndarray:
    """Return 40 small clusters, with a third of all rows at one point, plus extreme outliers."""
    rng = np.random.default_rng(0)
    centres = rng.uniform([1.2, 163.6], [1.5, 164.0], (40, 2))
    points = rng.normal(centres[rng.integers(40, size=2000)], 0.008)
    return np.vstack(
        [points, np.tile(points[0], (1000, 1)), [[-41, -33], [17, 131], [1.3, 160]]]
    )


@pytest.fixture(scope="module")
def island_cloud(spark, island) -> PointCloud:
    return PointCloud.of(create_points_df(spark, island), XY)


def test_cell_summary_counts_each_point_once(island, island_cloud):
    cells = island_cloud.cells
    assert not island_cloud.is_exact
    assert cells.weights.sum() == len(island)
    assert cells.weights @ cells.means == pytest.approx(island.sum(axis=0))


def test_k_sweep_approximates_reference_wss_and_silhouette(island, island_cloud):
    sweep = evaluate_cluster_counts(island_cloud, [1, 2, 5, 6, 10, 29]).collect()
    assert [row.k for row in sweep] == [1, 2, 5, 6, 10, 29]
    assert sweep[0].silhouette is None
    for row in sweep:
        distances = brute_force.distances(island, np.array(row.centres))
        labels = distances.argmin(axis=1)
        assert row.centres == sorted(row.centres) and len(set(labels)) == row.k
        assert row.wss == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert row.wss <= 1.01 * brute_force.sum_of_squares(island, labels)
        assert row.wss <= 1.1 * brute_force.kmeans_cost(island, row.k)
        if row.k > 1:
            assert row.silhouette == pytest.approx(
                brute_force.silhouette(island, labels), abs=0.01
            )


def test_clusters_do_not_depend_on_row_order(spark, island, island_cloud):
    reordered_cloud = PointCloud.of(
        create_points_df(spark, island[::-1]).repartition(5), XY
    )
    assert kmeans.fit_kmeans(reordered_cloud, 10).centres == pytest.approx(
        kmeans.fit_kmeans(island_cloud, 10).centres, rel=1e-12
    )


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_settle", lambda cells, centres: (np.array([[0.0, 0], [99, 99]]), 0)
    )
    cloud = PointCloud.of(create_points_df(spark, [(0, 0), (0, 2), (8, 0), (8, 2)]), XY)
    assert kmeans.fit_kmeans(cloud, 2).centres.tolist() == [[0, 1], [8, 1]]


@pytest.mark.parametrize(
    "points", [[], [(0.1, 0.7)] * 3, [(0.1, 0.7)] * 3 + [(0.1, 0.2)]]
)
def test_fewer_distinct_points_than_clusters(spark, points):
    df = create_points_df(spark, points)
    distinct = sorted(set(points))
    cloud = PointCloud.of(df, XY)
    model = kmeans.fit_kmeans(cloud, 10)
    assert (list(map(tuple, model.centres)), model.wss) == (distinct, 0)
    assert evaluate_cluster_counts(cloud, range(1, 10)).count() == len(distinct)
    labelled_df = with_ward_segments(df, cloud, 4).withColumn(
        "cluster", model.cluster()
    )
    result_df = model.with_centre(labelled_df, "cluster", ["cx", "cy"]).select(
        "segment", "cluster", "cy"
    )
    assert result_df.collect() == [
        (distinct.index(p), distinct.index(p), p[1]) for p in points
    ]


def test_silhouette_is_exact_on_small_input_and_singleton_scores_zero(spark):
    points = np.array([(0, 0), (0, 0), (0, 1), (9, 9), (9, 8), (70, 70)], dtype=float)
    actual = (
        evaluate_cluster_counts(PointCloud.of(create_points_df(spark, points), XY), [3])
        .first()
        .silhouette
    )
    assert actual == pytest.approx(
        brute_force.silhouette(points, np.array([0, 0, 0, 1, 1, 2]))
    )


def test_cell_summary_has_sufficient_resolution_or_raises(spark):
    df = create_points_df(spark, np.random.default_rng(0).lognormal(size=(3000, 2)))
    assert PointCloud.of(df, XY).cells.is_fine()
    with pytest.raises(ValueError, match="too few"):
        PointCloud.of(df, XY, max_cells=2)


def test_ward_is_exact_on_small_input(spark):
    points = np.random.default_rng(1).lognormal(size=(100, 2))
    points = np.vstack([points, points[:15], points[:15]])
    df = create_points_df(spark, points)
    cloud = PointCloud.of(df, XY)
    expected_groups = brute_force.ward(points, 4)[0]
    merge_costs = brute_force.ward(points, 1)[1]

    rows = with_ward_segments(df, cloud, 4).collect()
    actual_groups = [
        frozenset(row.id for row in rows if row.segment == segment)
        for segment in range(4)
    ]
    assert actual_groups == sorted(
        expected_groups, key=lambda group: points[list(group), 0].mean()
    )
    assert all(row.segment_size == len(actual_groups[row.segment]) for row in rows)
    heights = [merge.height for merge in cut_dendrogram(cloud.cells, 20)[0]]
    assert heights == pytest.approx(np.sqrt(2 * np.array(merge_costs[:-21:-1])))


@pytest.mark.parametrize("seed", range(3))
def test_ward_on_cell_summary_approximates_exact_cost(spark, seed):
    points = np.random.default_rng(seed).lognormal([13.6, 7], [0.8, 0.4], (3000, 2))
    df = create_points_df(spark, points)
    rows = with_ward_segments(df, PointCloud.of(df, XY), 4).orderBy("id").collect()
    exact_branches = cut_dendrogram(
        Cells(np.ones(len(points)), points, points, points), 3
    )[1]
    exact_cost = sum(
        points[branch.cells()].var(axis=0).sum() * branch.size
        for branch in exact_branches
    )
    assert {row.segment for row in rows} == {0, 1, 2, 3}
    assert (
        brute_force.sum_of_squares(points, (row.segment for row in rows))
        <= 1.2 * exact_cost
    )


@pytest.mark.parametrize("max_task_edges", [20, 10_000])
def test_connected_components_of_long_chains_and_stars(spark, max_task_edges):
    nodes = np.random.default_rng(2).permutation(900).tolist()
    chain = nodes[:500]
    star = nodes[500:800]
    pairs = nodes[800:]
    groups = [chain, star, *zip(pairs[::2], pairs[1::2])]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), *groups[2:]]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), max_task_edges
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def generate_dbscan_points() -> np.ndarray:
    rng = np.random.default_rng(3)
    # Only the midpoints of two facing arcs are within eps of each other, and they are not extreme
    # points along any axis or diagonal.
    angles = np.radians([0, 22.5, 45, 90, 180, 270])
    arc = 0.04 * np.column_stack([np.cos(angles), np.sin(angles)])
    point_sets = [
        rng.normal(0, 0.3, (500, 2)),
        rng.uniform(-4, 4, (900, 2)),
        np.tile([1.0, 1.0], (400, 1)),
        np.column_stack([np.arange(0, 30, 0.25).repeat(2), np.full(240, 9.0)]),
        *(
            np.vstack([arc, arc[1] / 0.04 * centre_distance - arc]) + offset
            for centre_distance, offset in ((0.329, 20), (0.331, 30))
        ),
        np.tile([1e18, -1e18], (3, 1)),
    ]
    return rng.permutation(np.vstack(point_sets))


@pytest.mark.parametrize(("eps", "min_points"), [(0.25, 4), (0.3, 7)])
def test_dbscan_matches_brute_force(spark, at_any_size, eps, min_points):
    points = generate_dbscan_points()
    expected = brute_force.dbscan(dict(enumerate(points)), eps, min_points)
    dbscan = Dbscan(create_points_df(spark, points), "id", eps, min_points)
    assert sorted(dbscan.clusters().collect()) == [
        (point_id, *label) for point_id, label in expected.items()
    ]
    noise_count = sum(role == "noise" for _, role in expected.values())
    assert dict(dbscan.noise_counts().collect()) == {
        -1: noise_count,
        0: len(points) - noise_count,
    }


@pytest.mark.parametrize("points", [[], [(0, 0), (5, 5)]])
def test_dbscan_without_core_points_labels_all_as_noise(spark, points):
    labels_df = Dbscan(create_points_df(spark, points), "id", 0.25, 4).clusters()
    assert sorted(labels_df.collect()) == [
        (point_id, -1, "noise") for point_id in range(len(points))
    ]


@pytest.mark.parametrize("points", [[], [(1, 2)], [(0.1, 2)] * 7])
def test_pca_returns_none_without_variance(spark, points):
    assert fit_pca(create_points_df(spark, points), XY) is None

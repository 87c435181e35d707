"""Job that profiles the market and segments it with four clustering methods for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellscope.concurrency import run_concurrently
from dwellscope.jobs.features import FeatureTables
from dwellscope.operators.clustering.kmeans import fit_kmeans
from dwellscope.operators.clustering.pca import fit_pca
from dwellscope.operators.clustering.point_cloud import PointCloud
from dwellscope.operators.clustering.ward import with_ward_segments
from dwellscope.operators.profiling import box_stats, table_info
from dwellscope.operators.quantiles import count_values
from dwellscope.plans import segments
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.tables import Tables
from dwellscope.workspace import releasing_scratch

_SEGMENT_COLUMNS = ["ward_segment", "kmeans_segment", "dbscan_cluster", "pca_segment"]
_STUDY_COLUMNS = (
    "listing_id",
    "size_sqft",
    "price",
    "ward_segment",
    "kmeans_segment",
    "dbscan_cluster",
    *segments.PCA_SCORES,
    "pca_segment",
)


@releasing_scratch
def market_segmentation_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Segment listings by Ward, k-means and DBSCAN on size and price, and by k-means on PCA scores.

    Each method is fitted independently. Writes ``segments``, and reports per-column null and box
    plot statistics, segment sizes, k-means segment means and the principal components.
    """
    writer = OutputWriter(spark, output_dir)
    features = FeatureTables(Tables(spark, input_dir), features_dir).training

    def profile_features() -> None:
        box_plot_stats = box_stats(features, segments.PCA_COLUMNS)
        writer.reports(columns=table_info(features), box_stats=box_plot_stats)

    def segment_by_pca() -> DataFrame:
        pca = fit_pca(features, segments.PCA_COLUMNS)
        writer.reports(
            explained_variance=segments.explained_variance(spark, pca),
            loadings=segments.loadings(spark, pca),
        )
        scored = segments.with_pca_scores(features, pca)
        model = fit_kmeans(
            PointCloud.of(scored, segments.PCA_SCORES), segments.KMEANS_SEGMENTS, seed
        )
        return scored.withColumn("pca_segment", model.cluster())

    dbscan_clusters, labelled, point_cloud, _ = run_concurrently(
        spark,
        lambda: segments.size_price_dbscan(features).clusters(),
        segment_by_pca,
        lambda: PointCloud.of(features, segments.PRICE_AND_SIZE),
        profile_features,
    )
    labelled = (
        with_ward_segments(labelled, point_cloud, segments.WARD_SEGMENTS)
        .withColumnRenamed("segment", "ward_segment")
        .withColumn(
            "kmeans_segment",
            fit_kmeans(point_cloud, segments.KMEANS_SEGMENTS, seed).cluster(),
        )
        .join(
            dbscan_clusters.selectExpr("listing_id", "cluster AS dbscan_cluster"),
            "listing_id",
            "left",
        )
    )
    assignments = writer.table("segments", labelled.select(*_STUDY_COLUMNS))
    kmeans_members = features.join(
        assignments.select("listing_id", "kmeans_segment").dropna(), "listing_id"
    )
    sizes = count_values(
        assignments.unpivot([], _SEGMENT_COLUMNS, "method", "value"), ["method"]
    )
    writer.reports(
        segment_sizes=sizes.toDF("method", "segment", "listing_count"),
        kmeans_profile=segments.segment_profile(kmeans_members, "kmeans_segment"),
    )
    return assignments

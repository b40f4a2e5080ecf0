"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, log1p

from tallyhouse.reports.customers import compute_rfm_metrics
from tallyhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "purchase_days", "spend")
_SEEDS = (1, 2, 3)


def segment_customers(f_sales: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized RFM metrics.

    Segments are numbered from 0 in descending order of spend.
    """
    rfm_df = materialize(compute_rfm_metrics(f_sales))
    feature_stats = rfm_df.selectExpr(
        *(
            f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in _RFM_COLUMNS
        )
    ).first()
    scaled_features = [
        (log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(_RFM_COLUMNS, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(0))

    points_df = rfm_df.withColumn("point", array(*scaled_features))
    centres = sorted(
        _fit_cluster_centres(points_df, segments), key=lambda centre: -centre[-1]
    )
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centre)
        )
        for centre in centres
    )
    return (
        points_df.withColumn("distances", expr(f"array({', '.join(distance_exprs)})"))
        .withColumn(
            "segment", expr("int(array_position(distances, array_min(distances))) - 1")
        )
        .drop("point", "distances")
    )


def _fit_cluster_centres(points_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centres of non-empty k-means clusters, retrying with a new seed if any is empty."""
    features_df = points_df.select(array_to_vector("point").alias("features"))
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
        centres = [centre.tolist() for centre, size in clusters if size]
        if len(centres) == num_clusters:
            break
    return centres

"""Cluster municipalities by fleet composition."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, expr, lit, struct

from carparc.functions.aggregates import sum_where
from carparc.operators.scratch import materialize_with_metrics
from carparc.schemas import PLACE

# Clustering features: the share of a place's fleet that satisfies each condition.
SHARE_CONDITIONS = {
    "old_share": "ano < 2000",
    "middle_share": "ano BETWEEN 2000 AND 2014",
    "recent_share": "ano >= 2015",
    "imported_share": "imported",
}


def build_place_features(cars: DataFrame) -> DataFrame:
    """Compute each non-null place's fleet shares over all months. Needs the ``imported`` column of ``Layers.cars``."""
    vehicles = col("qtd_veiculos")
    shares = [
        (sum_where(expr(condition), vehicles) / F.sum(vehicles)).alias(name)
        for name, condition in SHARE_CONDITIONS.items()
    ]
    return cars.dropna(subset=PLACE).groupBy(*PLACE).agg(*shares)


def _fit_best_kmeans(
    features_df: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Return the best of several k-means runs, since a run can hit a poor local optimum or leave a cluster empty."""
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-4).fit(features_df)
        for seed in range(num_runs)
    ]
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )


def segment_places(
    places: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``build_place_features``, numbered from oldest to newest fleet."""
    feature_struct = struct(*SHARE_CONDITIONS)
    places, metrics = materialize_with_metrics(
        places, "places", any_differ=F.min(feature_struct) != F.max(feature_struct)
    )
    if not metrics["any_differ"]:
        return places.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_CONDITIONS), outputCol="features"
    ).transform(places)
    model = _fit_best_kmeans(features_df, num_segments, num_runs)
    recency_scores = [recent - old for old, _, recent, _ in model.clusterCenters()]
    oldest_first = lit(
        sorted(range(len(recency_scores)), key=recency_scores.__getitem__)
    )
    segment = array_position(oldest_first, col("prediction")) - 1
    return model.transform(features_df).select(
        *places.columns, segment.cast("int").alias("segment")
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the place count and mean fleet shares for each segment."""
    return segmented.groupBy("segment").agg(
        count("*").alias("places"),
        *[avg(name).alias(name) for name in SHARE_CONDITIONS]
    )

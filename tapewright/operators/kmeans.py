"""K-means clustering that is deterministic across runs and input partitionings."""

import math
from itertools import count, islice
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, zip_with

from tapewright.operators.latest import top_rows
from tapewright.scratch import materialise

_POINTS_PER_TASK = 200_000


class Clustering(NamedTuple):
    """Input rows with `cluster` and `squared_distance` added, and a (cluster, size, mean) summary."""

    members: DataFrame
    means: DataFrame


def fit_kmeans(
    df: DataFrame,
    features_col: str,
    num_clusters: int,
    num_runs: int = 3,
    tolerance: float = 0.002,
) -> Clustering:
    """Cluster all rows by the array column `features_col`, numbering clusters by descending size.

    MLlib initialises from all distinct points and iterates until no centroid moves by more than
    `tolerance` times their spread. It only finds a local optimum, so the best of `num_runs` runs
    with no empty cluster is used. With too few distinct points, each becomes its own cluster.
    """
    df = materialise(df)
    points = materialise(df.groupBy(features_col).agg(F.count("*").alias("_weight")))
    num_points = points.count()
    if min(num_points, num_clusters) < 2:
        labelled = df.withColumn("_label", lit(0))
    else:
        model = _fit_best_model(
            points,
            features_col,
            num_points,
            min(num_clusters, num_points),
            num_runs,
            tolerance,
        )
        labelled = model.transform(
            df.withColumn("_point", array_to_vector(col(features_col)))
        )

    mean = vector_to_array(Summarizer.mean(array_to_vector(col(features_col))))
    cluster_stats = labelled.groupBy("_label").agg(
        (-F.count("*")).alias("_order"), mean.alias("mean")
    )
    ranked = materialise(
        top_rows(cluster_stats, ["_order", "_label"], num_clusters, "_rank")
    )
    means = ranked.selectExpr(
        "_label", "_rank - 1 AS cluster", "-_order AS size", "mean"
    )
    squared_diffs = zip_with(
        features_col, means["mean"], lambda x, centre: (x - centre) ** 2
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    members = labelled.join(broadcast(means), "_label").select(
        *(df[name] for name in df.columns),
        "cluster",
        squared_distance.alias("squared_distance"),
    )
    return Clustering(members, means.drop("_label"))


def _fit_best_model(
    points: DataFrame,
    features_col: str,
    num_points: int,
    num_clusters: int,
    num_runs: int,
    tolerance: float,
) -> KMeansModel:
    """Return the lowest-cost model from `num_runs` runs with no empty cluster.

    MLlib's sampling depends on partitioning and row order, so both are derived from the data alone.
    """
    partitioned = points.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), features_col
    )
    point = array_to_vector(col(features_col)).alias("_point")
    points = materialise(
        partitioned.sortWithinPartitions(features_col).select(point, "_weight")
    )
    variances = points.select(Summarizer.variance(col("_point"))).first()[0]
    estimator = KMeans(
        featuresCol="_point",
        weightCol="_weight",
        predictionCol="_label",
        k=num_clusters,
        tol=tolerance * math.sqrt(sum(variances)),
        maxIter=2**31 - 1,
    )
    models = (estimator.setSeed(seed).fit(points) for seed in count())
    valid_models = (model for model in models if all(model.summary.clusterSizes))
    return min(
        islice(valid_models, num_runs), key=lambda model: model.summary.trainingCost
    )

"""K-means clustering of meters by load profile or by mean load."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    stddev_pop,
    when,
)

from wattspan.operators.activity import MOSTLY_ACTIVE, MOSTLY_INACTIVE
from wattspan.operators.components import (
    Components,
    principal_components,
    profile_vectors,
    standardize_days,
)
from wattspan.operators.daily import DailyUsage
from wattspan.operators.profiling import level_and_volatility
from wattspan.session import run_concurrently
from wattspan.sources.scratch import cached, materialize

INACTIVE_CLUSTER = -1
SEED = 42
N_STARTS = 5
_MIN_TASKS = 4
_METERS_PER_TASK = 100_000


def kmeans(
    points: DataFrame, features_col: str, n_clusters: int, seed: int = SEED
) -> DataFrame:
    """Assign a ``cluster`` to each ``meter`` row, numbered from 0 by first centroid coordinate.

    Returns fewer than ``n_clusters`` clusters only if there are fewer distinct points. Keeps the
    lowest-cost fit of several random initializations. Initialization depends on row order, so
    rows are partitioned and sorted by meter to make the result deterministic.
    """
    points = materialize(points, "points")
    n_points, n_distinct, stddev = points.agg(
        count("*"), count_distinct(features_col), stddev_pop(get(features_col, 0))
    ).first()
    k = min(n_clusters, n_distinct)
    if k < 2:
        return points.withColumn("cluster", lit(0))

    vectors = points.withColumn("features", array_to_vector(col(features_col)))
    training_df = vectors.repartition(
        _MIN_TASKS + n_points // _METERS_PER_TASK, "meter"
    )
    training_df = training_df.sortWithinPartitions("meter").select("features")

    def fit(run: int) -> KMeansModel:
        # Use k init steps, since a few very large meters can take all the samples of one step.
        estimator = KMeans(
            k=k, seed=seed + run, initSteps=k, maxIter=300, tol=1e-7 * stddev
        )
        return estimator.fit(training_df)

    with cached(training_df):
        models = run_concurrently(
            points.sparkSession, (partial(fit, run) for run in range(N_STARTS))
        )
        # Round costs to ignore summation-order differences; ties go to the earliest run.
        model = min(
            models, key=lambda candidate: float(f"{candidate.summary.trainingCost:.9e}")
        )
        non_empty_ids = [
            cluster_id
            for cluster_id, size in enumerate(model.summary.clusterSizes)
            if size
        ]
    centers = model.clusterCenters()
    sorted_ids = sorted(
        non_empty_ids, key=lambda cluster_id: tuple(centers[cluster_id])
    )
    cluster = (array_position(lit(sorted_ids), col("prediction")) - 1).cast("int")
    return model.transform(vectors).select(*points.columns, cluster.alias("cluster"))


def cluster_by_level(
    usage: DailyUsage, n_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each meter's ``mean_kwh`` and ``cluster``; cluster 0 has the lowest mean load."""
    levels = level_and_volatility(usage).select("meter", "mean_kwh")
    return cluster_levels(levels, "mean_kwh", n_clusters, seed)


def cluster_levels(
    levels: DataFrame, level_col: str, n_clusters: int, seed: int = SEED
) -> DataFrame:
    points = levels.withColumn("point", array(level_col))
    return kmeans(points, "point", n_clusters, seed).drop("point")


def fit_profile_pca(usage: DailyUsage, n_components: int) -> Components:
    """Fit PCA on the standardized profiles, using only days with variance across meters."""
    standardized = standardize_days(usage)
    informative = standardized.withColumn("z", when(col("informative"), col("z")))
    profiles = profile_vectors(informative, "z").withColumn(
        "profile", array_compact("profile")
    )
    return principal_components(materialize(profiles, "profiles"), n_components)


def component_scores(usage: DailyUsage, n_components: int = 20) -> DataFrame:
    """Return one row per meter and component, with its score and explained variance ratio."""
    scores, variance_shares = fit_profile_pca(usage, n_components)
    scores = materialize(scores, "scores")
    k = max(0, min(n_components, usage.span.n_days, scores.count() - 1))
    components = scores.withColumn(
        "index", explode(lit(list(range(k))).cast("array<int>"))
    )

    def get_component_value(values):
        return coalesce(get(values, "index"), lit(0.0))

    return components.select(
        "meter",
        (col("index") + 1).alias("component"),
        get_component_value(col("scores")).alias("score"),
        get_component_value(lit(variance_shares).cast("array<double>")).alias(
            "variance_share"
        ),
    )


def cluster_by_profile(
    usage: DailyUsage,
    activity: DataFrame,
    n_components: int = 20,
    n_clusters: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster mostly active meters by their PCA scores and assign the rest to cluster -1."""
    active_usage = usage.only(activity.filter(col("status") == MOSTLY_ACTIVE))
    scores = fit_profile_pca(active_usage, n_components).scores
    return with_inactive_cluster(activity, kmeans(scores, "scores", n_clusters, seed))


def with_inactive_cluster(activity: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``meter``, ``status`` and ``cluster``, with cluster -1 for mostly inactive meters.

    Active meters take their assignment from ``clusters`` and are dropped if they have none.
    """
    is_inactive = col("status") == MOSTLY_INACTIVE
    cluster = when(is_inactive, INACTIVE_CLUSTER).otherwise(col("cluster"))
    assigned = activity.join(clusters.select("meter", "cluster"), "meter", "left")
    return assigned.select("meter", "status", cluster.alias("cluster")).dropna(
        subset="cluster"
    )

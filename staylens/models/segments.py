"""Behavioural segmentation of users by page views, plan views and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS, has_user, in_stage, is_page_view
from staylens.rules import DEFAULT_RULES, Rules, Stage
from staylens.runtime import checkpointed, run_concurrently

COUNT_COLUMNS = ("page_views", "plan_views", "active_days")
SEEDS = (1, 2, 3)


def visitor_segments(
    events: DataFrame, num_segments: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster users across all datasets on their log-scaled activity counts. Segment 0 is the least active.

    Many users have identical counts, so k-means runs on the distinct points, weighted by user count.
    It can converge to a poor local optimum, so the lowest-cost model from several seeds is used.
    """
    users = checkpointed(
        events.filter(has_user())
        .groupBy(*USER_KEYS)
        .agg(
            F.count_if(is_page_view(rules)).alias("page_views"),
            F.count_if(in_stage(rules, Stage.PLAN_SELECTION)).alias("plan_views"),
            F.count_distinct("event_date").alias("active_days"),
        )
    ).withColumn(
        "features", F.array(*(F.zeroifnull(F.log1p(name)) for name in COUNT_COLUMNS))
    )
    points = checkpointed(
        users.groupBy("features").count().sortWithinPartitions("features")
    )
    num_clusters = points.limit(num_segments).count()
    if num_clusters < 2:
        return users.select(
            "dataset", "user_pseudo_id", *COUNT_COLUMNS, F.lit(0).alias("segment")
        )

    estimators = (
        KMeans(k=num_clusters, weightCol="count", maxIter=100, seed=seed)
        for seed in SEEDS
    )
    models = run_concurrently(
        events.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = (
        F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    ).cast("int")
    return best_model.transform(users).select(
        "dataset", "user_pseudo_id", *COUNT_COLUMNS, segment.alias("segment")
    )

"""Lifestyle segmentation: cluster users by the frequency of each habit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.splits import SEED
from daybook.functions.sql import exprs
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.runtime import checkpoint
from daybook.sources.tables import create_local_df

HABIT_SHARE_COLUMNS = (
    "sleep_share",
    "steps_share",
    "exercise_share",
    "coffee_share",
    "water_share",
    "alcohol_share",
    "junk_share",
)

_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 20
_USERS_PER_TASK = 200_000
_MIN_TASKS = 4


def build_habit_profiles(
    days_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the fraction of each user's logged days that meet each habit condition."""
    habit_conditions = (
        f"sleep_hours >= {limits.sql('sleep_hours')}",
        f"steps >= {limits.sql('steps')}",
        f"exercise_min >= {limits.sql('exercise_min')}",
        f"coffee_cups > {limits.sql('coffee_cups')}",
        f"water_ml >= {limits.sql('water_ml')}",
        "alcohol_units > 0",
        "junk_food = 1",
    )
    share_exprs = (
        f"count_if({condition}) / count(*) AS {name}"
        for name, condition in zip(HABIT_SHARE_COLUMNS, habit_conditions, strict=True)
    )
    return days_df.groupBy("user_id").agg(*exprs(*share_exprs))


def assign_segments(profiles_df: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add a k-means ``segment`` column, with no empty segments.

    With at most ``n_segments`` distinct profiles, each gets its own segment.

    MLlib samples its initial centroids per partition, so partitioning and ordering depend only on the
    user IDs and user count. This makes the result deterministic for any input order and any Spark cluster.
    """
    spark = profiles_df.sparkSession
    profiles_df = checkpoint(profiles_df)
    n_partitions = max(profiles_df.count() // _USERS_PER_TASK, _MIN_TASKS)
    users_df = checkpoint(
        profiles_df.repartition(
            n_partitions, F.xxhash64("user_id")
        ).sortWithinPartitions("user_id")
    )
    distinct_profiles = (
        users_df.select(*HABIT_SHARE_COLUMNS).distinct().limit(n_segments + 1).collect()
    )
    if len(distinct_profiles) <= n_segments:
        ddl = (
            ", ".join(f"{name} double" for name in HABIT_SHARE_COLUMNS)
            + ", segment int"
        )
        lookup_df = create_local_df(
            spark,
            [
                (*profile, segment_id)
                for segment_id, profile in enumerate(sorted(distinct_profiles))
            ],
            ddl,
        )
        return users_df.join(F.broadcast(lookup_df), list(HABIT_SHARE_COLUMNS)).select(
            "user_id", *HABIT_SHARE_COLUMNS, "segment"
        )
    features_df = VectorAssembler(
        inputCols=list(HABIT_SHARE_COLUMNS), outputCol="features"
    ).transform(users_df)
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=n_segments,
            seed=SEED + attempt,
            maxIter=_MAX_ITERATIONS,
            predictionCol="segment",
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )


def segment_centres(segmented_df: DataFrame) -> DataFrame:
    """Return the user count and mean profile of each segment."""
    mean_exprs = (f"avg({name}) AS {name}" for name in HABIT_SHARE_COLUMNS)
    return segmented_df.groupBy("segment").agg(
        *exprs("count(*) AS n_users", *mean_exprs)
    )

"""Unsupervised outlier detection on user behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.models.profiles import FEATURES, build_user_profiles
from hitledger.sources.scratch import materialize


def _z_score_sql(name: str, median: float | None, stddev: float | None) -> str:
    return f"({name} - {median}D) / {stddev}D" if stddev else "0D"


def score_user_outliers(logs: DataFrame, prior_requests: int = 20) -> DataFrame:
    """Return each user's outlier `score`, most anomalous `feature` and that feature's signed `deviation`.

    A deviation is a z-score centred on the median across users, and the score is the root mean
    square over all features. Users with few requests can have extreme ratios by chance, so
    deviations are shrunk towards zero, by half for a user with `prior_requests` requests.
    """
    profiles = materialize(build_user_profiles(logs))
    stats = profiles.selectExpr(
        *(
            f"array(percentile_approx({name}, 0.5, 1000), stddev_pop({name})) AS {name}"
            for name in FEATURES
        )
    ).first()
    shrinkage = f"exp(requests) / (exp(requests) + {prior_requests})"
    sum_squares = " + ".join(f"{name} * {name}" for name in FEATURES)
    structs = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS feature, {name} AS deviation)"
        for name in FEATURES
    )
    return (
        profiles.withColumns(
            {
                name: F.expr(f"{_z_score_sql(name, *stats[name])} * {shrinkage}")
                for name in FEATURES
            }
        )
        .selectExpr(
            "user_id",
            f"sqrt(({sum_squares}) / {len(FEATURES)}) AS score",
            f"greatest({structs}) AS farthest",
        )
        .select("user_id", "score", "farthest.feature", "farthest.deviation")
    )

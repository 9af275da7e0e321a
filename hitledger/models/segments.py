"""User segmentation by k-means clustering on site usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.operators.derived import with_path
from hitledger.schemas import SMALL_RESPONSE_BYTES
from hitledger.sources.scratch import materialize

_FEATURE_EXPRESSIONS = (
    "log1p(page_views)",
    "log1p(pages)",
    "error_share",
    "small_share",
)


def segment_users(logs: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's page views, distinct pages, error and small-response ratios, and k-means `segment`.

    For clustering, the counts are log-scaled and all four features are standardized to have equal weight.
    """
    usage = materialize(
        with_path(logs.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS page_views"),
            F.expr("count(DISTINCT path) AS pages"),
            F.expr(
                "count_if(http_response BETWEEN 400 AND 599) / count(*) AS error_share"
            ),
            F.expr(
                f"count_if(num_bytes < {SMALL_RESPONSE_BYTES}) / count(*) AS small_share"
            ),
        )
    )
    stats = usage.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRESSIONS)
    ).first()
    scaled = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, stats)
        if stddev
    ]
    if not scaled:
        return usage.withColumn("segment", F.lit(0))
    user_features = usage.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, maxIter=100, tol=0.01, seed=1, predictionCol="segment"
    ).fit(user_features)
    return model.transform(user_features).drop("features")

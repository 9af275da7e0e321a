"""Supervised bot detection, trained on manually labelled users."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.models.profiles import FEATURES, build_user_profiles
from hitledger.sources.scratch import materialize


def score_robots(
    logs: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Return each user's `bot_score`, from 0 to 1, and their train/test split as `label_use`.

    Labels reviewed before `train_before` form the `train` set; the rest are held out as the `test`
    set. A random forest suits the task because bots differ from each other as much as from humans.
    If the training set does not contain both classes, every score is 0.5.
    """
    is_train = F.col("reviewed_at") < F.lit(train_before)
    users = materialize(
        build_user_profiles(logs)
        .join(labels, "user_id", "left")
        .select(
            "user_id",
            F.when(is_train, "train")
            .when(~is_train, "test")
            .otherwise("none")
            .alias("label_use"),
            F.when(is_train, F.col("is_bot").cast("double")).alias("label"),
            F.array(*FEATURES).alias("features"),
        )
    ).withColumn("features", array_to_vector(F.col("features")))
    training_set = users.filter("label IS NOT NULL")
    if tuple(training_set.selectExpr("min(label)", "max(label)").first()) != (0, 1):
        return users.selectExpr("user_id", "label_use", "0.5D AS bot_score")

    # A leaf's mean label is its fraction of bots. Bootstrapping is disabled so that every tree
    # trains on all of the few labelled bots; the trees differ only through feature subsampling.
    forest = RandomForestRegressor(
        numTrees=30, maxDepth=5, minInstancesPerNode=2, bootstrap=False, seed=1
    )
    predictions = forest.fit(training_set).transform(users)
    return predictions.selectExpr("user_id", "label_use", "prediction AS bot_score")

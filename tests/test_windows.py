"""Compare the chunked window operators with standard Spark window functions over entire groups."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitledger.operators import windows
from hitledger.session import session_settings, get_shuffle_partitions
from tests.support import rows

CHUNK_KWARGS = {"keys": ["key"], "position": "at", "chunk_width": 7}


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(5)
    records = [
        (rng.choice("aaab"), rng.randrange(-60, 60), rng.choice([None, *range(-5, 40)]))
        for _ in range(150)
    ]
    return spark.createDataFrame(
        records + [("alone", 10**12, None)], "key string, at long, n long"
    )


def between(start, end):
    return Window.partitionBy("key").orderBy("at").rangeBetween(start, end)


def sum_between(start, end):
    return F.coalesce(F.sum("n").over(between(start, end)), F.lit(0))


def assert_added_columns(actual_df, input_df, **expected_cols):
    expected_df = input_df.withColumns(expected_cols)
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_running_sums(points):
    assert_added_columns(
        windows.with_running_sums(points, ["n"], **CHUNK_KWARGS),
        points,
        n_so_far=sum_between(Window.unboundedPreceding, 0),
        n_overall=sum_between(Window.unboundedPreceding, Window.unboundedFollowing),
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_max(points, strictly_before):
    expected = F.max("n").over(
        between(Window.unboundedPreceding, -int(strictly_before))
    )
    assert_added_columns(
        windows.with_running_max(
            points, "n", strictly_before=strictly_before, **CHUNK_KWARGS
        ),
        points,
        n_so_far=expected,
    )


@pytest.mark.parametrize("back", [(3, 0), (7, 1), (20, 2)])
def test_trailing_sum(points, back):
    expected = sum_between(-back[0], -back[1])
    assert_added_columns(
        windows.with_trailing_sum(points, "n", back=back, **CHUNK_KWARGS),
        points,
        n_trailing=expected,
    )


def test_trailing_sum_can_preserve_shuffle_partition_count(spark, points):
    result_df = windows.with_trailing_sum(
        points, "n", back=(20, 2), all_partitions=True, **CHUNK_KWARGS
    )
    assert_added_columns(result_df, points, n_trailing=sum_between(-20, -2))
    assert result_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_previous_row_matches_lag(points):
    input_df = (
        points.dropna()
        .distinct()
        .withColumn("at", F.timestamp_seconds(F.col("at") * 70))
    )
    expected = F.lag(F.struct("at", "n")).over(
        Window.partitionBy("key").orderBy("at", "n")
    )
    assert_added_columns(
        windows.with_previous_row(input_df, keys=["key"], order=["at", "n"]),
        input_df,
        previous=expected,
    )


def test_previous_row_handles_duplicates_and_nulls(spark, points):
    nulls_df = spark.createDataFrame(
        [(None, 1, 1), (None, 50, None), ("a", None, 3)], points.schema
    )
    without_outlier_df = points.filter("key != 'alone'")
    input_df = (
        without_outlier_df.union(without_outlier_df)
        .union(nulls_df)
        .withColumn("at", F.timestamp_seconds(F.col("at") * 70))
    )
    expected = F.lag(F.struct("at", "n")).over(
        Window.partitionBy("key").orderBy("at", "n")
    )
    assert_added_columns(
        windows.with_previous_row(input_df, keys=["key"], order=["at", "n"]),
        input_df,
        previous=expected,
    )


def test_group_aggregates(points):
    result_df = windows.with_group_aggregates(
        points, keys=["key"], salt_from=["at"], low=(F.min, "n"), all=(F.sum, "n")
    )
    group_window = Window.partitionBy("key")
    assert_added_columns(
        result_df,
        points,
        low=F.min("n").over(group_window),
        all=F.sum("n").over(group_window),
    )


def test_global_row_number_is_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = windows.with_global_row_number(spark.range(500), [F.desc("id")])
    assert dict(rows(result_df)) == {n: 499 - n for n in range(500)}


def test_replicates_rows_by_count_column(spark):
    counts = [(1, 1), (2, 65_536), (3, 65_537), (4, 200_000)]
    result_df = windows.replicate_rows(
        spark.createDataFrame(counts, "id long, copies long"), "copies"
    )
    assert (
        result_df.columns == ["id"] and rows(result_df.groupBy("id").count()) == counts
    )

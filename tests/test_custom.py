from pyspark.sql import functions as F

from hitledger.operators.custom import (
    Combiner,
    apply_steps,
    combine_records,
    flat_map_step,
    filter_step,
    map_step,
)
from tests.support import sort_rows, time_at, rows


def test_steps_are_applied_in_order(spark):
    result_df = apply_steps(
        spark.range(5),
        filter_step(lambda record: record["id"] != 3),
        map_step(lambda record: {"word": "ab"[: record["id"]] or None}),
        flat_map_step(
            lambda record: ({"letter": letter} for letter in record["word"] or "")
        ),
        schema="letter string",
    )
    assert rows(result_df) == sort_rows(zip("aaabb"))


def test_steps_preserve_schema_by_default_and_output_can_exceed_batch_size(spark):
    records_df = spark.createDataFrame(
        [(time_at(0), None)], "event_time timestamp, n long"
    )
    repeated_df = apply_steps(
        records_df, flat_map_step(lambda record: [record] * 25_000)
    )
    assert rows(repeated_df.groupBy("event_time", "n").count()) == [
        (time_at(0), None, 25_000)
    ]


def test_combiners_receive_nulls_and_merge_across_partitions(spark):
    records_df = spark.range(30_000, numPartitions=3).selectExpr(
        "nullif(id % 2, 1) AS key", "IF(key = 0, id, NULL) AS n"
    )
    combined_df = combine_records(
        records_df,
        ["key"],
        rows=Combiner("n", len, sum),
        top=Combiner("n", lambda values: max(filter(None, values), default=None), max),
    )
    assert rows(combined_df) == sort_rows([(0, 15_000, 29_998), (None, 15_000, None)])


def test_combiners_aggregate_per_window_without_keys(spark):
    times_df = spark.createDataFrame(
        [(time_at(second),) for second in (0, 59, 60)] + [(None,)],
        "event_time timestamp",
    )
    records_df = times_df.withColumn("one", F.lit(1))
    counts_df = combine_records(
        records_df, window="1 minute", views=Combiner("one", len, sum)
    )
    assert rows(counts_df) == sort_rows([(time_at(0), 2), (time_at(60), 1)])

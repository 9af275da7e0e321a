"""Streams of log messages: `message_id`, `publish_time`, the payload in `value`, and `attributes`."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.schemas import MESSAGE_SCHEMA

_OFFSET_BITS = 48


def read_message_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Batch-read messages from the Parquet files in a folder or matching a glob."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(pattern)


def stream_message_files(
    spark: SparkSession, pattern: str, **options: str
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder or match a glob.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the micro-batch size.
    """
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(pattern)


def stream_kafka_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector, which receives `options`."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
        **options,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic, read with `includeHeaders`, to the message schema.

    The ID combines partition and offset. Headers become attributes, keeping the last value for duplicate keys.
    """
    return records.selectExpr("*", "reverse(headers) AS latest_first").selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        "timestamp AS publish_time",
        "coalesce(string(value), '') AS value",
        """map_from_entries(transform(
            array_distinct(headers.key),
            name -> (name, string(filter(latest_first, header -> header.key = name)[0].value))
        )) AS attributes""",
    )

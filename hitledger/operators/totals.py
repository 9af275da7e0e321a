"""Traffic aggregates that can be computed as partial results and merged later."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MERGE_EXPRESSIONS = (
    "sum(page_views) AS page_views",
    "sum(total_bytes) AS total_bytes",
    "max(max_bytes) AS max_bytes",
    "min(min_bytes) AS min_bytes",
)


def traffic_aggregates() -> list[Column]:
    """Return aggregates over log records: `page_views`, `total_bytes`, `max_bytes` and `min_bytes`."""
    return [
        F.count("*").alias("page_views"),
        F.sum("num_bytes").alias("total_bytes"),
        F.max("num_bytes").alias("max_bytes"),
        F.min("num_bytes").alias("min_bytes"),
    ]


def merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial `traffic_aggregates` results, keeping the same column names."""
    return [F.expr(expression) for expression in _MERGE_EXPRESSIONS]


def build_merge_query(*keys: str) -> str:
    """Build the SQL query that merges the `traffic_aggregates` rows in `stored` into one row per key."""
    return f"SELECT {', '.join([*keys, *_MERGE_EXPRESSIONS])} FROM stored GROUP BY {', '.join(keys)}"

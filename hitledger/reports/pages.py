"""Traffic reports by page and query parameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import is_server_error, query_params, text_after
from hitledger.operators.derived import with_path
from hitledger.operators.windows import with_running_sums

_BYTES_PER_CHUNK = 1 << 20


def _size_quantiles(requests: DataFrame) -> DataFrame:
    """Compute the exact median and 95th percentile response size per path from a histogram."""
    histogram = (
        requests.filter("num_bytes IS NOT NULL")
        .groupBy("path", "num_bytes")
        .agg(F.expr("count(*) AS n"))
    )
    cumulative = with_running_sums(
        histogram,
        ["n"],
        keys=["path"],
        position="num_bytes",
        chunk_width=_BYTES_PER_CHUNK,
    )
    return cumulative.groupBy("path").agg(
        F.expr(
            "min(num_bytes) FILTER (WHERE n_so_far * 2 >= n_overall) AS median_bytes"
        ),
        F.expr(
            "min(num_bytes) FILTER (WHERE n_so_far * 100 >= n_overall * 95) AS p95_bytes"
        ),
    )


def page_traffic(logs: DataFrame) -> DataFrame:
    """Aggregate views, distinct users, errors and response sizes per path."""
    requests = with_path(logs).filter("path IS NOT NULL")
    totals = requests.groupBy("path").agg(
        F.count("*").alias("page_views"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("http_response") == 404).alias("not_found"),
        F.count_if(is_server_error(F.col("http_response"))).alias("server_errors"),
        F.sum("num_bytes").alias("total_bytes"),
    )
    return totals.join(_size_quantiles(requests), "path", "left")


def request_parameters(logs: DataFrame) -> DataFrame:
    """Count occurrences and distinct users per query parameter name and value, without URL decoding."""
    return (
        logs.filter(F.col("http_request").contains("?"))
        .select("user_id", F.explode(query_params(F.col("http_request"))).alias("item"))
        .groupBy(
            F.substring_index("item", "=", 1).alias("param_name"),
            text_after(F.col("item"), "=").alias("param_value"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("user_id").alias("users"),
        )
    )

"""Jobs that derive tables and exports from typed log records, overwriting the previous outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import is_client_error, is_ok, is_server_error
from hitledger.reports.estimates import hourly_user_sketches
from hitledger.reports.records import deduplicate_records, mask_records
from hitledger.schemas import LOG_FIELDS
from hitledger.sources.storage import StoredPath, generate_unique_id
from hitledger.sources.versions import OutputSpec, replace_table, replace_tables


def dedupe_logs(logs: DataFrame, table: str) -> None:
    """Write deduplicated records, with each record's occurrence count in `copies`."""
    replace_table(deduplicate_records(logs), table)


def route_by_status(logs: DataFrame, prefix: str) -> dict[str, str]:
    """Route records to four tables by HTTP status in a single scan, and return the table name for each route.

    The tables are `<prefix>_ok`, `_client_error`, `_server_error` and `_other`.
    """
    status = F.col("http_response")
    routes = {
        "ok": is_ok(status),
        "client_error": is_client_error(status),
        "server_error": is_server_error(status),
        "other": F.lit(True),
    }
    tables = {route: f"{prefix}_{route}" for route in routes}
    replace_tables(
        logs,
        [
            OutputSpec(tables[route], condition, LOG_FIELDS)
            for route, condition in routes.items()
        ],
    )
    return tables


def export_masked_logs(logs: DataFrame, folder: str, salt: str) -> str:
    """Export masked records for sharing, replacing the previous export, and return the output path.

    Records are written as Parquet to the `masked_logs` subdirectory, leaving the rest of `folder` untouched.
    The new export is swapped in only once it is complete, and the previous one is kept alongside it as
    `_replaced-<time>`. The salt is never persisted.
    """
    if not salt:
        raise ValueError("An empty salt would let anyone match tokens to user ids.")
    base_dir = StoredPath(logs.sparkSession, folder)
    export_id = generate_unique_id()
    export_dir = base_dir / "masked_logs"
    staging_dir = base_dir / f"_{export_id}"
    mask_records(logs, salt).write.parquet(str(staging_dir))
    if export_dir.exists():
        export_dir.move(base_dir / f"_replaced-{export_id}")
    staging_dir.move(export_dir)
    return str(export_dir)


def store_user_sketches(logs: DataFrame, table: str) -> None:
    """Write hourly distinct-user sketches, which can be merged to estimate counts for longer periods."""
    replace_table(hourly_user_sketches(logs), table)

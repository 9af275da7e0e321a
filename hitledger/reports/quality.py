"""Data quality checks on raw lines and loaded records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitledger.functions.flawless import extract_packed_field, fast_parse_values
from hitledger.functions.json_objects import bind_once, get_member, parse_members
from hitledger.functions.line_forms import EXACT, LENIENT, OPEN
from hitledger.functions.times import MINUTE_MS, cut_time, iso_time, period_number
from hitledger.operators.validation import validate_against_profiles
from hitledger.schemas import COORDINATES, LOG_FIELDS, LOG_TYPES


def file_ingest_audit(lines: DataFrame) -> DataFrame:
    """Count the lines per file that pass each validation profile (open, exact, lenient) or fail all three."""
    return (
        validate_against_profiles(
            lines, not_open=OPEN, not_exact=EXACT, not_lenient=LENIENT
        )
        .groupBy("file_name")
        .agg(
            F.expr("min(received_at) AS received_at"),
            F.expr("count(*) AS line_count"),
            F.expr("count_if(not_open IS NULL) AS open_lines"),
            F.expr("count_if(not_exact IS NULL) AS exact_lines"),
            F.expr("count_if(not_lenient IS NULL) AS lenient_lines"),
            F.expr("count(not_open, not_exact, not_lenient) AS unusable_lines"),
        )
    )


def _line_schema(members: Column) -> Column:
    """Return the `field` and `json_type` of each distinct key in a line's JSON members."""
    return F.transform(
        F.array_distinct(members["key"]),
        lambda key: F.struct(
            key.alias("field"), get_member(members, key)["json_type"].alias("json_type")
        ),
    )


def _canonical_line_schema() -> Column:
    """Return the schema of a canonical line, which depends only on the `no_lat` and `no_lng` columns."""
    json_types = {
        name: F.lit("string" if sql_type == "string" else "number")
        for name, sql_type in LOG_TYPES.items()
    }
    json_types |= {
        name: F.when(F.col(f"no_{name}"), "null").otherwise("number")
        for name in COORDINATES
    }
    return F.array(
        *(
            F.struct(F.lit(name).alias("field"), json_types[name].alias("json_type"))
            for name in LOG_FIELDS
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type in strict JSON objects, with counts and first and last arrival.

    Lines are pre-aggregated by file and schema, so only the distinct schemas are exploded into keys.
    """
    line = F.col("value")
    packed_values = F.col("flawless")
    schema_counts = (
        lines.withColumn("flawless", fast_parse_values(line))
        .groupBy(
            "file_name",
            packed_values.isNotNull().alias("is_flawless"),
            *(
                extract_packed_field(packed_values, name).isNull().alias(f"no_{name}")
                for name in COORDINATES
            ),
            F.when(
                packed_values.isNull(), bind_once(parse_members(line), _line_schema)
            ).alias("shape"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        schema_counts.select(
            "*",
            F.inline(
                F.when(F.col("is_flawless"), _canonical_line_schema()).otherwise(
                    F.col("shape")
                )
            ),
        )
        .groupBy("field", "json_type")
        .agg(
            F.col("field").isin(*LOG_FIELDS).alias("declared"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
    )


def timestamp_parsing_audit(logs: DataFrame) -> DataFrame:
    """Count, per timestamp format, the values `cut_time` and `iso_time` parse and their minute-level mismatches."""
    raw_timestamp = F.col("timestamp")
    return (
        logs.filter(raw_timestamp.isNotNull())
        .select(
            F.translate(raw_timestamp, "012345678", "9" * 9).alias("shape"),
            period_number(cut_time(raw_timestamp), MINUTE_MS).alias("cut_minute"),
            period_number(iso_time(raw_timestamp), MINUTE_MS).alias("iso_minute"),
        )
        .groupBy("shape")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(cut_minute) AS cut_readable"),
            F.expr("count(iso_minute) AS iso_readable"),
            F.expr("count_if(cut_minute != iso_minute) AS minute_differs"),
        )
    )


def field_profile(logs: DataFrame) -> DataFrame:
    """Profile each log field: row, null and exact distinct counts, and value range (length range for strings)."""
    stack_args = [
        f"'{name}', "
        + ", ".join(
            name if sql_type == value_type else "NULL"
            for value_type in ("string", "bigint", "double")
        )
        for name, sql_type in LOG_TYPES.items()
    ]
    value_counts = (
        logs.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, text, whole, real)"
        )
        .groupBy("field", "text", "whole", "real")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "field",
            "copies",
            "coalesce(double(length(text)), double(whole), real) AS measure",
        )
    )
    # Zero-count placeholders ensure every field has an output row even if the table is empty.
    placeholder_rows = logs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(LOG_FIELDS))), F.lit(0), F.lit(None)
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy("field")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(measure IS NULL, copies, 0)) AS null_count"),
            F.expr("count(measure) AS distinct_count"),
            F.expr("min(nanvl(measure, NULL)) AS low"),
            F.expr("max(nanvl(measure, NULL)) AS high"),
        )
    )

"""Data quality checks that validate messages against their schema and the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metric_windows.columns import (
    EVENT_TIME,
    GROUP,
    LAYOUT,
    MESSAGE_COLUMNS,
    METRIC,
    RECEIVED_AT,
    SERIES_KEY,
    SLOTS,
    VALUE,
)
from metric_windows.functions.arrays import evaluate_once
from metric_windows.functions.values import is_finite
from metric_windows.operators.decode import JsonMessages, infer_schema_from_example
from metric_windows.operators.registry import Registry, is_listed
from metric_windows.operators.vectors import collect_slots
from metric_windows.operators.windows import aggregate_cells, filter_measurements


def profile_schema(
    lines: DataFrame, message_format: JsonMessages = JsonMessages()
) -> DataFrame:
    """Count lines by top-level field and JSON type, and flag whether each combination matches the schema.

    Lines that aren't a single JSON object are counted together under the type ``malformed``.
    """
    fields = F.try_variant_get(F.try_parse_json("line"), "$", "map<string, variant>")
    parsed_df = lines.select("file_no", evaluate_once(fields).alias("fields")).filter(
        "fields IS NULL OR size(fields) > 0"
    )
    exploded_df = parsed_df.select(
        "file_no", F.explode_outer("fields").alias("name", "content")
    )
    sql_type = F.col("sql_type")
    json_type = (
        F.when(F.isnull("name"), "malformed")
        .when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    field_counts = (
        exploded_df.withColumn("sql_type", F.schema_of_variant("content"))
        .groupBy(
            F.coalesce("name", F.lit("")).alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(F.count("*").alias("n_lines"), F.min("file_no").alias("first_file_no"))
    )
    in_schema = F.lit(False)
    for field in infer_schema_from_example(lines.sparkSession, message_format.example):
        expected_type = "string" if field.dataType == StringType() else "number"
        in_schema |= (F.col("field_name") == field.name) & (
            F.col("json_type") == expected_type
        )
    return field_counts.withColumn("in_schema", in_schema)


def validate_lines(
    lines: DataFrame, registry: Registry, message_format: JsonMessages = JsonMessages()
) -> DataFrame:
    """Decode the ``line`` column and add the first ``reason`` it is excluded from the vectors, or null if valid."""
    is_group_missing = F.isnull(GROUP)
    reason = (
        # Only lines without a group can be malformed, so only they are parsed a second time.
        F.when(is_group_missing & F.json_object_keys("line").isNull(), "malformed")
        .when(is_group_missing, "no_group")
        .when(F.isnull(LAYOUT), "unregistered_group")
        .when(F.isnull(EVENT_TIME), "bad_time")
        .when(F.isnull(METRIC), "no_metric")
        .when(~is_listed(), "unlisted_metric")
        .when(~is_finite(VALUE), "no_value")
    )
    messages = registry.join(message_format.decode(lines, "line"), "left")
    return messages.select(*lines.columns, *MESSAGE_COLUMNS, reason.alias("reason"))


def compute_coverage(windowed_df: DataFrame, registry: Registry) -> DataFrame:
    """For each listed metric, count the group's windows in which it has a value and report when it was last seen."""
    last_seen = F.max(F.when(is_finite(VALUE), F.col(EVENT_TIME))).alias("last_seen")
    windows = collect_slots(
        aggregate_cells(windowed_df, last_seen), registry, ["last_seen"]
    )
    slots = windows.select(
        GROUP,
        F.inline(F.arrays_zip(LAYOUT, F.col(SLOTS)["last_seen"])).alias(METRIC, "seen"),
    )
    window_counts = slots.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_windows"),
        F.count("seen").alias("n_present"),
        F.max("seen").alias("last_seen"),
    )
    listed_df = registry.table.select(GROUP, F.explode(LAYOUT).alias(METRIC))
    coverage = listed_df.join(window_counts, list(SERIES_KEY), "left").fillna(
        0, ["n_windows", "n_present"]
    )
    missing_rate = F.try_divide(F.col("n_windows") - F.col("n_present"), "n_windows")
    return coverage.select(
        *SERIES_KEY,
        "n_windows",
        "n_present",
        missing_rate.alias("placeholder_share"),
        "last_seen"
    )


def find_unlisted_series(readings: DataFrame, registry: Registry) -> DataFrame:
    """Return the series missing from the registry, with their reading counts and first and last arrival times."""
    arrivals = _summarize_arrivals(
        readings.filter(F.isnotnull(GROUP) & F.isnotnull(METRIC)),
        SERIES_KEY,
        "n_readings",
    )
    reason = F.when(F.isnull(LAYOUT), "unregistered_group").otherwise("unlisted_metric")
    unlisted_df = registry.join(arrivals, "left").filter(~is_listed())
    return unlisted_df.select(
        *SERIES_KEY,
        reason.alias("reason"),
        "n_readings",
        "first_received",
        "last_received"
    )


def find_duplicate_messages(readings: DataFrame) -> DataFrame:
    """Return the complete messages received more than once, comparing decoded fields rather than raw text."""
    complete_df = filter_measurements(readings).filter(
        F.isnotnull(GROUP) & F.isnotnull(EVENT_TIME)
    )
    return _summarize_arrivals(complete_df, MESSAGE_COLUMNS, "n_copies").filter(
        F.col("n_copies") > 1
    )


def _summarize_arrivals(
    readings: DataFrame, group_keys: tuple[str, ...], count_col: str
) -> DataFrame:
    first = F.min(RECEIVED_AT).alias("first_received")
    last = F.max(RECEIVED_AT).alias("last_received")
    return readings.groupBy(*group_keys).agg(F.count("*").alias(count_col), first, last)

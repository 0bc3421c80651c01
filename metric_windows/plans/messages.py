"""Message-level jobs: decoding, transcoding, validation and range enforcement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import GROUP, MESSAGE_COLUMNS
from metric_windows.files.scratch import resolve_work_dir
from metric_windows.operators.conform import enforce_bounds, count_rule_violations
from metric_windows.operators.quality import (
    validate_lines,
    find_duplicate_messages,
    profile_schema,
)
from metric_windows.operators.records import with_avro_payload
from metric_windows.sources.archive import Archive
from metric_windows.sources.outputs import publish_by_verdict

_RECORD_ID = ("partition_no", "record_offset")
_LINE_COLUMNS = ("line_id", "file_no", "line")


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every JSON topic record into a typed message, with nulls for unparseable fields."""
    return (
        Archive(spark, data_dir)
        .messages("topic_records")
        .select(*_RECORD_ID, *MESSAGE_COLUMNS)
    )


def decode_avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every Avro topic record into a typed message, flagging malformed records."""
    return (
        Archive(spark, data_dir)
        .messages("avro_records")
        .select(*_RECORD_ID, *MESSAGE_COLUMNS, "is_malformed")
    )


def transcode_json_to_avro(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write JSON lines as Avro records keyed by group and return the records. Quarantine lines with missing fields."""
    messages = Archive(spark, data_dir).messages("file_lines")
    records = with_avro_payload(messages).withColumnRenamed(GROUP, "record_key")
    written, _ = publish_by_verdict(
        records,
        resolve_work_dir(spark, work_dir, "avro-messages"),
        is_accepted=F.isnotnull("payload"),
        accepted=("line_id", "record_key", "payload"),
        rejected=_LINE_COLUMNS,
    )
    return written.select("line_id", F.hex("payload").alias("payload_hex"))


def message_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the stored lines against the example message's schema."""
    return profile_schema(Archive(spark, data_dir).read("file_lines"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid lines to a typed table, quarantine the rest, and return the rejected lines with their reasons."""
    archive = Archive(spark, data_dir)
    _, quarantine = publish_by_verdict(
        validate_lines(archive.read("file_lines"), archive.registry),
        resolve_work_dir(spark, work_dir, "checked-lines"),
        is_accepted=F.isnull("reason"),
        accepted=("line_id", "file_no", *MESSAGE_COLUMNS),
        rejected=(*_LINE_COLUMNS, "reason"),
    )
    return quarantine


def conform_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the range rules to the readings, clamping, nulling or dropping out-of-range values."""
    archive = Archive(spark, data_dir)
    return enforce_bounds(
        archive.readings.select("reading_id", *MESSAGE_COLUMNS),
        archive.read("value_rules"),
    )


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per range rule to identify rules that are too strict, invalid or unused."""
    archive = Archive(spark, data_dir)
    return count_rule_violations(archive.readings, archive.read("value_rules"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages in the JSON topic, which inflate window sums."""
    return find_duplicate_messages(Archive(spark, data_dir).messages("topic_records"))

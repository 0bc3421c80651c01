"""Command-line interface. Run ``python -m metric_windows COMMAND`` or pass this file to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metric_windows.files.paths import SharedPath
from metric_windows.operators.decode import AvroMessages, JsonMessages, MessageFormat
from metric_windows.operators.records import Encoding
from metric_windows.operators.vectors import PLACEHOLDER, SumKind, View
from metric_windows.operators.windows import DEFAULT_DELAY_MS, DEFAULT_WIDTH_MS
from metric_windows.plans import (
    messages,
    models,
    registry,
    reports,
    scalers,
    side_streams,
    vector_streams,
    vectors,
    windows,
)
from metric_windows.sources.feeds import Feed, FolderFeed, KafkaFeed, TopicFolderFeed
from metric_windows.sources.outputs import PublishedVectors
from metric_windows.sources.scalers import save_scaler
from metric_windows.streaming.job import VectorJob, VectorSpec
from metric_windows.streaming.runner import StreamSettings
from metric_windows.streaming.service import VectorService, request_stop
from metric_windows.streaming.sinks import (
    ConsoleSink,
    FolderSink,
    KafkaSink,
    Sink,
    TopicFolderSink,
)

# Reduce the fixed overhead of each micro-batch: skip call-site capture for column expressions, and keep generated
# code from being evicted before the next micro-batch reuses it.
SPARK_SESSION_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_KAFKA_PREFIX = "kafka://"
_TOPIC_FOLDER_PREFIX = "topic:"
_PER_GROUP = "per-group"


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(
        SparkSession.builder.config(map=SPARK_SESSION_CONFIG).getOrCreate(), options
    )


def get_archive_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs in ``metric_windows.plans``, keyed by name."""
    modules = (
        vector_streams,
        side_streams,
        messages,
        registry,
        windows,
        scalers,
        vectors,
        reports,
        models,
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_source(address: str) -> Feed:
    """``kafka://BROKERS/TOPIC``, ``topic:FOLDER`` for broker records in Parquet files, or a landing folder."""
    if address.startswith(_KAFKA_PREFIX):
        return KafkaFeed(*_parse_kafka_address(address))
    if address.startswith(_TOPIC_FOLDER_PREFIX):
        return TopicFolderFeed(address.removeprefix(_TOPIC_FOLDER_PREFIX))
    return FolderFeed(address)


def parse_destination(address: str) -> Sink:
    """``console``, ``kafka://BROKERS/TOPIC``, ``topic:FOLDER`` for broker records in Parquet files, or a folder."""
    if address == "console":
        return ConsoleSink()
    if address.startswith(_KAFKA_PREFIX):
        return KafkaSink(*_parse_kafka_address(address))
    if address.startswith(_TOPIC_FOLDER_PREFIX):
        return TopicFolderSink(address.removeprefix(_TOPIC_FOLDER_PREFIX))
    return FolderSink(address)


def _parse_kafka_address(address: str) -> tuple[str, str]:
    brokers, _, topic = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not (brokers and topic):
        raise argparse.ArgumentTypeError(
            f"expected {_KAFKA_PREFIX}BROKERS/TOPIC, not {address}"
        )
    return brokers, topic


def _drain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream all currently available messages into vectors, then exit."""
    _job(spark, options).run(spark)


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream messages into vectors until the "stop" command is issued."""
    with VectorService(
        spark, _job(spark, options, options.every), options.registry_log
    ) as service:
        service.serve()


def _stop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Signal the service using a checkpoint to stop after its current micro-batch."""
    request_stop(spark, options.checkpoint)


def _flush(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the windows that are still open in a stopped stream's checkpoint."""
    _publish(
        VectorSpec(**_extract_options(options)).open_windows(spark, options.checkpoint),
        options,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish vectors for all messages in one batch, including late messages and the final windows."""
    _publish(
        VectorSpec(**_extract_options(options)).vectors(
            _read_all_messages(spark, options)
        ),
        options,
    )


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a scaler on all messages and save it to the model table as the current model."""
    scaler = VectorSpec(**_extract_options(options)).fit(
        _read_all_messages(spark, options)
    )
    if not scaler.n_samples:
        raise SystemExit(
            "the source holds no value of a listed metric, so the current model stays"
        )
    print(save_scaler(spark, scaler, options.model))


def _run_archive_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on an archive of Parquet tables."""
    job_kwargs = {"work_dir": options.work_dir} if "work_dir" in options else {}
    result_df = options.job(spark, options.archive, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _publish(df: DataFrame, options: argparse.Namespace) -> None:
    PublishedVectors(df.sparkSession, options.output, options.encoding).publish(df)


def _read_all_messages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.source.read(spark, _load_message_format(spark, options))


def _load_message_format(
    spark: SparkSession, options: argparse.Namespace
) -> MessageFormat:
    message_format = AvroMessages if options.format is Encoding.AVRO else JsonMessages
    return (
        message_format(SharedPath(spark, options.schema).read_text())
        if options.schema
        else message_format()
    )


def _extract_options(options: argparse.Namespace) -> dict:
    names = (
        "registry",
        "model",
        "placeholder",
        "sum_kind",
        "width_ms",
        "slide_ms",
        "value_rules",
        "drop_resent",
    )
    return {name: getattr(options, name) for name in names}


def _job(
    spark: SparkSession,
    options: argparse.Namespace,
    trigger_interval: str | None = None,
) -> VectorJob:
    source = options.source
    destination = options.destination
    if isinstance(source, FolderFeed):
        source = replace(source, files_per_step=options.files_per_step or None)
    elif options.start:
        source = replace(source, start=options.start)
    if not isinstance(destination, ConsoleSink):
        destination = replace(destination, encoding=options.encoding)
    return VectorJob(
        source=source,
        message_format=_load_message_format(spark, options),
        destination=destination,
        checkpoint=options.checkpoint,
        delay_ms=options.delay_ms,
        view=options.view,
        hot_groups=options.hot_groups,
        settings=StreamSettings(trigger_interval, options.state_partitions),
        **_extract_options(options),
    )


def _width(text: str) -> int | None:
    return None if text == _PER_GROUP else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metric_windows", description="Feature vectors from metric messages."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_sets:
            add_options(subparser.add_argument)
        return subparser

    streaming_options = (
        _source_options,
        _vector_options,
        _checkpoint_option,
        _stream_options,
        _encoding_option,
    )
    add_command("drain", _drain, *streaming_options)
    add_command("serve", _serve, *streaming_options, _service_options)
    add_command("stop", _stop, _checkpoint_option)
    add_command(
        "flush",
        _flush,
        _vector_options,
        _checkpoint_option,
        _output_option,
        _encoding_option,
    )
    add_command(
        "backfill",
        _backfill,
        _source_options,
        _vector_options,
        _output_option,
        _encoding_option,
    )
    add_command("fit", _fit, _source_options, _vector_options)

    jobs = add_command("job", _run_archive_job).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in get_archive_jobs().items():
        subparser = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--archive", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output",
            help="a new Parquet table for the result; by default it is shown",
        )
        if "work_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--work-dir",
                help="where the job saves, and goes on from when it is run again",
            )
    return parser


def _source_options(add: Callable) -> None:
    add(
        "--source",
        required=True,
        type=parse_source,
        help="a landing folder, kafka://BROKERS/TOPIC or topic:FOLDER",
    )
    add(
        "--format",
        type=Encoding,
        choices=list(Encoding),
        default=Encoding.JSON,
        help="of the messages",
    )
    add(
        "--schema", help="a file with one example JSON message, or with the Avro schema"
    )


def _vector_options(add: Callable) -> None:
    add(
        "--registry",
        required=True,
        help="a .json file or Parquet table with each group's metrics",
    )
    add(
        "--model",
        required=True,
        help="a table of scalers, or a saved Spark ML StandardScalerModel",
    )
    add(
        "--placeholder",
        type=float,
        default=PLACEHOLDER,
        help="stands in for a metric without values",
    )
    add(
        "--sum",
        dest="sum_kind",
        type=SumKind,
        choices=list(SumKind),
        default=SumKind.PER_ENTRY,
    )
    add(
        "--width-ms",
        type=_width,
        default=DEFAULT_WIDTH_MS,
        help=f"of the windows, or {_PER_GROUP}",
    )
    add(
        "--slide-ms",
        type=int,
        help="start a window this often, so that windows overlap",
    )
    add("--value-rules", help="a Parquet table of ranges to enforce")
    add("--drop-resent", action="store_true", help="count the copies of a message once")


def _stream_options(add: Callable) -> None:
    add(
        "--destination",
        required=True,
        type=parse_destination,
        help="console, or an address as for --source",
    )
    add(
        "--delay-ms",
        type=int,
        default=DEFAULT_DELAY_MS,
        help="how long a window waits for late messages",
    )
    add(
        "--files-per-step",
        type=int,
        default=1,
        help="from a landing folder; 0 takes all that are there",
    )
    add(
        "--start",
        choices=["earliest", "latest"],
        help="where a first run begins to read a topic",
    )
    add(
        "--state-partitions",
        type=int,
        help="fixed at the first run; by default the shuffle partitions",
    )
    add(
        "--hot-groups",
        nargs="*",
        help="those that flood the feed; with a large registry, this spares a search",
    )
    add(
        "--view",
        type=View,
        choices=list(View),
        default=View.VECTORS,
        help="the last two are for debugging",
    )


def _service_options(add: Callable) -> None:
    add(
        "--every",
        help='the time between steps, such as "5 seconds"; by default as short as possible',
    )
    add(
        "--registry-log",
        help="a folder to which Parquet files of registry updates are added",
    )


def _checkpoint_option(add: Callable) -> None:
    add(
        "--checkpoint",
        required=True,
        help="a shared folder for the stream's progress and open windows",
    )


def _output_option(add: Callable) -> None:
    add(
        "--output",
        required=True,
        help="the folder to publish in; what it held before is replaced",
    )


def _encoding_option(add: Callable) -> None:
    add(
        "--encoding",
        type=Encoding,
        choices=list(Encoding),
        default=Encoding.JSON,
        help="of the output",
    )


if __name__ == "__main__":
    main()

"""Tests for the CLI, from fitting a model to flushing a stopped stream."""

import json
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from metric_windows import (
    ConsoleSink,
    Encoding,
    FolderFeed,
    FolderSink,
    KafkaFeed,
    KafkaSink,
    TopicFolderSink,
)
from metric_windows.cli import main, parse_destination, parse_source
from metric_windows.columns import AVG_VECTOR, START
from metric_windows.sources.outputs import PublishedVectors
from metric_windows.sources.scalers import load_scaler
from tests.builders import add_lines, add_records, collect_sorted_rows


def test_parses_source_and_destination_uris():
    assert parse_source("kafka://a:9092,b:9092/metrics") == KafkaFeed(
        "a:9092,b:9092", "metrics", start="latest"
    )
    assert parse_source("hdfs:///landing") == FolderFeed("hdfs:///landing")
    assert parse_destination("kafka://a:9092/vectors") == KafkaSink("a:9092", "vectors")
    assert parse_destination("topic:/data/vectors") == TopicFolderSink("/data/vectors")
    assert parse_destination("console") == ConsoleSink()


def test_kafka_uri_without_topic_reports_expected_format(capsys):
    with pytest.raises(SystemExit):
        main(["fit", "--source", "kafka://a:9092", "--registry", "r", "--model", "m"])
    assert "expected kafka://BROKERS/TOPIC" in capsys.readouterr().err


def test_fit_without_registered_metrics_saves_no_model(spark, odd_archive, tmp_path):
    add_lines(tmp_path / "in", [("stranger", "m", 0, 1.0)])
    spec_args = [
        f"--registry={odd_archive}/group_registry.parquet",
        f"--model={tmp_path}/models",
    ]
    with pytest.raises(SystemExit, match="no value of a listed metric"):
        main(["fit", f"--source={tmp_path}/in", *spec_args])
    assert not (tmp_path / "models").exists()


def test_drain_and_flush_output_matches_backfill(spark, tmp_path):
    def build_args(command, **paths):
        paths |= {"registry": "groups.json", "model": "models"}
        return [
            command,
            "--placeholder=-7",
            *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
        ]

    (tmp_path / "groups.json").write_text(json.dumps({"g": {"metrics": ["m", "n"]}}))
    add_lines(
        tmp_path / "in", [("g", "m", 0, 1.0), ("g", "m", 5, 2.0), ("g", "m", 40, 3.0)]
    )
    main(build_args("fit", source="in"))
    main(build_args("drain", source="in", checkpoint="progress", destination="closed"))
    main(build_args("backfill", source="in", output="all"))
    # Flush must work in a process that has never run a streaming query.
    flush_cmd = [
        sys.executable,
        "-m",
        "metric_windows",
        *build_args("flush", checkpoint="progress", output="open"),
    ]
    subprocess.run(flush_cmd, cwd=Path(__file__).parents[1], check=True, timeout=300)

    expected = [(0, [-1.0, -7.0]), (5, [0.0, -7.0]), (40, [1.0, -7.0])]
    assert (
        collect_sorted_rows(
            FolderSink(str(tmp_path / "closed")).read(spark), START, AVG_VECTOR
        )
        == expected[:2]
    )
    assert (
        collect_sorted_rows(
            PublishedVectors(spark, tmp_path / "open").read(), START, AVG_VECTOR
        )
        == expected[2:]
    )
    assert (
        collect_sorted_rows(
            PublishedVectors(spark, tmp_path / "all").read(), START, AVG_VECTOR
        )
        == expected
    )


def test_serve_runs_until_stop_command(spark, odd_archive, tmp_path):
    add_records(tmp_path / "in", [("twin", "heat", 0, 1.0), ("twin", "heat", 40, 1.0)])
    checkpoint_arg = f"--checkpoint={tmp_path}/progress"
    spec_args = [
        f"--registry={odd_archive}/group_registry.parquet",
        f"--model={odd_archive}/scaler_models.parquet",
    ]
    io_args = [
        f"--source=topic:{tmp_path}/in",
        "--start=earliest",
        f"--destination=topic:{tmp_path}/out",
    ]
    with ThreadPoolExecutor() as pool:
        serve_future = pool.submit(
            main, ["serve", checkpoint_arg, *spec_args, *io_args, "--encoding=avro"]
        )
        try:
            while not (spark.streams.active or serve_future.done()):
                time.sleep(0.1)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            main(["stop", checkpoint_arg])
        serve_future.result()
    assert not spark.streams.active
    published_df = TopicFolderSink(str(tmp_path / "out"), Encoding.AVRO).read(spark)
    assert collect_sorted_rows(published_df, "record_key", START) == [("twin", 0)]


def test_runs_archive_job_by_name(spark, odd_archive, tmp_path):
    output_args = [
        "--work-dir",
        str(tmp_path / "models"),
        "--output",
        str(tmp_path / "parameters"),
    ]
    main(["job", "fit_global_scaler", "--archive", odd_archive, *output_args])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "parameters")), "feature"
    ) == [("avg",), ("sum",)]
    assert load_scaler(spark, tmp_path / "models").model_id == 1

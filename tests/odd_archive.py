"""Generate a small archive of edge-case rows. All data, including the corrupted payloads, is synthetic.

The data is skewed: one group sends over a third of the messages. Timestamps cross hour and day boundaries, and some
predate the epoch. Some IDs differ only in case, whitespace or Unicode normalization form, and every representation
of a missing value is covered.
"""

import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq

from metric_windows.sources.archive import SCHEMAS
from tests.builders import (
    EPOCH_OFFSET_SECONDS,
    make_arrow_table,
    timestamp_at,
    encode_avro_message,
    make_json_line,
    time_text,
)

_MODEL_SCHEMA = "model_id bigint, fitted_at timestamp, sum_mean double, sum_std double, avg_mean double, avg_std double"
_MODELS = [
    (3, timestamp_at(-9), 5.0, 0.0, 4.0, 0.0),
    (11, timestamp_at(-99), 70.0, 30.0, 20.0, 8.0),
    (7, timestamp_at(0), 1.0, 2.0, 3.0, 4.0),
]

# The last two IDs are in code point order; UTF-16 ordering would reverse them.
_EDGE_CASE_NAMES = [
    "",
    "Zone",
    "ch_10",
    "ch_2",
    "ch_2 ",
    "café",
    "café",
    "～",
    "\U0001f321",
]

_REGISTRY = [
    ("hot", ["load", "heat", "flow", "load", None], 2500),
    ("twin", ["flow", "heat", "load"], 7000),
    ("", _EDGE_CASE_NAMES, 0),
    ('a/"b"', ["heat", "constant", "mute"], -1),
    ("only-null", [None], None),
    ("empty", [], 5000),
    ("null", None, 5000),
    ("silent", ["heat"], 60000),
]
_UPDATES = [
    (5, "hot", timestamp_at(-42.5), False, ["heat", "aaa"], None),
    (5, "hot", timestamp_at(-42.5), False, ["heat", "aaa"], None),
    (2, "hot", timestamp_at(20), True, ["ignored"], 1000),
    (3, "hot", timestamp_at(20), False, ["load", "heat"], 1000),
    (1, "twin", timestamp_at(30), True, None, None),
    (9, "twin", timestamp_at(-7200), False, ["flow"], 5000),
    (4, "stranger", timestamp_at(0), False, ["heat", "heat"], 5000),
    (6, "nobody", timestamp_at(1), True, None, None),
    (7, "silent", timestamp_at(2), False, None, None),
]
_RULES = [
    ("load", 15.0, 25.0, "clamp"),
    ("heat", None, 26.0, "drop"),
    ("flow", 14.0, None, "blank"),
    ("ch_2", 30.0, 10.0, "drop"),
    ("Zone", 20.0, 20.0, "Clamp"),
    ("unused", None, None, "drop"),
]
_TICKETS = [
    (1, "hot", timestamp_at(-61), timestamp_at(-40)),
    (2, "hot", timestamp_at(-50), timestamp_at(-45)),
    (3, "twin", timestamp_at(60), None),
    (4, "nobody", timestamp_at(0), None),
]

_MALFORMED_LINES = [
    "",
    "   ",
    "null",
    "17",
    "{}",
    "INFO feed started",
    make_json_line("hot", "load", 1, 1.0)[:-9],
    f"[{make_json_line('hot', 'load', 1, 1.0)}]",
    make_json_line("hot", "load", 1, "12.5"),
    make_json_line("hot", "load", 1, True),
    make_json_line("hot", "load", 1, {"nested": [1]}),
    make_json_line("hot", "load", 1, 1.0).replace("Z", "+01:00"),
    make_json_line("hot", "load", 1, 1.0).replace("metric_uid", "Metric_Uid"),
    make_json_line("hot", "load", 3601, 2).replace("Z", "+01"),
    make_json_line("hot", "load", 1, 2.0),
]


def write_edge_case_archive(output_dir: Path) -> str:
    rng = random.Random(7)
    arrivals = _generate_message_arrivals(rng)
    readings = [
        (i, group, metric, timestamp_at(event_time), value, timestamp_at(arrival_time))
        for i, (arrival_time, (group, metric, event_time, value)) in enumerate(arrivals)
    ]

    json_lines = [
        (
            arrival_time,
            make_json_line(
                group, metric, event_time, value if _is_finite(value) else None
            ),
        )
        for arrival_time, (group, metric, event_time, value) in arrivals
    ]
    json_lines += [(1, line) for line in _MALFORMED_LINES]
    file_lines = [
        (i, 1 + 2 * min((arrival_time + 151) // 60, 4), line)
        for i, (arrival_time, line) in enumerate(json_lines)
    ]
    json_payloads = [(arrival_time, line.encode()) for arrival_time, line in json_lines]
    avro_payloads = [
        (arrival_time, encode_avro_message(group, metric, time_text(event_time), value))
        for arrival_time, (group, metric, event_time, value) in arrivals
        if None not in (group, metric, event_time, value)
    ]
    malformed_payloads = [
        (2, None),
        (2, b""),
        (2, b"\xff\xfe\x00"),
        (2, b'{"cut":'),
        (2, avro_payloads[0][1][:-1]),
    ]

    def build_topic_records(payloads: list) -> list[tuple]:
        keys = ["hot", None]
        return [
            (i % 3, 2 * i, keys[i % 2], payload, timestamp_at(arrival_time))
            for i, (arrival_time, payload) in enumerate(payloads + malformed_payloads)
        ]

    return write_archive(
        output_dir,
        {
            "metric_readings": readings + rng.sample(readings, 40),
            "file_lines": file_lines,
            "topic_records": build_topic_records(json_payloads),
            "avro_records": build_topic_records(avro_payloads),
            "group_registry": _REGISTRY,
            "registry_updates": _UPDATES,
            "value_rules": _RULES,
            "incident_labels": _TICKETS,
        },
    )


def write_archive(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the given tables and sample scaler models as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(
        make_arrow_table(_MODELS, _MODEL_SCHEMA), output_dir / "scaler_models.parquet"
    )
    return str(output_dir)


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _generate_message_arrivals(rng: random.Random) -> list[tuple[int, tuple]]:
    """Generate (arrival time in seconds, message) pairs."""
    group_configs = {
        "hot": (["load", "heat", "flow", "load", "heat", "flow", "aaa"], 0.9),
        "twin": (["flow", "heat", "load"], 0.7),
        "": (_EDGE_CASE_NAMES, 0.2),
        'a/"b"': (["heat", "constant", "unlisted"], 0.3),
        **{
            group: (["heat"], 0.03)
            for group in ("only-null", "empty", "null", "stranger", "HOT", "hot ", None)
        },
    }
    edge_case_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -999999.0,
        -32768.0,
        0.0,
        -0.0,
    ]
    arrivals = []
    for second in range(-150, 150, 2):
        for group, (metrics, emit_probability) in group_configs.items():
            if group == 'a/"b"' and -100 < second < -20:
                continue
            for metric in metrics:
                if rng.random() < emit_probability:
                    value = (
                        0.1
                        if metric == "constant"
                        else round(rng.gauss(20 + 5 * math.sin(second / 20), 2), 2)
                    )
                    value = (
                        rng.choice(edge_case_values)
                        if rng.random() < 0.03 and metric != "constant"
                        else value
                    )
                    event_time = rng.choices(
                        [second, second + 0.25, second - 140, None], [90, 5, 4, 1]
                    )[0]
                    message = (
                        group,
                        None if rng.random() < 0.01 else metric,
                        event_time,
                        value,
                    )
                    arrivals += [
                        (second + rng.choice([-1, 0, 1, 2]), message)
                    ] * rng.choices([1, 2], [97, 3])[0]
    outlier_event_times = [
        ("hot", EPOCH_OFFSET_SECONDS - 7),
        ("hot", EPOCH_OFFSET_SECONDS - 2),
        ("twin", EPOCH_OFFSET_SECONDS),
        ("twin", -86_400),
        ("HOT", 31_536_000),
    ]
    return arrivals + [
        (-150, (group, "heat", event_time, 21.5))
        for group, event_time in outlier_event_times
    ]

"""Convert metric messages into scaled, fixed-width feature vectors per group and time window using Spark."""

from metric_windows.operators.decode import AvroMessages, JsonMessages
from metric_windows.operators.records import Encoding
from metric_windows.operators.scaling import Scaler
from metric_windows.operators.vectors import PLACEHOLDER, SumKind, View
from metric_windows.sources.feeds import FolderFeed, KafkaFeed, TopicFolderFeed
from metric_windows.streaming.job import VectorJob, VectorSpec
from metric_windows.streaming.runner import StreamSettings
from metric_windows.streaming.service import VectorService, request_stop
from metric_windows.streaming.sinks import (
    ConsoleSink,
    FolderSink,
    KafkaSink,
    MemorySink,
    TopicFolderSink,
)

__all__ = [
    "PLACEHOLDER",
    "AvroMessages",
    "ConsoleSink",
    "Encoding",
    "FolderFeed",
    "FolderSink",
    "JsonMessages",
    "KafkaFeed",
    "KafkaSink",
    "MemorySink",
    "Scaler",
    "StreamSettings",
    "SumKind",
    "TopicFolderFeed",
    "TopicFolderSink",
    "VectorJob",
    "VectorService",
    "VectorSpec",
    "View",
    "request_stop",
]

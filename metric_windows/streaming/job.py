"""The main job: aggregate a feed of metric messages into one scaled, fixed-width vector per group and window."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metric_windows.columns import GROUP, INTERVAL_MS, METRIC, VALUE
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.operators.conform import RULES_SCHEMA, enforce_bounds
from metric_windows.operators.decode import JsonMessages, MessageFormat
from metric_windows.operators.joins import find_hot_keys, require_unique
from metric_windows.operators.records import nest_window
from metric_windows.operators.registry import Registry
from metric_windows.operators.scaling import Scaler, fit_scaler
from metric_windows.operators.vectors import (
    PLACEHOLDER,
    SumKind,
    View,
    build_alignments,
    collect_slots,
    select_listed_features,
    build_reported_metrics,
    scale_vectors,
)
from metric_windows.operators.windows import (
    DEFAULT_DELAY_MS,
    DEFAULT_WIDTH_MS,
    aggregate_cells,
    assign_windows,
    drop_resent,
    with_watermark,
)
from metric_windows.sources.feeds import Feed
from metric_windows.sources.registry import RegistrySource, load_registry
from metric_windows.sources.scalers import load_scaler
from metric_windows.streaming.runner import StreamSettings, await_termination
from metric_windows.streaming.sinks import Sink
from metric_windows.streaming.state import read_open_cells


@dataclass(frozen=True, kw_only=True)
class VectorSpec:
    """Configuration for transforming messages into vectors, in streaming or batch mode.

    Attributes:
        registry: the active metrics of each group; see ``load_registry``. Unregistered groups are ignored.
        model: the scaler, or the path of a saved one; see ``load_scaler``.
        placeholder: the fill value for a metric with no values in a window.
        sum_kind: whether sums are plain or counted once per registry entry.
        width_ms: the window width for all groups; ``None`` uses each group's width from the registry.
        slide_ms: the slide interval for overlapping windows, which smooth sparse metrics.
        value_rules: the path of a Parquet table of bounds to enforce before aggregating; see ``enforce_bounds``.
        drop_resent: whether to deduplicate resent messages.
        view: for debugging, output each window's reported metrics instead of, or alongside, its vector.
        labels: constant columns to add to every row, such as the model id.
        hot_groups: high-volume groups that cause skew. Only needed by a stream that has to shuffle its messages;
            if unset, it detects them by scanning the data currently in its source.
    """

    registry: RegistrySource | Registry
    model: Scaler | str
    placeholder: float = PLACEHOLDER
    sum_kind: SumKind = SumKind.PER_ENTRY
    width_ms: int | None = DEFAULT_WIDTH_MS
    slide_ms: int | None = None
    value_rules: str | None = None
    drop_resent: bool = False
    view: View = View.VECTORS
    labels: Mapping[str, str | int | float] = field(default_factory=dict)
    hot_groups: Sequence[str] | None = None

    def vectors(
        self, messages: DataFrame, delay_ms: int = DEFAULT_DELAY_MS
    ) -> DataFrame:
        """Build vectors from decoded messages.

        A batch returns every window. A stream emits a window when it closes, which is when the maximum event time
        across registered groups is ``delay_ms`` past its end; messages that arrive for it afterwards are dropped.
        """
        registry = self._load_registry(
            messages.sparkSession, frozen=messages.isStreaming
        )
        return self._from_cells(self._cells(messages, registry, delay_ms), registry)

    def fit(self, messages: DataFrame) -> Scaler:
        """Fit a scaler on the features this spec produces from a batch of messages. ``model`` is ignored."""
        registry = self._load_registry(messages.sparkSession, frozen=False)
        return fit_scaler(
            select_listed_features(
                self._cells(messages, registry), registry, self.sum_kind
            )
        )

    def open_windows(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Build vectors for the windows still open in a stream's checkpoint, without reading its source."""
        cells = read_open_cells(spark, checkpoint, self.drop_resent)
        return self._from_cells(cells, self._load_registry(spark, frozen=False))

    def _cells(
        self, messages: DataFrame, registry: Registry, delay_ms: int = DEFAULT_DELAY_MS
    ) -> DataFrame:
        messages = messages.withColumn("sent_value", F.col(VALUE))
        if self.value_rules:
            rules = require_unique(
                messages.sparkSession.read.schema(RULES_SCHEMA).parquet(
                    self.value_rules
                ),
                METRIC,
            )
            messages = enforce_bounds(
                messages, reliable_checkpoint(rules) if messages.isStreaming else rules
            )
        if self.width_ms is None:
            windowed = assign_windows(
                registry.join(messages, columns=[INTERVAL_MS]),
                F.col(INTERVAL_MS),
                self.slide_ms,
            )
        else:
            windowed = assign_windows(messages, self.width_ms, self.slide_ms)
            # A batch drops unregistered groups after aggregating. In a stream, they must not advance the watermark.
            windowed = (
                registry.keep_registered(windowed) if messages.isStreaming else windowed
            )
        if messages.isStreaming:
            windowed = with_watermark(windowed, delay_ms)
        return aggregate_cells(
            drop_resent(windowed, "sent_value") if self.drop_resent else windowed
        )

    def _from_cells(self, cells: DataFrame, registry: Registry) -> DataFrame:
        scaler = (
            self.model
            if isinstance(self.model, Scaler)
            else load_scaler(cells.sparkSession, self.model)
        )
        if self.view is View.REPORTED:
            output_df = build_reported_metrics(cells, registry, scaler, self.sum_kind)
        elif self.view is View.ALIGNMENT:
            output_df = build_alignments(
                cells, registry, scaler, self.placeholder, self.sum_kind
            )
        else:
            output_df = scale_vectors(
                collect_slots(cells, registry), scaler, self.placeholder, self.sum_kind
            )
        return output_df.withColumns(
            {name: F.lit(value) for name, value in self.labels.items()}
        )

    def _load_registry(self, spark: SparkSession, frozen: bool) -> Registry:
        registry = self.registry
        if not isinstance(registry, Registry):
            entries = require_unique(load_registry(spark, registry), GROUP)
            registry = Registry.frozen(entries) if frozen else Registry.of(entries)
        return registry.spreading(self.hot_groups or ())


@dataclass(frozen=True, kw_only=True)
class VectorJob(VectorSpec):
    """A streaming job that reads a feed, applies a ``VectorSpec`` and writes to a sink.

    The registry and model are loaded on each start. Starting from an existing checkpoint resumes the job: open
    windows are restored, nothing is read or written twice, and windows that close afterwards use the newly loaded
    model. Width, slide and ``drop_resent`` determine the state layout, so changing them requires a new checkpoint.

    Attributes:
        source: the feed to read messages from.
        message_format: the encoding of the message payloads.
        destination: the sink to write vectors to.
        checkpoint: a shared folder for the job's progress and open-window state.
        delay_ms: the watermark delay: how long after its end a window accepts late messages, in event time.
        settings: trigger and state store settings. By default the job processes all available data and stops.
    """

    source: Feed
    message_format: MessageFormat = JsonMessages()
    destination: Sink
    checkpoint: str
    delay_ms: int = DEFAULT_DELAY_MS
    settings: StreamSettings = StreamSettings()

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start the job in the background."""
        registry = self._load_registry(spark, frozen=True)
        if not registry.can_broadcast([INTERVAL_MS]):
            registry = registry.spreading(self.busiest(spark))
        messages = self.source.stream(spark, self.message_format, self.checkpoint)
        output_df = nest_window(
            replace(self, registry=registry).vectors(messages, self.delay_ms)
        )
        return self.settings.start(
            spark, self.destination.writer(output_df, self.checkpoint), self.checkpoint
        )

    def run(self, spark: SparkSession) -> StreamingQuery:
        """Run the job to completion, and return the terminated query for its progress reports."""
        return await_termination(self.start(spark))

    def busiest(self, spark: SparkSession) -> Sequence[str]:
        """Return ``hot_groups`` if set; otherwise detect hot groups in the source's current data."""
        if self.hot_groups is not None:
            return self.hot_groups
        return find_hot_keys(self.source.read(spark, self.message_format), GROUP)

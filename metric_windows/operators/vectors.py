"""Convert between cells and fixed-width feature vectors, one per group and window."""

from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import (
    AVG,
    AVG_VECTOR,
    CELL_KEY,
    COUNT,
    END,
    EVENT_TIME,
    GROUP,
    LAYOUT,
    LIST_LENGTH,
    MESSAGE_COLUMNS,
    METRIC,
    POSITION,
    SLOTS,
    SUM,
    SUM_VECTOR,
    VECTOR_KEY,
)
from metric_windows.files.scratch import cached, reliable_checkpoint
from metric_windows.functions.arrays import align_to_layout
from metric_windows.functions.times import shift_time
from metric_windows.operators.registry import Registry, is_listed
from metric_windows.operators.scaling import Scaler
from metric_windows.operators.windows import (
    DEFAULT_DELAY_MS,
    aggregate_cells,
    assign_windows,
    window_key,
)

# Sentinel for a metric with no values in a window. It is never scaled.
PLACEHOLDER = -999999.0

N_PRESENT = "n_present"


class SumKind(StrEnum):
    """How a vector's sum feature is computed.

    ``PER_ENTRY`` counts each value once per entry in its group's metric list, matching the fan-out of joining
    messages to the registry's member table. It is the default because deployed consumers expect it. ``PLAIN``
    is the true sum, which is independent of the list's length; prefer it for new models.
    """

    PER_ENTRY = "per-entry"
    PLAIN = "plain"

    def factor(self) -> Column:
        """Return the multiplier for the plain sum. Rows must include their group's registry settings."""
        return F.col(LIST_LENGTH) if self is SumKind.PER_ENTRY else F.lit(1)


class View(StrEnum):
    """The job's output per window: the aligned vector, the reported metrics, or both."""

    VECTORS = "vectors"
    REPORTED = "reported"
    ALIGNMENT = "alignment"


def select_listed_features(
    cells: DataFrame, registry: Registry, sum_kind: SumKind = SumKind.PER_ENTRY
) -> DataFrame:
    """Select the cells of listed metrics, with sums adjusted by ``sum_kind`` to match the scaler's input."""
    return registry.keep_listed(cells).withColumn(SUM, F.col(SUM) * sum_kind.factor())


def build_vectors(
    windowed: DataFrame,
    registry: Registry,
    scaler: Scaler,
    placeholder: float = PLACEHOLDER,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> DataFrame:
    """Build vectors from windowed messages: aggregate, align to the registry, scale and fill missing values."""
    return scale_vectors(
        collect_slots(aggregate_cells(windowed), registry),
        scaler,
        placeholder,
        sum_kind,
    )


def collect_slots(
    cells: DataFrame,
    registry: Registry,
    fields: Sequence[str] = (COUNT, SUM),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Collect the cells' ``fields`` into ``slots`` in layout order, with one row per registered group and window.

    Windows whose cells are all unlisted or have no values are retained with ``n_present`` set to 0.
    """
    extra = extra or {}
    aggregates = {"entries": F.collect_list("entry"), **extra}
    return with_slots(
        registry.summarize(
            cells, window_key(cells), aggregates, {"entry": listed_entry(fields)}
        ),
        *extra,
    )


def listed_entry(fields: Sequence[str] = (COUNT, SUM)) -> Column:
    """Return a cell's vector entry, or null if its metric is unlisted or has no values.

    This bounds the number of entries per window by the layout length, regardless of what the group sends.
    """
    return F.when(
        (F.col(COUNT) > 0) & is_listed(),
        F.struct(METRIC, F.struct(*fields).alias("slot")),
    )


def with_slots(windows: DataFrame, *extra: str) -> DataFrame:
    """Align collected ``entries`` to the layout, as the last step of ``collect_slots``. Requires group settings."""
    entries = F.col("entries")
    slots = align_to_layout(LAYOUT, entries[METRIC], entries["slot"]).alias(SLOTS)
    return windows.select(
        *VECTOR_KEY,
        LAYOUT,
        LIST_LENGTH,
        slots,
        F.size(entries).alias(N_PRESENT),
        *extra,
    )


def fill_slots(
    feature_fn: Callable[[Column], Column], placeholder: float | None = PLACEHOLDER
) -> Column:
    """Apply ``feature_fn`` to each slot, filling empty slots with the placeholder."""
    return F.transform(
        SLOTS,
        lambda slot: F.when(slot.isNotNull(), feature_fn(slot)).otherwise(placeholder),
    )


def slot_mean(slot: Column) -> Column:
    """Compute a slot's mean from its sum and count."""
    return slot[SUM] / slot[COUNT]


def scaled_features(
    scaler: Scaler,
    placeholder: float = PLACEHOLDER,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> dict[str, Column]:
    """Return the scaled sum and mean arrays computed from ``slots``, keyed by output column name."""
    return {
        SUM_VECTOR: fill_slots(
            lambda slot: scaler.scale_sum(slot[SUM] * sum_kind.factor()), placeholder
        ),
        AVG_VECTOR: fill_slots(
            lambda slot: scaler.scale_avg(slot_mean(slot)), placeholder
        ),
    }


def scale_vectors(
    slot_rows: DataFrame,
    scaler: Scaler,
    placeholder: float = PLACEHOLDER,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> DataFrame:
    """Convert collected slots to the output schema: layout, scaled sums, scaled means, then any extra columns.

    Scaling is applied last, so streaming state holds raw sums and remains valid when the model changes.
    """
    features = scaled_features(scaler, placeholder, sum_kind)
    extra_columns = slot_rows.drop(
        *VECTOR_KEY, LAYOUT, LIST_LENGTH, SLOTS, N_PRESENT
    ).columns
    return slot_rows.withColumns(features).select(
        *VECTOR_KEY, LAYOUT, *features, *extra_columns
    )


def build_raw_vectors(
    slot_rows: DataFrame, placeholder: float = PLACEHOLDER
) -> DataFrame:
    """Build unscaled vectors, with counts to distinguish a placeholder from a real value equal to it."""
    return slot_rows.select(
        *VECTOR_KEY,
        LAYOUT,
        fill_slots(lambda slot: slot[COUNT], 0).alias("value_counts"),
        fill_slots(lambda slot: slot[SUM], placeholder).alias("sum_values"),
        fill_slots(slot_mean, placeholder).alias("avg_values"),
    )


def build_reported_metrics(
    cells: DataFrame,
    registry: Registry,
    scaler: Scaler,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> DataFrame:
    """Build an unaligned debug view of each window's raw and scaled metrics, including unlisted ones."""
    return _with_reported(cells, registry).select(
        *VECTOR_KEY, *_reported_arrays(scaler, sum_kind)
    )


def build_alignments(
    cells: DataFrame,
    registry: Registry,
    scaler: Scaler,
    placeholder: float = PLACEHOLDER,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> DataFrame:
    """Build the full debug view: the ``build_reported_metrics`` columns alongside the aligned vector."""
    reported = F.col("reported")
    features = scaled_features(scaler, placeholder, sum_kind)
    aligned = _with_reported(cells, registry).withColumn(
        SLOTS, align_to_layout(LAYOUT, reported[METRIC], reported)
    )
    return aligned.withColumns(features).select(
        *VECTOR_KEY, *_reported_arrays(scaler, sum_kind), LAYOUT, *features
    )


def _with_reported(cells: DataFrame, registry: Registry) -> DataFrame:
    entries = F.collect_list(
        F.when((F.col(COUNT) > 0) & F.isnotnull(METRIC), F.struct(METRIC, SUM, COUNT))
    )
    return registry.summarize(
        cells, window_key(cells), {"reported": F.sort_array(entries)}
    )


def _reported_arrays(scaler: Scaler, sum_kind: SumKind) -> list[Column]:
    reported = F.col("reported")
    sums = F.transform(reported[SUM], lambda plain_sum: plain_sum * sum_kind.factor())
    means = F.transform(reported, slot_mean)
    return [
        reported[METRIC].alias("metric_ids"),
        sums.alias("sum_metric_values"),
        means.alias("avg_metric_values"),
        F.transform(sums, scaler.scale_sum).alias("sum_scaled"),
        F.transform(means, scaler.scale_avg).alias("avg_scaled"),
    ]


def build_pending_vectors(
    messages: DataFrame,
    registry: Registry,
    scaler: Scaler,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> DataFrame:
    """Build vectors for the windows a stream would leave open after these messages, with its final ``watermark``.

    One pass computes the watermark and a second aggregates the open windows; caching avoids decoding twice.
    """
    with cached(messages.select(*MESSAGE_COLUMNS)) as decoded:
        latest_by_group = decoded.groupBy(GROUP).agg(
            F.max(EVENT_TIME).alias(EVENT_TIME)
        )
        latest_micros = (
            registry.keep_registered(latest_by_group)
            .agg(F.unix_micros(F.max(EVENT_TIME)))
            .collect()[0][0]
        )
        watermark = shift_time(
            F.timestamp_micros(F.lit(latest_micros).cast("long")), -delay_ms
        )
        pending = reliable_checkpoint(
            build_vectors(
                assign_windows(decoded).filter(F.col(END) > watermark), registry, scaler
            )
        )
    return pending.withColumn("watermark", watermark)


def find_corrections(
    stored: DataFrame, expected: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the ``expected`` vectors that are absent from ``stored`` (``missing``) or differ from it (``revised``).

    Floating-point sums depend on summation order, so differences within ``tolerance`` are ignored.
    """

    def exceeds_tolerance(new: Column, old: Column) -> Column:
        return F.abs(new - old) > tolerance * (1 + F.abs(new))

    previous = F.col("was")
    sums_differ, means_differ = (
        F.array_max(F.zip_with(name, previous[name], exceeds_tolerance))
        for name in (SUM_VECTOR, AVG_VECTOR)
    )
    is_revised = (previous[LAYOUT] != F.col(LAYOUT)) | sums_differ | means_differ
    correction = F.when(previous.isNull(), "missing").when(is_revised, "revised")
    previous_vectors = stored.select(
        *VECTOR_KEY, F.struct(LAYOUT, SUM_VECTOR, AVG_VECTOR).alias("was")
    )
    compared = expected.join(previous_vectors, list(VECTOR_KEY), "left").withColumn(
        "correction", correction
    )
    return compared.filter(F.isnotnull("correction")).drop("was")


def migrate_vectors(
    vectors: DataFrame,
    old_registry: Registry,
    old_scaler: Scaler,
    new_registry: Registry,
    new_scaler: Scaler,
    placeholder: float = PLACEHOLDER,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> DataFrame:
    """Migrate stored vectors to a new registry and scaler, dropping groups that are no longer registered.

    Values that can't be recovered from a stored vector become placeholders: newly listed metrics, and features
    that the old scaler collapsed to 0.
    """

    def rescale_slot(scaled_sum: Column, scaled_avg: Column) -> Column:
        total = (
            old_scaler.unscale_sum(scaled_sum) / F.col("old_factor") * sum_kind.factor()
        )
        mean = old_scaler.unscale_avg(scaled_avg)
        is_present = (scaled_sum != placeholder) | (scaled_avg != placeholder)
        slot = F.struct(
            new_scaler.scale_sum(total).alias(SUM),
            new_scaler.scale_avg(mean).alias(AVG),
        )
        return F.when(is_present, slot)

    def to_vector(feature: str) -> Column:
        return F.transform(
            SLOTS, lambda slot: F.coalesce(slot[feature], F.lit(placeholder))
        )

    stored = old_registry.join(vectors, columns=[LIST_LENGTH]).select(
        *VECTOR_KEY,
        F.col(LAYOUT).alias("old_layout"),
        sum_kind.factor().alias("old_factor"),
        SUM_VECTOR,
        AVG_VECTOR,
    )
    slots = align_to_layout(
        LAYOUT, F.col("old_layout"), F.zip_with(SUM_VECTOR, AVG_VECTOR, rescale_slot)
    )
    migrated = new_registry.join(stored).withColumn(SLOTS, slots)
    return migrated.select(
        *VECTOR_KEY,
        LAYOUT,
        to_vector(SUM).alias(SUM_VECTOR),
        to_vector(AVG).alias(AVG_VECTOR),
    )


def unpack_vectors(
    vectors: DataFrame,
    registry: Registry,
    scaler: Scaler,
    placeholder: float = PLACEHOLDER,
    sum_kind: SumKind = SumKind.PER_ENTRY,
) -> DataFrame:
    """Invert ``build_vectors``: explode to one row per position, with the plain sum and mean in original units."""
    zipped = vectors.select(
        *VECTOR_KEY, F.arrays_zip(LAYOUT, SUM_VECTOR, AVG_VECTOR).alias("zipped")
    )
    zipped = registry.join(zipped, columns=[LIST_LENGTH])
    exploded = zipped.select(
        *VECTOR_KEY, LIST_LENGTH, F.posexplode("zipped").alias(POSITION, "at")
    )
    scaled_sum = F.col("at")[SUM_VECTOR]
    scaled_avg = F.col("at")[AVG_VECTOR]
    is_placeholder = (scaled_sum == placeholder) & (scaled_avg == placeholder)
    return exploded.withColumn(METRIC, F.col("at")[LAYOUT]).select(
        *CELL_KEY,
        POSITION,
        is_placeholder.alias("is_placeholder"),
        F.when(
            ~is_placeholder, scaler.unscale_sum(scaled_sum) / sum_kind.factor()
        ).alias(SUM),
        F.when(~is_placeholder, scaler.unscale_avg(scaled_avg)).alias(AVG),
    )

"""Column names shared by all jobs.

A *message* is one value of one metric. A *series* is one metric of one group. A *cell* is one series in one
window. A group's *layout* is the sorted list of its active metrics, and a *vector* holds one number per
layout position for one group and window.
"""

# Messages.
GROUP = "metric_group_uid"
METRIC = "metric_uid"
EVENT_TIME = "event_time"
VALUE = "metric_value"
RECEIVED_AT = "received_at"
MESSAGE_COLUMNS = (GROUP, METRIC, EVENT_TIME, VALUE)
SERIES_KEY = (GROUP, METRIC)

# Windows and cells. CLOSES_AT is streaming-only: the window closes when the watermark reaches this timestamp.
START = "window_start"
END = "window_end"
CLOSES_AT = "closes_at"
COUNT = "n_values"
SUM = "sum_metric_value"
AVG = "avg_metric_value"
CELL_KEY = (GROUP, METRIC, START, END)
CELL_COLUMNS = (*CELL_KEY, COUNT, SUM, AVG)

# Registry configuration and derived settings.
METRICS = "metrics"
CONFIGURED_INTERVAL_MS = "agg_interval_ms"
LAYOUT = "sorted_metric_ids"
LIST_LENGTH = "list_length"
INTERVAL_MS = "interval_ms"
POSITION = "vector_position"

# Vectors. SLOTS holds one struct per layout position, null where the metric has no value.
SLOTS = "slots"
SUM_VECTOR = "sum_scaled_prepared"
AVG_VECTOR = "avg_scaled_prepared"
VECTOR_KEY = (GROUP, START, END)

"""Map each archive job that has an exact expected result to its reference SQL query."""

from metric_windows.plans import (
    messages,
    messages_sql,
    registry,
    registry_sql,
    reports,
    reports_sql,
    scalers,
    scalers_sql,
    side_streams,
    side_streams_sql,
    vector_streams,
    vector_streams_sql,
    vectors,
    vectors_sql,
    windows,
    windows_sql,
)

EXPECTED_SQL = {
    vector_streams.folder_to_json_vectors: vector_streams_sql.FOLDER_VECTORS,
    vector_streams.folder_to_console_debug: vector_streams_sql.FOLDER_REPORTED_METRICS,
    vector_streams.folder_alignment_debug: vector_streams_sql.FOLDER_ALIGNMENTS,
    vector_streams.folder_restart_resume: vector_streams_sql.FOLDER_VECTORS_OF_TWO_RUNS,
    vector_streams.folder_vector_corrections: vector_streams_sql.FOLDER_CORRECTIONS,
    vector_streams.topic_to_topic_vectors: vector_streams_sql.TOPIC_VECTOR_RECORDS,
    vector_streams.topic_to_memory_vectors: vector_streams_sql.TOPIC_VECTORS_OF_PLAIN_SUMS,
    vector_streams.avro_to_avro_vectors: vector_streams_sql.AVRO_VECTORS,
    vector_streams.group_interval_stream_vectors: vector_streams_sql.TOPIC_VECTORS_BY_INTERVAL,
    vector_streams.topic_sliding_vectors: vector_streams_sql.SLIDING_TOPIC_VECTORS,
    vector_streams.topic_conformed_vectors: vector_streams_sql.CONFORMED_TOPIC_VECTORS,
    vector_streams.topic_drain_and_flush: vector_streams_sql.TOPIC_VECTORS_CLOSED_AND_OPEN,
    vector_streams.topic_restart_new_model: vector_streams_sql.TOPIC_VECTORS_OF_TWO_MODELS,
    vector_streams.live_topic_service: vector_streams_sql.LIVE_VECTOR_RECORDS,
    vector_streams.stream_registry_refresh: vector_streams_sql.VECTORS_WITH_CHANGING_REGISTRY,
    side_streams.stream_window_metrics: side_streams_sql.CLOSED_CELLS,
    side_streams.stream_dedup_windows: side_streams_sql.DEDUPLICATED_CLOSED_CELLS,
    side_streams.stream_silence_alerts: side_streams_sql.INACTIVITY_ALERTS,
    side_streams.stream_trailing_scores: side_streams_sql.TRAILING_SCORES,
    side_streams.stream_update_upsert: side_streams_sql.UPSERTED_VECTORS,
    side_streams.stream_late_lines: side_streams_sql.LATE_LINES,
    side_streams.stream_running_scaler: side_streams_sql.RUNNING_SCALER,
    messages.decode_json_records: messages_sql.DECODED_JSON_RECORDS,
    messages.decode_avro_records: messages_sql.DECODED_AVRO_RECORDS,
    messages.transcode_json_to_avro: messages_sql.AVRO_PAYLOADS,
    messages.message_schema_census: messages_sql.SCHEMA_PROFILE,
    messages.quarantine_bad_lines: messages_sql.QUARANTINED_LINES,
    messages.conform_values: messages_sql.CONFORMED_VALUES,
    messages.value_rule_violations: messages_sql.RULE_VIOLATIONS,
    messages.resent_messages: messages_sql.DUPLICATE_MESSAGES,
    registry.registry_members: registry_sql.MEMBERS,
    registry.registry_layouts: registry_sql.LAYOUTS,
    registry.registered_readings: registry_sql.REGISTERED_READINGS,
    registry.registry_merge_updates: registry_sql.MERGED_REGISTRY,
    registry.registry_from_traffic: registry_sql.REGISTRY_DRAFT,
    registry.layout_position_changes: registry_sql.POSITION_CHANGES,
    windows.window_metrics_fanout: windows_sql.CELLS_PER_REGISTRY_ENTRY,
    windows.window_metrics_active: windows_sql.ACTIVE_METRIC_CELLS,
    windows.window_metrics_by_interval: windows_sql.CELLS_BY_INTERVAL,
    windows.sliding_window_metrics: windows_sql.SLIDING_CELLS,
    windows.window_rollups: windows_sql.ROLLED_UP_CELLS,
    windows.range_normalized_windows: windows_sql.RANGE_NORMALIZED_CELLS,
    windows.late_repair_upsert: windows_sql.REPAIRED_CELLS,
    scalers.fit_global_scaler: scalers_sql.GLOBAL_SCALER,
    scalers.scaled_window_metrics: scalers_sql.CELLS_WITH_SAVED_SCALER,
    scalers.ml_scaled_window_metrics: scalers_sql.CELLS_WITH_FITTED_SCALER,
    scalers.fit_and_apply_vectors: scalers_sql.VECTORS_WITH_HISTORICAL_SCALER,
    scalers.model_drift_report: scalers_sql.MODEL_DRIFT,
    scalers.sigma_clipped_scaler: scalers_sql.SIGMA_CLIPPED_SCALER,
    vectors.aligned_raw_vectors: vectors_sql.RAW_VECTORS,
    vectors.folder_backfill_vectors: vectors_sql.BACKFILLED_VECTORS,
    vectors.all_feeds_conformed_vectors: vectors_sql.CONFORMED_VECTORS_OF_ALL_FEEDS,
    vectors.vectors_as_of_registry: vectors_sql.VECTORS_AS_OF_REGISTRY,
    vectors.series_scaled_vectors: vectors_sql.SERIES_SCALED_VECTORS,
    vectors.forward_filled_vectors: vectors_sql.FORWARD_FILLED_VECTORS,
    vectors.vector_sequences: vectors_sql.VECTOR_SEQUENCES,
    vectors.unpack_written_vectors: vectors_sql.UNPACKED_VECTORS,
    vectors.migrate_stored_vectors: vectors_sql.MIGRATED_VECTORS,
    vectors.unemitted_tail_vectors: vectors_sql.PENDING_VECTORS,
    reports.top_anomalous_windows: reports_sql.TOP_ANOMALOUS_WINDOWS,
    reports.anomaly_episode_backtest: reports_sql.ANOMALY_EPISODES,
    reports.metric_coverage: reports_sql.METRIC_COVERAGE,
    reports.metric_correlations: reports_sql.METRIC_CORRELATIONS,
    reports.unlisted_traffic: reports_sql.UNLISTED_TRAFFIC,
    reports.watermark_delay_loss: reports_sql.WATERMARK_LOSSES,
    reports.reporting_cadence: reports_sql.REPORTING_CADENCE,
    reports.fast_clock_groups: reports_sql.CLOCK_SKEW,
    reports.topic_partition_health: reports_sql.PARTITION_HEALTH,
}

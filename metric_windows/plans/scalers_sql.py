"""DuckDB reference queries that define the expected results of the non-approximate jobs in ``scalers``."""

from metric_windows.plans.common_sql import (
    ACTIVE_CELLS,
    CELL_KEY,
    CURRENT_MODEL,
    CUTOFF,
    REGISTERED_CELLS,
    scaled,
    scaled_vectors,
    slots,
    build_query,
)


def _fitted_model(condition: str = "true") -> str:
    return f"""
model AS (
    SELECT count(total) AS n_samples, avg(total) AS sum_mean, coalesce(stddev_samp(total), 0) AS sum_std,
           avg(mean) AS avg_mean, coalesce(stddev_samp(mean), 0) AS avg_std
    FROM cells WHERE m IS NOT NULL AND {condition}
)"""


_SCALED_CELLS = f"""
SELECT {CELL_KEY}, total AS sum_metric_value, mean AS avg_metric_value,
       if(n > 0, {scaled("total", "sum")}, NULL) AS sum_scaled, if(n > 0, {scaled("mean", "avg")}, NULL) AS avg_scaled
FROM cells, model WHERE m IS NOT NULL"""

GLOBAL_SCALER = build_query(
    REGISTERED_CELLS,
    _fitted_model(),
    """
SELECT 'sum' AS feature, n_samples, sum_mean AS feature_mean, sum_std AS feature_std FROM model
UNION ALL SELECT 'avg', n_samples, avg_mean, avg_std FROM model""",
)

CELLS_WITH_SAVED_SCALER = build_query(REGISTERED_CELLS, CURRENT_MODEL, _SCALED_CELLS)

CELLS_WITH_FITTED_SCALER = build_query(REGISTERED_CELLS, _fitted_model(), _SCALED_CELLS)

VECTORS_WITH_HISTORICAL_SCALER = build_query(
    REGISTERED_CELLS,
    _fitted_model(f"w < {CUTOFF}"),
    slots(),
    scaled_vectors(f"w >= {CUTOFF}", total="total"),
)

MODEL_DRIFT = build_query(
    ACTIVE_CELLS,
    f"""
samples AS (
    SELECT model_id, 'sum' AS feature, {scaled("total * k", "sum")} AS x FROM cells, scaler_models
    UNION ALL SELECT model_id, 'avg', {scaled("mean", "avg")} FROM cells, scaler_models
)""",
    """
SELECT model_id, feature, count(x) AS n_samples, avg(x) AS scaled_mean, stddev_samp(x) AS scaled_std,
       count(*) FILTER (abs(x) > 3) AS n_beyond_three
FROM (SELECT model_id, unnest(['sum', 'avg']) AS feature FROM scaler_models)
LEFT JOIN samples USING (model_id, feature) GROUP BY ALL""",
)


def _clipping_pass(iteration: int) -> str:
    return f"""
after_{iteration} AS MATERIALIZED (
    SELECT m, mean, n_samples, n_rounds + (bool_or(is_outlier) OVER (PARTITION BY m))::INT AS n_rounds
    FROM (SELECT *, abs(mean - avg(mean) OVER metric) > 3 * coalesce(stddev_samp(mean) OVER metric, 0) + 1e-9
                    AS is_outlier
          FROM after_{iteration - 1} WINDOW metric AS (PARTITION BY m))
    QUALIFY NOT is_outlier
)"""


SIGMA_CLIPPED_SCALER = build_query(
    ACTIVE_CELLS,
    "after_0 AS (SELECT m, mean, count(*) OVER (PARTITION BY m) AS n_samples, 0 AS n_rounds FROM cells)",
    *(_clipping_pass(iteration) for iteration in range(1, 11)),
    """
SELECT m AS metric_uid, n_samples, count(*) AS n_kept, n_rounds, avg(mean) AS avg_mean,
       coalesce(stddev_samp(mean), 0) AS avg_std
FROM after_10 GROUP BY ALL""",
)

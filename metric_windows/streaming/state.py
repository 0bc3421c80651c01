"""Read the vector job's checkpoint through Spark's state data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import CLOSES_AT, COUNT, SUM
from metric_windows.operators.windows import aggregate_cells, with_mean

# Spark numbers stateful operators from the sink backwards; 0 assembles vectors. Only the one nearest the source
# retains state between micro-batches, since the others receive a window's rows in the micro-batch that closes it.
_CELL_OPERATOR_ID = 1
_DEDUP_OPERATOR_ID = 2


def read_open_cells(
    spark: SparkSession, checkpoint: str, dedup_enabled: bool = False
) -> DataFrame:
    """Read the cells of the windows that were still open after the job's last micro-batch.

    Spark's state reader can't find a checkpoint that has a space in its path.
    """
    # The reader needs the state store coordinator, which Spark initializes lazily on first access to spark.streams.
    _ = spark.streams
    operator_id = _DEDUP_OPERATOR_ID if dedup_enabled else _CELL_OPERATOR_ID
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint)
    )
    if dedup_enabled:
        return aggregate_cells(state_df.select("key.*").drop(CLOSES_AT))
    totals = F.col("value.count").alias(COUNT), F.col("value.sum").alias(SUM)
    return with_mean(state_df.select("key.*", *totals).drop(CLOSES_AT))

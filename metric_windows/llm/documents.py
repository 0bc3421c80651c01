"""Document keys and helpers for joining results back to input rows.

Operators read the columns ``doc_id`` and ``text`` and share these rules:

* Null text is treated as an empty string. Text is never truncated.
* A document is identified by its ID and text. Rows that match on both are the same document, and each gets that
  document's result. Rows that share only the ID are different documents.
* Documents are ordered by ID, nulls last, with ties broken by a hash of the text.
* Other columns never affect a result. A pass-through column is overwritten by a result column of the same name.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.tables import broadcast_if_small

# These join keys are never null, so plain equi-joins don't drop documents.
RANK = "doc_rank"
HASH = "doc_hash"
DOC_KEY = [RANK, HASH]

# Input columns are nested in this struct to avoid name collisions with an operator's internal columns.
ROW = "row"

_NULL_ID_RANK = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def doc_key_columns() -> list[Column]:
    """Build the ``DOC_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_RANK)).alias(RANK),
        F.xxhash64(doc_id, text_or_empty()).alias(HASH),
    ]


def id_from_key() -> Column:
    return F.nullif(F.col(RANK), F.lit(_NULL_ID_RANK)).alias("doc_id")


def unwrap_rows(
    df: DataFrame, field_names: Sequence[str], result_cols: Mapping[str, Column]
) -> DataFrame:
    """Select ``field_names`` from the ``ROW`` struct as columns, then overwrite or append ``result_cols``."""
    columns = {
        name.lower(): F.col(ROW).getField(name).alias(name) for name in field_names
    }
    columns |= {
        name.lower(): F.col("results").getField(name).alias(name)
        for name in result_cols
    }
    # Use two selects so a result expression can't resolve to an input column instead of the operator's own.
    results_struct = F.struct(
        *(column.alias(name) for name, column in result_cols.items())
    )
    return df.select(ROW, results_struct.alias("results")).select(*columns.values())


def annotate_documents(
    docs: DataFrame, annotations: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Add ``result_cols`` to every row of ``docs``. They may reference ``ROW`` and the materialized ``annotations``."""
    return unwrap_rows(
        _wrap_rows(docs).join(broadcast_if_small(annotations), DOC_KEY, "left"),
        docs.columns,
        result_cols,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized table ``excluded`` on the document key."""
    return unwrap_rows(
        _wrap_rows(docs).join(
            broadcast_if_small(excluded.select(DOC_KEY)), DOC_KEY, "left_anti"
        ),
        docs.columns,
        {},
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key_columns(), F.struct("*").alias(ROW))

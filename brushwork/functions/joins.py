"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Mark a dimension for a broadcast join only if it has at most `max_rows` rows.

    Unless the caller knows how many `rows` it has, they are counted, which
    reads at most max_rows + 1 rows. A larger table is returned unmarked, and
    the planner falls back to a shuffled join.
    """
    if (dim.limit(max_rows + 1).count() if rows is None else rows) <= max_rows:
        return F.broadcast(dim)
    return dim


def with_dimension_name(df: DataFrame, key: str, dim: DataFrame, label: str) -> DataFrame:
    """Add the display name of `key` from a dimension (id, name) as column `label`.

    'Unattributed' for a NULL key, 'Unknown' for a key with no dimension row,
    and the stored name otherwise (a NULL name stays NULL). The row count
    never changes, because dimension ids are unique.
    """
    from brushwork.functions.columns import dimension_label

    d = dim.select(F.col("id").cast("int").alias(key), F.col("name").alias("_dim_name"), F.lit(True).alias("_dim_found"))
    joined = df.join(bounded_broadcast(d), key, "left")
    return joined.withColumn(label, dimension_label(F.col(key), F.col("_dim_name"), F.col("_dim_found"))).drop(
        "_dim_name", "_dim_found"
    )

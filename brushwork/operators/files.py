"""Reports over the log of dropped export files (one row per drop, with its text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brushwork.sources.exports import PICKED_NAME


def is_picked(name: Column, content: Column) -> Column:
    """Whether the loader picks a file: its name fits and it is not empty."""
    return name.rlike(PICKED_NAME) & (F.octet_length(content) > 0)


def daily_file_arrivals(exports: DataFrame) -> DataFrame:
    """Files, picked files and bytes per UTC day of arrival."""
    return exports.groupBy(F.to_date("dropped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_picked(F.col("file_name"), F.col("content"))).alias("picked"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def late_export_files(exports: DataFrame, lag_days: int = 2) -> DataFrame:
    """Files that arrived more than `lag_days` after the yyyy-mm-dd date in their name."""
    found = F.regexp_extract("file_name", "([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    dated = exports.select(
        "file_id", "file_name", F.when(found != "", F.try_to_date(found, "yyyy-MM-dd")).alias("name_date"),
        "dropped_at",
    ).filter(F.col("name_date").isNotNull())
    late = dated.withColumn("days_late", F.datediff(F.to_date("dropped_at"), F.col("name_date")).cast("int"))
    return late.filter(F.col("days_late") > lag_days)


def duplicate_export_files(exports: DataFrame) -> DataFrame:
    """Files whose non-empty text equals another file's, byte for byte.

    Files are grouped by a SHA-256 digest and byte length of their text, so
    only 40 bytes per file cross the shuffle instead of the whole text.
    """
    files = exports.filter(F.octet_length("content") > 0).select(
        "file_id", "file_name", F.sha2("content", 256).alias("_digest"), F.octet_length("content").alias("_len")
    )
    groups = files.groupBy("_digest", "_len").agg(
        F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") > 1)
    return files.join(groups, ["_digest", "_len"]).select("file_id", "file_name", "first_file_id", "copies")

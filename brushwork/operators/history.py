"""Version history of estimates across loads.

Overlapping exports load the same estimate many times, sometimes with another
status, amount or spelling. These jobs turn the repeated loads into versions.
Windows are partitioned by document id; a single estimate has at most as many
rows as there are loads that carried it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brushwork.operators.cleaning import CONTENT_COLUMNS


def estimate_history(clean: DataFrame) -> DataFrame:
    """One row per version: runs of equal content per estimate, in load order.

    Rows are ordered by batch_id, source_file, then content ascending with
    NULLs first. A row starts a version when its content differs (NULL-safe)
    from the row before, or when there is none; only those rows are kept, numbered, and given the
    next version's start as their end.

    Exact repeats (same estimate, batch, file and content) always fall in one
    version, so they are collapsed first by an aggregate that combines map-side.
    An estimate loaded very many times then reaches the window with one row per
    distinct (batch, file, content), not one per load.
    """
    rows = (
        clean.filter(F.col("document_id").isNotNull())
        .groupBy("document_id", "batch_id", "source_file", *CONTENT_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    order = [F.col("batch_id"), F.col("source_file")] + [F.col(c).asc_nulls_first() for c in CONTENT_COLUMNS]
    w = Window.partitionBy("document_id").orderBy(*order)
    same = F.row_number().over(w) > 1
    for c in CONTENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = rows.withColumn("_start", ~same).filter("_start")
    v = Window.partitionBy("document_id").orderBy(*order)
    return starts.select(
        "document_id",
        F.row_number().over(v).cast("int").alias("version"),
        *CONTENT_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(v).alias("valid_to"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions (NULL is a status here)."""
    w = Window.partitionBy("document_id").orderBy("version")
    pairs = history.select("document_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                           F.lag("version").over(w).alias("_prev"))
    moved = pairs.filter(F.col("_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("document_id").alias("estimates")
    )


def estimate_version_conflicts(clean: DataFrame) -> DataFrame:
    """Estimates loaded in two or more distinct contents."""
    rows = clean.filter(F.col("document_id").isNotNull())
    return (
        rows.groupBy("document_id")
        .agg(
            F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("versions"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("versions") >= 2)
    )


def age_at_issue(history: DataFrame, attribution: DataFrame) -> DataFrame:
    """Days from estimate_date to the load that first showed each estimate as issued, per lead source.

    The first version with status 'issued' gives the day (valid_from as a UTC
    date) and the estimate_date that version carried. `attribution` holds one
    (document_id, lead_source_id) per estimate; estimates it lacks count as
    unattributed. Negative ages (estimate dated after the load) are kept, as
    they point at bad dates. Output per lead_source_id: issued_estimates,
    dated_estimates (with an estimate_date), avg_days, min_days, max_days.
    """
    first = (
        history.filter(F.col("status") == "issued")
        .groupBy("document_id")
        .agg(F.min(F.struct("version", "valid_from", "estimate_date")).alias("_f"))
        .select("document_id", F.datediff(F.to_date("_f.valid_from"), F.col("_f.estimate_date")).alias("days"))
    )
    sources = attribution.select("document_id", "lead_source_id")
    return (
        first.join(sources, "document_id", "left")
        .groupBy("lead_source_id")
        .agg(
            F.count(F.lit(1)).alias("issued_estimates"),
            F.count("days").alias("dated_estimates"),
            F.avg("days").alias("avg_days"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
    )

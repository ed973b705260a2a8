"""Running reports kept current by streaming aggregations.

The aggregation state lives in Spark's state store, sharded by the grouping
key and saved with the checkpoint, so a restart neither loses nor recounts a
row. The results are small (one row per lead source, or per source and
month), so each micro-batch replaces the whole result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.functions.joins import with_dimension_name
from brushwork.operators.cleaning import clean_estimates
from brushwork.operators.reports import VALUE_TYPE, spend_by
from brushwork.plans.table_set import TableSet
from brushwork.session import settings

# Keeps a stream's state on the executors' disks, with a bounded part of it in each one's memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RESULT = "result"


def read_result(spark: SparkSession, root: str) -> DataFrame | None:
    """The current result of a report stream, None before its first micro-batch."""
    return TableSet(spark, root).read(RESULT)


def _to_result(spark: SparkSession, report: DataFrame, mode: str, root: str, checkpoint: str, result, trigger: dict | None):
    """Start a stream whose micro-batches replace the result table by `result(old table or None, batch)`.

    A replayed micro-batch gives the same table again.
    """
    tables = TableSet(spark, root)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        tables.reload()
        tables.put(RESULT, result(tables.read(RESULT), batch))
        tables.switch()
        tables.remove_replaced()

    writer = report.writeStream.outputMode(mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def running_source_totals(raw: DataFrame) -> DataFrame:
    """Per lead_source_id (NULL its own group) of clean rows: rows, issued, issued_value."""
    issued = F.col("status") == "issued"
    return clean_estimates(raw).groupBy("lead_source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(issued).alias("issued"),
        F.coalesce(F.sum(F.when(issued, F.col("amount"))), F.lit(0)).cast(VALUE_TYPE).alias("issued_value"),
    )


def stream_running_source_totals(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str,
                                 trigger: dict | None = None):
    """Start keeping the running totals of a streaming raw table under `root`."""
    return _to_result(spark, running_source_totals(raw), "complete", root, checkpoint, lambda old, batch: batch, trigger)


def stream_monthly_spend(spark: SparkSession, costs: DataFrame, sources: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start keeping monthly spend per lead source of a streaming cost table under `root`.

    Bills for any month, however old, update their month: there is no
    watermark, and the state holds one row per source and month.
    """

    def named(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        s = with_dimension_name(batch, "lead_source_id", sources, "lead_source")
        return s.select("lead_source_id", "lead_source", "month", "bills", "spend")

    return _to_result(spark, spend_by(costs, monthly=True), "complete", root, checkpoint, named, trigger)


def stream_dedup_estimates(raw: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Start appending each distinct clean row of a streaming raw table once to a Parquet table.

    Rows are equal when every column is, NULLs included. The state store
    remembers every distinct row seen, sharded by the row, so repeats are
    dropped across batches and restarts. It grows with the table and so lies on
    disk.
    """
    distinct = clean_estimates(raw).dropDuplicates()
    writer = distinct.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    with settings(raw.sparkSession, STATE_ON_DISK):
        return writer.outputMode("append").trigger(**(trigger or {"processingTime": "1 second"})).start()


def hourly_arrivals(exports: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Files and bytes per hour of dropped_at; a file later than `lateness` behind the newest is dropped."""
    # Event time as a session-zone timestamp; the watermark needs one.
    return (
        exports.withColumn("dropped_at", F.col("dropped_at").cast("timestamp"))
        .withWatermark("dropped_at", lateness)
        .groupBy(F.window("dropped_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum(F.octet_length("content")).cast("bigint").alias("bytes"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "files", "bytes")
    )


def stream_hourly_arrivals(spark: SparkSession, exports: DataFrame, root: str, checkpoint: str, lateness: str = "6 hours",
                           trigger: dict | None = None):
    """Start keeping each hour's file count under `root`, the newest hours included.

    The stream gives every hour that a micro-batch changes; hours that the
    watermark has passed leave its state and stay as they are.
    """

    def merged(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if old is None else old.join(batch.select("hour_start"), "hour_start", "left_anti").unionByName(batch)

    return _to_result(spark, hourly_arrivals(exports, lateness), "update", root, checkpoint, merged, trigger)

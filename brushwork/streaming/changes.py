"""Merging the estimate change feed into the snapshot as changes arrive.

The result must not depend on how the feed is split into micro-batches: a
late change with a lower seq loses to one applied before, and a second
change with the same (document_id, seq) makes both unusable, even when the
first was applied long ago. So the stream keeps every change in a log, and for
the keys a micro-batch touches it recomputes their rows from the base snapshot
and their whole log, exactly as the batch job does. Base, log and snapshot share
their buckets: a micro-batch reads and writes only those of the keys it touches.
It switches to all its changes at once and notes its number with them, so a
batch that is replayed after that does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.functions.joins import bounded_broadcast
from brushwork.operators.cleaning import BUSINESS_COLUMNS
from brushwork.operators.quality import change_feed_errors
from brushwork.operators.tables import apply_changes
from brushwork.plans.table_set import BUCKETS, TableSet, bucket_of, touched_buckets
from brushwork.session import cut_lineage
from brushwork.streaming.ingest import feed_id

CHANGE_COLUMNS = BUSINESS_COLUMNS + ("op", "seq", "changed_at")
# Largest number of touched keys that is broadcast to the log and snapshot joins.
TOUCHED_BROADCAST_ROWS = 1_000_000
# The bucket of changes without a key.
NO_KEY = BUCKETS


def new_errors(log: DataFrame, epoch: int) -> DataFrame:
    """Refused changes that a micro-batch brings to light, with the reason.

    These are its own bad changes, and an earlier change whose (document_id,
    seq) it is the first to repeat. So over all micro-batches each refused
    change is reported once per reason.
    """
    now = F.col("stream_batch") == epoch
    seen = log.filter(F.col("stream_batch") <= epoch)
    pairs = seen.groupBy("document_id", "seq").agg(F.count_if(now).alias("_now"), F.count_if(~now).alias("_before"))
    pairs = pairs.filter("document_id IS NOT NULL AND _now > 0 AND _now + _before > 1")
    repeated = seen.join(pairs, ["document_id", "seq"]).filter(now | (F.col("_before") == 1))
    alone = change_feed_errors(seen.filter(now)).filter("error != 'repeated_seq'")
    return alone.unionByName(repeated.select("document_id", "seq", "op", "changed_at", F.lit("repeated_seq").alias("error")))


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.coalesce(bucket_of(F.col("document_id")), F.lit(NO_KEY)))


def merge_batch(tables: TableSet, batch: DataFrame, epoch: int, feed: str, base: DataFrame) -> None:
    """Apply one micro-batch of changes: log them, set refused ones aside, rebuild the rows of the keys they touch."""
    tables.reload()
    if tables.notes.get(feed, -1) >= epoch:
        return
    if "base" not in tables.tables:
        tables.put_buckets("base", _bucketed(base.select(*BUSINESS_COLUMNS)), [])
        tables.tables["snapshot"] = tables.tables["base"]
    logged = batch.select(*CHANGE_COLUMNS, F.lit(feed).alias("feed"), F.lit(epoch).cast("bigint").alias("stream_batch"))
    logged = cut_lineage(_bucketed(logged))
    buckets = touched_buckets(logged)
    tables.put_buckets("log", logged, buckets, add=True)
    touched = logged.where("document_id IS NOT NULL").select("document_id").distinct()
    touched = bounded_broadcast(cut_lineage(touched), TOUCHED_BROADCAST_ROWS)
    theirs = tables.read("log", buckets).filter(F.col("feed") == feed).join(touched, "document_id", "left_semi")
    unkeyed = logged.where("document_id IS NULL").select(*theirs.columns)
    refused = new_errors(theirs.unionByName(unkeyed), epoch)
    tables.put_buckets("refused_changes", _bucketed(refused), [], add=True)
    rebuilt = apply_changes(tables.read("base", buckets).join(touched, "document_id", "left_semi"), theirs)
    kept = tables.read("snapshot", buckets).join(touched, "document_id", "left_anti")
    tables.put_buckets("snapshot", _bucketed(kept.unionByName(rebuilt).select(*BUSINESS_COLUMNS)), buckets)
    tables.notes[feed] = epoch
    tables.switch()
    tables.remove_replaced()


def stream_apply_changes(spark: SparkSession, changes: DataFrame, base: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start merging a streaming change feed into the `snapshot` of the table set under `root`.

    `base` is the snapshot before any change (document_id unique, non-NULL); it
    is copied on the first start. Changes that cannot be applied go to
    `refused_changes` with their reason.
    """
    feed = feed_id(checkpoint)
    tables = TableSet(spark, root)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        merge_batch(tables, batch, epoch, feed, base)

    writer = changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()

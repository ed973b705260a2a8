"""Loading export files into the raw table as they arrive.

Each micro-batch is one load of its feed: the rows of accepted files and one
audit row per file. A replayed micro-batch replaces exactly what it wrote
before and never adds rows twice. The checkpoint keeps the list of files
already read, so a restart resumes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from brushwork.sources import exports
from brushwork.streaming.files import stream_lines


def feed_id(checkpoint: str) -> str:
    """A name for the feed, tied to its checkpoint: micro-batch ids restart with a new one."""
    return "stream-" + hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def stream_ingest(spark: SparkSession, folder: str, raw_table: str, audit_table: str, checkpoint: str,
                  archive: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the stream that loads each new export file of `folder` once."""
    feed = feed_id(checkpoint)
    lines = stream_lines(spark, folder, max_files_per_trigger, archive)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        exports.load_lines(spark, exports.in_order(batch), raw_table, audit_table, feed, epoch)

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()

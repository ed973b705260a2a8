"""Keeping a published copy of the estimates current by sending only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.operators.cleaning import BUSINESS_COLUMNS
from brushwork.operators.tables import estimate_delta
from brushwork.plans.table_set import TableSet, bucket_of, touched_buckets


def publish(spark: SparkSession, current: DataFrame, root: str) -> DataFrame:
    """Bring the table `published` under `root` up to date; return the estimates that this took.

    Only buckets with new or changed estimates are written, and the published
    table and the list of what was sent change together. A publication that
    stopped is repeated in full, and one without news sends nothing.
    """
    tables = TableSet(spark, root)
    published = tables.read("published")
    if published is None:
        published = current.select(*BUSINESS_COLUMNS).where("false")
    tables.put("sent", estimate_delta(published, current))
    sent = tables.read("sent").withColumn("bucket", bucket_of(F.col("document_id")))
    if buckets := touched_buckets(sent):
        old = tables.read("published", buckets)
        rows = sent.select(*BUSINESS_COLUMNS)
        if old is not None:
            rows = old.join(rows.select("document_id"), "document_id", "left_anti").unionByName(rows)
        tables.put_buckets("published", rows.withColumn("bucket", bucket_of(F.col("document_id"))), buckets)
    tables.switch()
    return tables.read("sent")

"""Client-level reports under a normalised client name key.

One property manager can hold a large share of all estimates. Every job here
first aggregates per (key, stored spelling) with a map-side partial
aggregation, so that hot client never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from brushwork.functions import client_key, month_of
from brushwork.functions.joins import bounded_broadcast
from brushwork.operators.cleaning import CLEAN_ROWS_SQL
from brushwork.operators.graphs import connected, with_least
from brushwork.session import cut_lineage, stored

VALUE_TYPE = "decimal(28,2)"


def with_client_key(clean: DataFrame) -> DataFrame:
    """Clean rows with a client_key; rows with a NULL or blank name are left out."""
    return clean.withColumn("client_key", client_key(F.col("client_name"))).filter(F.col("client_key").isNotNull())


def client_name_canonical(clean: DataFrame) -> DataFrame:
    """Per client key: estimates, distinct stored spellings and the most frequent spelling."""
    per_spelling = with_client_key(clean).groupBy("client_key", "client_name").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent first, then the smallest spelling: the minimum of (-n, name).
    return per_spelling.groupBy("client_key").agg(
        F.sum("n").alias("estimates"),
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("client_name"))).client_name.alias("top_spelling"),
    )


def _client_values(clean: DataFrame) -> DataFrame:
    issued = F.col("status") == "issued"
    return with_client_key(clean).groupBy("client_key").agg(
        F.count(F.lit(1)).alias("estimates"),
        F.count_if(issued).alias("issued_count"),
        F.coalesce(F.sum(F.when(issued, F.col("amount"))), F.lit(0)).cast(VALUE_TYPE).alias("issued_value"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(VALUE_TYPE).alias("total_value"),
        F.min("estimate_date").alias("first_date"),
        F.max("estimate_date").alias("last_date"),
    )


def top_clients_by_value(clean: DataFrame, top: int = 10) -> DataFrame:
    """The `top` clients by issued value, ties by key; ranked 1..top.

    orderBy + limit plans as a per-partition top-k merged on one task, so
    only `top` rows per partition move.
    """
    best = _client_values(clean).orderBy(F.desc("issued_value"), F.asc("client_key")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("issued_value"), F.asc("client_key")))
    return best.select(rank.cast("int").alias("rank"), "client_key", "estimates", "issued_value")


def repeat_clients(clean: DataFrame) -> DataFrame:
    """Clients with two or more estimates, their date span and total value."""
    return (
        _client_values(clean)
        .filter(F.col("estimates") >= 2)
        .select("client_key", "estimates", "issued_count", "first_date", "last_date", "total_value")
    )


def approx_distinct_clients(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact estimate count and a HyperLogLog++ estimate of distinct client keys."""
    dated = clean.filter(F.col("estimate_date").isNotNull()).withColumn("month", month_of(F.col("estimate_date")))
    keyed = dated.withColumn("client_key", client_key(F.col("client_name")))
    return keyed.groupBy("month").agg(
        F.count(F.lit(1)).alias("estimates"),
        F.approx_count_distinct("client_key", rsd).alias("distinct_clients"),
    )


def approx_top_clients(clean: DataFrame, share: float = 0.005) -> DataFrame:
    """Client keys holding at least `share` of all keyed estimates, with their counts.

    Counting is one partially-aggregated pass: each task pre-counts its keys,
    so the hot client costs one row per task in the shuffle. The counts are
    exact, which is within any error bound on them, and are written once so
    that the total and the filter read the same rows without recomputing them.
    """
    counts = cut_lineage(with_client_key(clean).groupBy("client_key").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(share * total)).select("client_key", "est_count")


def client_acquisition_cost(clean: DataFrame, bills: DataFrame) -> DataFrame:
    """Per lead source: clients it brought in, their issued value, its spend, and spend per client.

    A client belongs to the source of its first estimate (the smallest
    document_id), NULL included, and all its issued estimates count there.
    Sources with only clients or only bills have a row too.
    """
    issued = F.when(F.col("status") == "issued", F.col("amount"))
    first = F.min(F.struct("document_id", "lead_source_id")).alias("first")
    clients = with_client_key(clean).groupBy("client_key").agg(first, F.sum(issued).alias("value"))
    brought = clients.select(F.col("first.lead_source_id").alias("lead_source_id"), F.lit(1).alias("client"), "value", F.lit(None).alias("amount"))
    billed = bills.select("lead_source_id", F.lit(0).alias("client"), F.lit(None).alias("value"), "amount")
    total = brought.unionByName(billed).groupBy("lead_source_id").agg(
        F.sum("client").alias("clients"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(VALUE_TYPE).alias("lifetime_value"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(VALUE_TYPE).alias("spend"),
    )
    cost = F.when(F.col("clients") > 0, F.col("spend").cast("double") / F.col("clients"))
    return total.withColumn("cost_per_client", cost)


# Estimates of one client are ordered in slices of so many document ids.
SLICE_IDS = 50_000


def suggest_lead_sources(clean: DataFrame, sources: DataFrame) -> DataFrame:
    """For each untagged estimate, the lead source of the same client's last tagged one before it.

    Only tags that name a known lead source count, and estimates without such
    a predecessor have no row. A client can hold a large share of all
    estimates, so windows run within slices of document ids, and each slice's
    last tagged estimate is carried to the later slices.
    """
    known = bounded_broadcast(sources.select(F.col("id").alias("lead_source_id"), F.lit(True).alias("_known")).distinct())
    rows = with_client_key(clean).select("client_key", "document_id", "lead_source_id").join(known, "lead_source_id", "left")
    tagged = F.when(F.col("_known"), F.struct("document_id", "lead_source_id"))
    rows = rows.select(
        "client_key", F.floor(F.col("document_id") / SLICE_IDS).alias("slice"), "document_id", "lead_source_id", tagged.alias("tagged")
    )

    def before(order: str, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    near = F.last("tagged", ignorenulls=True).over(before("document_id", "client_key", "slice"))
    slices = rows.groupBy("client_key", "slice").agg(F.max("tagged").alias("top"))
    slices = slices.select("client_key", "slice", F.last("top", ignorenulls=True).over(before("slice", "client_key")).alias("far"))
    found = rows.withColumn("near", near).filter(F.col("lead_source_id").isNull()).join(slices, ["client_key", "slice"])
    source = F.coalesce("near", "far")
    return found.filter(source.isNotNull()).select(
        "document_id",
        source["lead_source_id"].cast("int").alias("suggested_source_id"),
        source["document_id"].alias("from_document_id"),
    )


def match_clients(clean: DataFrame) -> DataFrame:
    """Client keys that re-exported estimates show to be one client, under the smallest of its keys.

    Keys seen under one estimate id are linked, and a client is all keys that
    links join, directly or not. Returns client_key, client_id and estimates (the
    distinct estimate ids with that key). Rows without an id link nothing, and a
    key without links is a client of its own.
    """
    seen = stored(with_client_key(clean).select("document_id", "client_key").distinct(), "client-keys")
    named = seen.where("document_id IS NOT NULL").select(F.col("document_id").alias("a"), F.col("client_key").alias("b"))
    # Linking every key of an estimate to the smallest one joins them all.
    links = with_least(named).select(F.col("b").alias("a"), F.col("least").alias("b"))
    clients = connected(links).withColumnsRenamed({"node": "client_key", "component": "client_id"})
    keys = seen.groupBy("client_key").agg(F.count("document_id").alias("estimates"))
    return keys.join(clients, "client_key", "left").select("client_key", F.coalesce("client_id", "client_key").alias("client_id"), "estimates")


# Reference SQL (DuckDB) over a view raw_estimates: all pairs of keys that links join.
MATCH_CLIENTS_SQL = f"""
WITH RECURSIVE keyed AS (
  SELECT DISTINCT document_id, lower(regexp_replace(regexp_replace(nfc_normalize(client_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS client_key
  FROM ({CLEAN_ROWS_SQL}) c WHERE client_name IS NOT NULL),
links AS (SELECT DISTINCT a.client_key AS x, b.client_key AS y FROM keyed a JOIN keyed b USING (document_id)),
joined AS (SELECT x, y FROM links UNION SELECT j.x, l.y FROM joined j JOIN links l ON l.x = j.y)
SELECT k.client_key, least(k.client_key, COALESCE(min(j.y), k.client_key)) AS client_id, k.estimates
FROM (SELECT client_key, COUNT(document_id) AS estimates FROM keyed GROUP BY client_key) k
LEFT JOIN joined j ON j.x = k.client_key GROUP BY k.client_key, k.estimates
"""

"""Nightly refresh: raw estimates and the tag feed to the clean estimate table and its reports.

raw -> clean rows (rejects aside) -> newest row per estimate -> tags filled.
`refreshed_estimates` computes the table from all raw rows. `refresh_new_loads`
keeps a stored one current by merging only what is new: the newest row and the
newest tags of an estimate are maxima, so merging loads one after another, in any
order or more than once, gives what all rows together give. All tables of a
refresh become current in one switch, so readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.operators.cleaning import CLEAN_COLUMNS, LATEST_ROWS_SQL, clean_estimates, newest_per_id, rejected_estimates
from brushwork.operators.quality import check_foreign_key_tags
from brushwork.operators.reports import marketing_roi
from brushwork.operators.tables import tag_estimates
from brushwork.plans.table_set import TableSet, bucket_of, touched_buckets
from brushwork.session import cut_lineage, settings
from brushwork.sources.exports import ingest_folder
from brushwork.sources.loads import loads, read_loads

TAG_COLUMNS = ("sales_person_id", "lead_source_id")
# Each task sorts the rows that it reads, and these take about ten times their size in files.
SMALL_READS = {"spark.sql.files.maxPartitionBytes": "16m"}


def refreshed_estimates(raw: DataFrame, tags: DataFrame) -> DataFrame:
    """One clean, newest, tagged row per non-NULL document id (lazy)."""
    return tag_estimates(newest_per_id(clean_estimates(raw)), tags)


def run_refresh(spark: SparkSession, raw: DataFrame, tags: DataFrame, people: DataFrame, sources: DataFrame, root: str) -> None:
    """Rebuild the clean table, its rejects and the tag violations under `root` from all raw rows."""
    tables = TableSet(spark, root)
    tables.put("clean_estimates", refreshed_estimates(raw, tags))
    tables.put("rejected_estimates", rejected_estimates(raw))
    # A tag may name any clean estimate; the refreshed table has one row for each.
    tables.put("tag_violations", check_foreign_key_tags(tags, tables.read("clean_estimates"), people, sources))
    tables.switch()


def read_current(spark: SparkSession, root: str, table: str = "clean_estimates") -> DataFrame:
    """The current clean estimate table, or another table of the same refresh."""
    tables = TableSet(spark, root)
    if table == "clean_estimates" and "estimate_state" in tables.tables:
        return estimates_of(tables.read("estimate_state"))
    return tables.read(table)


def _shown() -> dict[str, Column]:
    """An estimate's columns, from its newest row and newest tags."""
    shown = {c: F.col("document_id" if c == "document_id" else f"newest.{c}") for c in CLEAN_COLUMNS}
    return shown | {c: F.coalesce(f"{c}_tag.{c}", shown[c]).cast("int") for c in TAG_COLUMNS}


def estimates_of(state: DataFrame) -> DataFrame:
    """The clean, tagged estimates, and the last run that changed each."""
    return state.where("newest IS NOT NULL").select(*[v.alias(c) for c, v in _shown().items()], "changed_run")


def _newest(rows: DataFrame, *others: Column) -> DataFrame:
    tags = [F.max(f"{c}_tag").alias(f"{c}_tag") for c in TAG_COLUMNS]
    return rows.groupBy("document_id").agg(F.max("newest").alias("newest"), *tags, *others)


def new_state(clean: DataFrame, tags: DataFrame) -> DataFrame:
    """Per document id, the newest of some clean rows and the newest of some tags; each may be missing."""
    order = ["batch_id", "source_file", *[c for c in CLEAN_COLUMNS if c not in ("document_id", "batch_id", "source_file")]]
    rows = clean.where("document_id IS NOT NULL").select("document_id", F.struct(*order).alias("newest"))
    tag = [F.when(F.col(c).isNotNull(), F.struct(F.col("tagged_at").cast("timestamp").alias("tagged_at"), F.col(c).cast("int").alias(c))).alias(f"{c}_tag") for c in TAG_COLUMNS]
    tagged = tags.where("document_id IS NOT NULL").select(F.col("document_id").cast("bigint").alias("document_id"), *tag)
    return _newest(rows.unionByName(tagged, allowMissingColumns=True))


def merged_state(state: DataFrame | None, new: DataFrame, run: int) -> DataFrame:
    """A stored state with new rows and tags merged in; estimates that this changes are marked with the run."""
    # A struct stands for the whole estimate; it is null while only tags are known.
    whole = F.when(F.col("newest").isNotNull(), F.struct(*[v.alias(c) for c, v in _shown().items()]))
    if state is None:
        return new.withColumn("changed_run", F.when(F.col("newest").isNotNull(), F.lit(run)))
    both = state.withColumn("before", whole).unionByName(new, allowMissingColumns=True)
    merged = _newest(both, F.max("before").alias("before"), F.max("changed_run").alias("changed_run"))
    same = whole.eqNullSafe(F.col("before"))
    return merged.withColumn("changed_run", F.when(same, F.col("changed_run")).otherwise(F.lit(run))).drop("before")


def refresh_new_loads(spark: SparkSession, raw_table: str, tags: DataFrame, people: DataFrame, sources: DataFrame, root: str,
                      report: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> None:
    """Merge the loads and tags that are new since the last run into the tables under `root`.

    Raw rows of earlier loads stay unread, and so do tags recorded before the
    newest one of the last run. Each run's refused rows are added to
    `rejected_estimates`. `report` may compute further tables from the current
    estimates, which are replaced with them. A run that finds nothing new
    changes nothing but the reports, and one that fails changes nothing at all.
    """
    tables = TableSet(spark, root)
    merged, known = tables.notes.get("loads", {}), loads(spark, raw_table)
    new = [k for k in known if k.finished and k.number > merged.get(k.feed, -1)]
    newest_tag, n_tags = tags.agg(F.max("tagged_at").cast("string"), F.count("*")).first()
    seen = tables.notes.get("tags", [None, 0])
    if known and (new or seen != [newest_tag, n_tags]):
        run = tables.notes.get("run", 0) + 1
        # Without new loads the rows of the last one serve as an empty table of the right form.
        raw = read_loads(spark, raw_table, new or known[-1:]).where(F.lit(bool(new)))
        late = tags if seen[0] is None else tags.where(F.col("tagged_at") >= F.lit(seen[0]).cast(tags.schema["tagged_at"].dataType))
        with settings(spark, SMALL_READS):
            state = cut_lineage(new_state(clean_estimates(raw), late).withColumn("bucket", bucket_of(F.col("document_id"))))
            buckets = touched_buckets(state)
            state = merged_state(tables.read("estimate_state", buckets), state.drop("bucket"), run)
            tables.put_buckets("estimate_state", state.withColumn("bucket", bucket_of(F.col("document_id"))), buckets)
            tables.put_buckets("rejected_estimates", rejected_estimates(raw).withColumn("bucket", F.lit(run)), [run])
            tables.put("tag_violations", check_foreign_key_tags(tags, estimates_of(tables.read("estimate_state")), people, sources))
        highest = {k.feed: k.number for k in sorted(new, key=lambda k: k.number)}
        tables.notes = {"run": run, "loads": merged | highest, "tags": [newest_tag, n_tags]}
    elif not report or not known:
        return
    for name, rows in (report(estimates_of(tables.read("estimate_state"))) if report else {}).items():
        tables.put(name, rows)
    tables.switch()


def run_nightly(spark: SparkSession, folder: str, raw_table: str, audit_table: str, tags: DataFrame, costs: DataFrame,
                people: DataFrame, sources: DataFrame, root: str) -> DataFrame:
    """The whole nightly run: load new export files, merge them into the estimates, publish quoted ROI per lead source.

    The report is the table `marketing_roi` under `root`, current together with
    the estimates that it is computed from. Returns it.
    """
    ingest_folder(spark, folder, raw_table, audit_table)
    refresh_new_loads(spark, raw_table, tags, people, sources, root,
                      lambda estimates: {"marketing_roi": marketing_roi(estimates, costs, sources)})
    return read_current(spark, root, "marketing_roi")


# Reference SQL (DuckDB) for the refreshed table, over views raw_estimates and estimate_tags.
REFRESHED_ROWS_SQL = f"""
SELECT l.document_id, l.client_name, l.expires_date, l.status, l.amount, l.estimate_date,
       CAST(COALESCE(sp.v, l.sales_person_id) AS INTEGER) AS sales_person_id,
       CAST(COALESCE(ls.v, l.lead_source_id) AS INTEGER) AS lead_source_id,
       l.source_file, l.batch_id, l.loaded_at
FROM ({LATEST_ROWS_SQL}) l
LEFT JOIN (SELECT document_id, sales_person_id AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY tagged_at DESC, sales_person_id DESC) rn
    FROM estimate_tags WHERE sales_person_id IS NOT NULL) WHERE rn = 1) sp ON sp.document_id = l.document_id
LEFT JOIN (SELECT document_id, lead_source_id AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY tagged_at DESC, lead_source_id DESC) rn
    FROM estimate_tags WHERE lead_source_id IS NOT NULL) WHERE rn = 1) ls ON ls.document_id = l.document_id
WHERE l.document_id IS NOT NULL
"""

TAG_ESTIMATES_SQL = REFRESHED_ROWS_SQL
REFRESH_CLEAN_ESTIMATES_SQL = REFRESHED_ROWS_SQL

"""Table upkeep: bulk changes, tag fills, key numbering and schema changes.

Parquet tables have no identity columns, UPDATE, DELETE or MERGE, so these
jobs compute the new table contents as DataFrames and write them to a new
location; a table that is being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brushwork.functions.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from brushwork.operators.cleaning import BUSINESS_COLUMNS, CLEAN_COLUMNS
from brushwork.session import cut_lineage

CHANGE_OPS = ("upsert", "delete")


def usable_changes(changes: DataFrame) -> DataFrame:
    """Changes that may be applied: non-NULL key, known op, and a (key, seq) pair held by no other change."""
    from brushwork.operators.quality import repeated_change_pairs

    keyed = changes.filter(F.col("document_id").isNotNull() & F.col("op").isin(*CHANGE_OPS))
    return keyed.join(repeated_change_pairs(changes), ["document_id", "seq"], "left_anti")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per key, the usable change with the highest seq: (document_id, op, values...)."""
    values = [c for c in BUSINESS_COLUMNS if c != "document_id"]
    return (
        usable_changes(changes)
        .groupBy("document_id")
        .agg(F.max(F.struct("seq", "op", *values)).alias("_w"))
        .select("document_id", F.col("_w.op").alias("op"), *[F.col(f"_w.{c}").alias(c) for c in values])
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """New snapshot: base rows merged with the winning change per key.

    A winning 'delete' removes the key (nothing if absent); a winning 'upsert'
    replaces or inserts the whole row. Keys without changes keep their base row.
    """
    base_rows = base.filter(F.col("document_id").isNotNull()).select(*BUSINESS_COLUMNS)
    win = winning_changes(changes)
    joined = base_rows.alias("b").join(win.alias("w"), "document_id", "full_outer")
    values = [c for c in BUSINESS_COLUMNS if c != "document_id"]
    upsert = F.col("w.op") == "upsert"
    return joined.filter(F.col("w.op").isNull() | upsert).select(
        "document_id",
        *[F.when(upsert, F.col(f"w.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in values],
    )


def write_snapshot(spark: SparkSession, snapshot: DataFrame, folder: str) -> DataFrame:
    """Write a new snapshot to `folder`, which must be new, and return it as read from there.

    The snapshot that fed the computation is never overwritten, so readers
    of the old one are not disturbed and a failed write leaves it intact.
    """
    snapshot.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def apply_changes_as_of(base: DataFrame, changes: DataFrame, as_of_seq: int) -> DataFrame:
    """The snapshot after only the changes with seq at most `as_of_seq`."""
    return apply_changes(base, changes.filter(F.col("seq") <= F.lit(as_of_seq)))


def latest_tags(tags: DataFrame) -> DataFrame:
    """Per document, the newest non-NULL value of each tag key, chosen separately.

    Newest is the latest tagged_at; ties go to the larger value.
    """

    def newest(col: str):
        return F.max(F.when(F.col(col).isNotNull(), F.struct("tagged_at", col)))[col].alias(col)

    return tags.groupBy("document_id").agg(newest("sales_person_id"), newest("lead_source_id"))


def tag_estimates(latest: DataFrame, tags: DataFrame) -> DataFrame:
    """Latest estimates with tags filled from the tag feed; the row count does not change."""
    base = latest.filter(F.col("document_id").isNotNull())
    t = latest_tags(tags).withColumnsRenamed({"sales_person_id": "_sp", "lead_source_id": "_ls"})
    out = base.join(t, "document_id", "left")
    return out.select(
        *[
            F.coalesce("_sp", "sales_person_id").cast("int").alias(c)
            if c == "sales_person_id"
            else F.coalesce("_ls", "lead_source_id").cast("int").alias(c)
            if c == "lead_source_id"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def number_rows(spark: SparkSession, rows: DataFrame, start_after: int, order: list, id_col: str = "id",
                count: int | None = None) -> DataFrame:
    """Give rows the ids start_after + 1, + 2, ... in `order`, without a global window.

    Rows are range-partitioned on the order and sorted within each range;
    monotonically_increasing_id then numbers rows inside each range, and a
    per-range count (one row per partition) gives the offsets. The numbered
    result is checkpointed, so a lost executor cannot renumber rows.

    If the caller knows the `count` of rows, and it is small enough to send them
    to every task of a join, one task numbers them when they are read, in far
    fewer steps; `order` must then leave no ties.
    """
    if count is not None and count <= BROADCAST_ROW_LIMIT:
        return rows.withColumn(id_col, F.lit(start_after).cast("long") + F.row_number().over(Window.orderBy(*order)))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(id_col, F.lit(start_after) + F.col("_offset") + local + 1).drop("_mid", "_part", "_offset")


def current_max_id(table: DataFrame, id_col: str = "id") -> int:
    """Highest id in a table, 0 when it is empty."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


COST_SCHEMA = "id bigint, cost_date date, amount decimal(18,2), lead_source_id int"
DIMENSION_SCHEMA = "id int, name string"


def add_columns(spark: SparkSession, table: str, fields: dict[str, str]) -> DataFrame:
    """Add nullable columns to a catalog table; rows already stored read them as NULL.

    `fields` maps column name to SQL type. Columns the table already has are
    left alone, so the job can run twice. Only the table's schema changes;
    no data file is rewritten.
    """
    have = {f.name.lower() for f in spark.table(table).schema.fields}
    missing = [f"`{name}` {kind}" for name, kind in fields.items() if name.lower() not in have]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    return spark.table(table)


def create_table(spark: SparkSession, table: str, schema: str, location: str) -> DataFrame:
    """Create an empty Parquet catalog table at `location`, unless one of that name exists."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], schema).write.format("parquet").option("path", location).saveAsTable(table)
    return spark.table(table)


def load_with_keys(
    spark: SparkSession, table: str, rows: DataFrame, order: list, id_type: str = "bigint"
) -> DataFrame:
    """Number `rows` after the table's highest id, in `order`, and append them by name.

    Ids are max(id) + 1, + 2, ... (from 1 for an empty table) and never repeat,
    whatever the partitioning; ties in `order` get consecutive ids in any order.
    Returns the numbered rows as written, read back from the table's new files.
    """
    target = spark.table(table)
    numbered = number_rows(spark, rows, current_max_id(target), order)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    out = cut_lineage(numbered.withColumn("id", F.col("id").cast(id_type)).select(*cols))
    out.write.insertInto(table)
    return out


def refused_bills(bills: DataFrame, sources: DataFrame) -> DataFrame:
    """New bills the cost table refuses, with the first broken rule.

    'cost_date_null' and 'amount_null' for the required columns, 'unknown_lead_source'
    for a non-NULL lead_source_id that is no lead-source id.
    """
    ids = bounded_broadcast(sources.select(F.col("id").cast("int").alias("_known")).distinct())
    checked = bills.join(ids, bills["lead_source_id"] == F.col("_known"), "left")
    rule = (
        F.when(F.col("cost_date").isNull(), F.lit("cost_date_null"))
        .when(F.col("amount").isNull(), F.lit("amount_null"))
        .when(F.col("lead_source_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_lead_source"))
    )
    return checked.withColumn("rule", rule).drop("_known")


def load_bills(spark: SparkSession, cost_table: str, bills: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append valid new bills to the cost table with fresh ids; return (loaded, refused).

    Bills are numbered in order of cost_date, lead_source_id (NULLs first), then
    amount. Refused bills are returned with their rule and not written.
    """
    screened = cut_lineage(refused_bills(bills.select("cost_date", "amount", "lead_source_id"), sources))
    accepted = screened.filter(F.col("rule").isNull()).drop("rule")
    order = [F.col("cost_date"), F.col("lead_source_id").asc_nulls_first(), F.col("amount")]
    loaded = load_with_keys(spark, cost_table, accepted, order)
    return loaded, screened.filter(F.col("rule").isNotNull())


def seed_dimension(spark: SparkSession, table: str, names: DataFrame, location: str) -> DataFrame:
    """Create a (id int, name string) dimension table if needed and load `names` with ids.

    `names` has `name` and `position`; names are numbered in position order
    after the table's current highest id and loaded as given, NULL, long and
    repeated names included (check_columns_dimensions reports those).
    """
    create_table(spark, table, DIMENSION_SCHEMA, location)
    return load_with_keys(spark, table, names.select("name", "position"), [F.col("position")], id_type="int")


def estimate_delta(published: DataFrame, current: DataFrame) -> DataFrame:
    """The current estimates that a published table lacks ('insert') or holds with other values ('update').

    Only business columns are compared, NULL equal to NULL, so an estimate
    that was merely loaded again is not sent.
    """
    values = [c for c in BUSINESS_COLUMNS if c != "document_id"]
    old = published.select("document_id", F.struct(*values).alias("_old"))
    new = current.select(*BUSINESS_COLUMNS, F.struct(*values).alias("_new")).join(old, "document_id", "left")
    action = F.when(F.col("_old").isNull(), F.lit("insert")).when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
    return new.select(*BUSINESS_COLUMNS, action.alias("action")).filter(F.col("action").isNotNull())

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brushwork.operators import tables
from brushwork.operators.cleaning import BUSINESS_COLUMNS

SNAP = "document_id bigint, client_name string, expires_date date, status string, amount decimal(18,2), " \
       "estimate_date date, sales_person_id int, lead_source_id int"
CHANGES = SNAP + ", op string, seq bigint, changed_at timestamp"
T = dt.datetime(2025, 1, 1)


def _change(doc, seq, op, name=None, amount=None):
    return (doc, name, None, "issued" if op == "upsert" else None, amount, None, None, None, op, seq, T)


def _brute(base, changes):
    pairs = {}
    for c in changes:
        if c[0] is not None:
            pairs[(c[0], c[9])] = pairs.get((c[0], c[9]), 0) + 1
    usable = [c for c in changes if c[0] is not None and pairs[(c[0], c[9])] == 1]
    out = {b[0]: b for b in base}
    for doc in {c[0] for c in usable}:
        win = max((c for c in usable if c[0] == doc), key=lambda c: c[9])
        if win[8] == "delete":
            out.pop(doc, None)
        else:
            out[doc] = win[:8]
    return sorted(out.values())


def test_apply_changes_matches_brute_force(spark):
    base = [(1, "a", None, "draft", Decimal("1.00"), None, None, None), (2, "b", None, "draft", Decimal("2.00"), None, None, None)]
    changes = [
        _change(1, 5, "upsert", "a2", Decimal("5.00")),
        _change(1, 3, "upsert", "a1", Decimal("3.00")),
        _change(2, 7, "delete"),
        _change(2, 7, "upsert", "b7", Decimal("7.00")),
        _change(2, 4, "upsert", "b4", Decimal("4.00")),
        _change(3, 1, "delete"),
        _change(4, 2, "upsert", "d", Decimal("9.00")),
        _change(None, 9, "upsert", "x", Decimal("1.00")),
    ]
    got = tables.apply_changes(spark.createDataFrame(base, SNAP), spark.createDataFrame(changes, CHANGES))
    assert sorted(tuple(r) for r in got.select(*BUSINESS_COLUMNS).collect()) == _brute(base, changes)


def test_number_rows_is_gapless_across_partitions(spark):
    rows = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v")).repartition(7)
    out = tables.number_rows(spark, rows, 41, [F.col("k"), F.col("v")], id_col="n").collect()
    assert sorted(r.n for r in out) == list(range(42, 5042))
    by_order = sorted(out, key=lambda r: (r.k, r.v))
    assert [r.n for r in by_order] == list(range(42, 5042))


def test_load_bills_numbers_after_existing_and_refuses_bad(spark, scratch):
    name = "costs_test"
    tables.create_table(spark, name, tables.COST_SCHEMA, f"{scratch}/costs")
    spark.createDataFrame([(10, dt.date(2024, 1, 1), Decimal("5.00"), 1)], tables.COST_SCHEMA).write.insertInto(name)
    sources = spark.createDataFrame([(1, "Web"), (2, "Yard signs")], tables.DIMENSION_SCHEMA)
    bills = spark.createDataFrame(
        [
            (dt.date(2025, 2, 1), Decimal("3.00"), 2),
            (dt.date(2025, 1, 1), Decimal("1.00"), None),
            (dt.date(2025, 1, 1), Decimal("1.00"), None),
            (None, Decimal("1.00"), 1),
            (dt.date(2025, 1, 1), None, 1),
            (dt.date(2025, 1, 1), Decimal("1.00"), 99),
        ],
        "cost_date date, amount decimal(18,2), lead_source_id int",
    )
    loaded, refused = tables.load_bills(spark, name, bills, sources)
    assert sorted((r.id, r.lead_source_id) for r in loaded.collect()) == [(11, None), (12, None), (13, 2)]
    assert sorted(r.rule for r in refused.collect()) == ["amount_null", "cost_date_null", "unknown_lead_source"]
    assert spark.table(name).count() == 4


def test_add_columns_keeps_rows_and_later_values(spark, scratch):
    spark.createDataFrame([("1", "a"), ("1", "a")], "document_id string, client_name string").write.format(
        "parquet").option("path", f"{scratch}/raw").saveAsTable("raw_test")
    tables.add_columns(spark, "raw_test", {"sales_person_id": "int", "lead_source_id": "int"})
    tables.add_columns(spark, "raw_test", {"sales_person_id": "int"})
    spark.createDataFrame([("2", "b", 3, 4)], "document_id string, client_name string, sales_person_id int, lead_source_id int").write.insertInto("raw_test")
    rows = sorted(tuple(r) for r in spark.table("raw_test").collect())
    assert rows == [("1", "a", None, None), ("1", "a", None, None), ("2", "b", 3, 4)]


def test_tags_fill_without_changing_row_count(spark):
    latest = spark.createDataFrame(
        [(1, "a", None, "issued", Decimal("1.00"), None, 5, None, "f", 1, T), (2, "b", None, "issued", None, None, None, None, "f", 1, T)],
        SNAP + ", source_file string, batch_id bigint, loaded_at timestamp",
    )
    tags = spark.createDataFrame(
        [(1, None, 7, T), (1, 6, None, T + dt.timedelta(days=1)), (1, 8, None, T), (9, 1, 1, T)],
        "document_id bigint, sales_person_id int, lead_source_id int, tagged_at timestamp",
    )
    out = {r.document_id: (r.sales_person_id, r.lead_source_id) for r in tables.tag_estimates(latest, tags).collect()}
    assert out == {1: (6, 7), 2: (None, None)}

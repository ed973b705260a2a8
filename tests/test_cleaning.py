import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from brushwork.operators import cleaning
from brushwork.plans import refresh

RAW_SCHEMA = (
    "document_id string, client_name string, expires_date string, status string, estimate_amount string, "
    "estimate_date string, sales_person_id int, lead_source_id int, source_file string, batch_id bigint, "
    "loaded_at timestamp"
)
T = dt.datetime(2024, 1, 1)
# Made-up raw rows: padded ids, a '.0' id, null markers, bad money, a bad date,
# exact repeats, NULL ids and an estimate loaded in two batches.
ROWS = [
    (" 2544 ", " Ann Lee ", "", "Issued", "$1,200.00", "2024-01-05", 1, 2, "a.csv", 1, T),
    ("2544", "Ann  Lee", None, "issued", "$1,300.00", "2024-01-05", None, 2, "b.csv", 2, T),
    ("2545", "Bob", "N/A", "draft", "($5.00)", None, None, None, "a.csv", 1, T),
    ("2546.0", "Cy", None, "issued", "$5", None, None, None, "a.csv", 1, T),
    ("2547", "Dee", None, "issued", "TBD", None, None, None, "a.csv", 1, T),
    ("2548", "Eve", "12/31/2024", "issued", "$1", None, None, None, "a.csv", 1, T),
    ("2549", "Flo", None, "issued", "$1", "2024-02-30", None, None, "a.csv", 1, T),
    ("", "NoId", None, "draft", "$2.00", None, None, None, "a.csv", 1, T),
    (None, "NoId", None, "draft", "$2.00", None, None, None, "a.csv", 1, T),
    (None, "NoId", None, "draft", "$2.00", None, None, None, "a.csv", 1, T),
    ("2550", "Gil", None, "NULL", "$3.00", None, None, None, "a.csv", 1, T),
    ("2550", "Gil", None, "NULL", "$3.00", None, None, None, "a.csv", 1, T),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_clean_plus_rejected_is_the_input(raw):
    clean, rejected = cleaning.clean_estimates(raw), cleaning.rejected_estimates(raw)
    assert clean.count() + rejected.count() == raw.count()
    reasons = Counter(r.reason for r in rejected.collect())
    assert reasons == {"bad_document_id": 1, "bad_amount": 1, "bad_expires_date": 1, "bad_estimate_date": 1}


def test_clean_values(raw):
    rows = {(r.document_id, r.batch_id): r for r in cleaning.clean_estimates(raw).collect() if r.document_id}
    first = rows[(2544, 1)]
    assert first.client_name == "Ann Lee" and first.status == "issued" and first.amount == Decimal("1200.00")
    assert first.expires_date is None and first.estimate_date == dt.date(2024, 1, 5)
    assert rows[(2545, 1)].amount == Decimal("-5.00")
    assert rows[(2550, 1)].status is None


def test_latest_keeps_one_row_per_id_and_every_null_id_row(raw):
    latest = cleaning.latest_estimates(cleaning.clean_estimates(raw)).collect()
    ids = [r.document_id for r in latest if r.document_id is not None]
    assert len(ids) == len(set(ids)) == 3
    assert [r.amount for r in latest if r.document_id == 2544] == [Decimal("1300.00")]
    assert sum(1 for r in latest if r.document_id is None) == 3


def _duck_over(spark, frames: dict, scratch: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in frames.items():
        path = os.path.join(scratch, name)
        df.write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def _norm(rows):
    return Counter(tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows)


def test_clean_matches_reference_sql(spark, raw, scratch):
    con = _duck_over(spark, {"raw_estimates": raw}, scratch)
    for sql, job in [
        (cleaning.CLEAN_ROWS_SQL, cleaning.clean_estimates),
        (cleaning.REJECTED_ESTIMATES_SQL, cleaning.rejected_estimates),
        (cleaning.LATEST_ROWS_SQL, lambda r: cleaning.latest_estimates(cleaning.clean_estimates(r))),
    ]:
        got = _norm(tuple(r) for r in job(raw).collect())
        want = _norm(con.execute(sql).fetchall())
        assert got == want


def test_refresh_matches_reference_sql_on_stored_tables(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(os.path.join(sf, "raw_estimates.parquet"))
    tags = spark.read.parquet(os.path.join(sf, "estimate_tags.parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_estimates", "estimate_tags"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{glob.glob(os.path.join(sf, name + '.parquet'))[0]}')")
    got = _norm(tuple(r) for r in refresh.refreshed_estimates(raw, tags).collect())
    want = _norm(con.execute(refresh.REFRESHED_ROWS_SQL).fetchall())
    assert got == want


def test_ids_and_values_end_where_their_text_ends(spark):
    # Line separators after a value, which the regular expression `$` would overlook.
    odd = [(f"12{end}", "Ann", None, "issued", "$1", None, None, None, "a.csv", 1, T) for end in ("\u2028", "\u0085")]
    odd += [("13", "Ann", None, "issued", "$1\u2028", "2024-01-01\u0085", None, None, "a.csv", 1, T)]
    raw = spark.createDataFrame(odd, RAW_SCHEMA)
    assert cleaning.clean_estimates(raw).count() == 0
    assert sorted(r.reason for r in cleaning.rejected_estimates(raw).collect()) == ["bad_amount", "bad_document_id", "bad_document_id"]


def test_only_used_columns_are_read(spark, raw, scratch):
    raw.write.parquet(f"{scratch}/raw")
    clean = cleaning.clean_estimates(spark.read.parquet(f"{scratch}/raw")).select("document_id")
    read = clean._jdf.queryExecution().executedPlan().toString().split("ReadSchema:")[1]
    assert "client_name" not in read and "source_file" not in read and "document_id" in read

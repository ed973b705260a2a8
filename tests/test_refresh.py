"""Merging new loads into the stored estimates, against the table computed from all rows."""

import datetime as dt
import glob
import os
import random
from contextlib import contextmanager

import pytest

from brushwork.operators import reports
from brushwork.operators.cleaning import CLEAN_COLUMNS
from brushwork.plans import refresh

RAW = ("document_id string, client_name string, expires_date string, status string, estimate_amount string, "
       "estimate_date string, sales_person_id int, lead_source_id int, source_file string, batch_id bigint, loaded_at timestamp")
TAGS = "document_id bigint, sales_person_id int, lead_source_id int, tagged_at timestamp"
T = dt.datetime(2025, 1, 1)
HEADER = "Document Id,Client Name,Estimate Expires Date,Status,Estimate Amount"


def _raw_rows(draw, n, ids, load):
    """Made-up rows; batches of one load may rank below those of an earlier one."""
    return [(draw.choice([str(draw.choice(ids)), None, "EST-1"] if k % 9 == 0 else [str(draw.choice(ids))]), draw.choice(["Ann", "Bo", None]), None, draw.choice(["issued", "draft"]),
             draw.choice(["$5.00", "$7.00", None, "TBD"]), None, None, draw.choice([None, 1]), f"f{draw.randrange(3)}.csv", draw.randrange(load * 2 + 4), T + dt.timedelta(days=load)) for k in range(n)]


def _tag_rows(draw, n, ids, load):
    return [(draw.choice([*ids, None]), draw.choice([None, 1, 2]), draw.choice([None, 1, 9]), T + dt.timedelta(days=load, hours=draw.randrange(3))) for _ in range(n)]


@pytest.fixture()
def dims(spark):
    return spark.createDataFrame([(1, "Sam"), (2, "Kim")], "id int, name string"), spark.createDataFrame([(1, "Web")], "id int, name string")


def _table(df):
    return {r.document_id: tuple(r[c] for c in CLEAN_COLUMNS) for r in df.collect()}


@contextmanager
def _broken(raw_table, loads):
    """Make the files of some loads unreadable for a while."""
    files = {path: open(path, "rb").read() for k in loads for path in glob.glob(f"{raw_table}/feed=made up/load={k}/*.parquet")}
    for path in files:
        with open(path, "wb") as out:
            out.write(b"deliberately broken for the test")
    yield
    for path, content in files.items():
        with open(path, "wb") as out:
            out.write(content)


def test_nightly_run_from_files_to_roi(spark, scratch, dims):
    folder, raw_table, audit, root = (f"{scratch}/{x}" for x in ("drop", "raw", "audit", "estimates"))
    os.makedirs(folder)
    tags = spark.createDataFrame([(1, None, 1, T), (3, None, 9, T)], TAGS)
    costs = spark.sql("SELECT 1L AS id, DATE'2025-01-01' AS cost_date, CAST(10 AS DECIMAL(18,2)) AS amount, 1 AS lead_source_id")
    people, sources = dims

    def run():
        got = refresh.run_nightly(spark, folder, raw_table, audit, tags, costs, people, sources, root)
        return {r.lead_source_id: (r.estimate_count, float(r.issued_value), r.quoted_roi) for r in got.collect()}

    assert run() == {1: (0, 0.0, -1.0)}
    for k, (name, text) in enumerate({"b.csv": "1,Ann,,issued,$30\n2,Bo,,issued,$5\n", "a.csv": "1,Ann,,issued,$40\n3,Cy,,draft,$1\n"}.items()):
        with open(f"{folder}/{name}", "w") as out:
            out.write(HEADER + "\n" + text)
        os.utime(f"{folder}/{name}", (1e9 + k, 1e9 + k))
        want = {1: (1, (30.0, 40.0)[k], (2.0, 3.0)[k]), None: (1, 5.0, None)} | ({9: (1, 0.0, None)} if k else {})
        assert run() == want
        assert run() == want
    everything = refresh.refreshed_estimates(spark.read.parquet(raw_table), tags)
    assert sorted(map(repr, reports.marketing_roi(everything, costs, sources).collect())) == sorted(map(repr, refresh.read_current(spark, root, "marketing_roi").collect()))

import datetime as dt
import glob
import os
from decimal import Decimal

from brushwork.operators import tables
from brushwork.streaming import files as file_stream
from brushwork.streaming import ingest, reports

HEADER = "Document Id,Client Name,Estimate Expires Date,Status,Estimate Amount"
ONCE = {"availableNow": True}


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _forget_last_commit(checkpoint):
    # Removing the newest commit marker makes the next run replay that batch.
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_stream_loads_each_file_once(spark, scratch):
    folder, raw, audit = f"{scratch}/in", f"{scratch}/raw", f"{scratch}/audit"
    ckpt, archive = f"{scratch}/ckpt", f"{scratch}/archive"
    _write(folder, "a.csv", HEADER + "\n1,Ann,,issued,$1\n1,Ann,,issued,$1\n")
    _write(folder, "bad.csv", HEADER + ",Notes\n2,Bo,,issued,$1,x\n")
    _write(folder, "skip.txt", HEADER + "\n3,Cy,,issued,$1\n")

    def start():
        return ingest.stream_ingest(spark, folder, raw, audit, ckpt, archive=archive, trigger=ONCE)

    _run(start())
    assert spark.read.parquet(raw).count() == 2
    _write(folder, "b.csv", HEADER + "\n4,Dee,,draft,$2\n")
    _run(start())
    _forget_last_commit(ckpt)
    _run(start())
    _run(start())
    rows = spark.read.parquet(raw)
    assert sorted((r.source_file, r.document_id) for r in rows.collect()) == [("a.csv", "1"), ("a.csv", "1"), ("b.csv", "4")]
    outcomes = {r.source_file: r.outcome for r in spark.read.parquet(audit).collect()}
    assert outcomes == {"a.csv": "loaded", "bad.csv": "rejected", "b.csv": "loaded"}
    assert spark.read.parquet(audit).count() == 3


def test_file_listing_stream_emits_each_path_once(spark, scratch):
    folder, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write(folder, "a.csv", "x")
    _write(folder, "_a.csv", "x")
    _write(folder, "empty.csv", "")
    _run(file_stream.list_new_files(spark, folder, out, ckpt, trigger=ONCE))
    _write(folder, "a.csv", "longer")
    _write(folder, "b.csv", "yy")
    _run(file_stream.list_new_files(spark, folder, out, ckpt, trigger=ONCE))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("a.csv", 1), ("b.csv", 2)]


def test_listed_files_leave_the_folder_and_stay_listed_once(spark, scratch):
    folder, out, ckpt, archive = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/archive"
    for name in ("a.csv", "b.csv", "c.csv"):
        _write(folder, name, name)
        _run(file_stream.list_new_files(spark, folder, out, ckpt, trigger=ONCE, archive=archive))
    assert "a.csv" not in os.listdir(folder)
    archived = glob.glob(f"{archive}/**/a.csv", recursive=True)
    assert [open(path).read() for path in archived] == ["a.csv"]
    _write(folder, "a.csv", "longer than before")
    _run(file_stream.list_new_files(spark, folder, out, ckpt, trigger=ONCE, archive=archive))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("a.csv", 5), ("b.csv", 5), ("c.csv", 5)]


def test_many_new_files_are_looked_up_in_few_tasks(spark, scratch):
    names = [f"f{k:02d}.csv" for k in range(40)]
    for name in names:
        _write(f"{scratch}/in", name, HEADER + "\n1,Ann,,issued,$1\n")
    listing = file_stream.list_new_files(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt1", trigger=ONCE)
    _run(listing)
    loading = ingest.stream_ingest(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/audit", f"{scratch}/ckpt2", trigger=ONCE)
    _run(loading)
    assert sorted(r.file_name for r in spark.read.parquet(f"{scratch}/out").collect()) == names
    assert sorted(r.source_file for r in spark.read.parquet(f"{scratch}/raw").collect()) == names
    tracker = spark.sparkContext.statusTracker()
    for query in (listing, loading):
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
        tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)]
        assert tasks and max(tasks) < len(names)


def test_a_load_of_small_files_takes_few_jobs(spark, scratch):
    _write(f"{scratch}/in", "a.csv", HEADER + '\n1,"Ann\nLee",,issued,$1\n')
    _write(f"{scratch}/in", "b.csv", HEADER + "\n2,Bo,,issued,$1\n")
    loading = ingest.stream_ingest(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/audit", f"{scratch}/ckpt", trigger=ONCE)
    _run(loading)
    names = {r.source_file: r.client_name for r in spark.read.parquet(f"{scratch}/raw").collect()}
    assert names == {"a.csv": "Ann\nLee", "b.csv": "Bo"}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(loading.runId))) <= 20


def test_late_files_with_old_times_are_read_once(spark, scratch):
    folder, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    raw, audit = f"{scratch}/raw", f"{scratch}/audit"

    def run():
        _run(file_stream.list_new_files(spark, folder, out, ckpt, trigger=ONCE))
        _run(ingest.stream_ingest(spark, folder, raw, audit, f"{scratch}/ckpt2", trigger=ONCE))

    _write(folder, "new.csv", HEADER + "\n1,Ann,,issued,$1\n")
    run()
    _write(folder, "old.csv", HEADER + "\n2,Bo,,issued,$1\n")
    month_ago = os.path.getmtime(f"{folder}/old.csv") - 30 * 86400
    os.utime(f"{folder}/old.csv", (month_ago, month_ago))
    run()
    run()
    assert sorted(r.file_name for r in spark.read.parquet(out).collect()) == ["new.csv", "old.csv"]
    assert sorted(r.document_id for r in spark.read.parquet(raw).collect()) == ["1", "2"]
    assert spark.read.parquet(audit).count() == 2


SNAP = ("document_id bigint, client_name string, expires_date date, status string, amount decimal(18,2), "
        "estimate_date date, sales_person_id int, lead_source_id int")
CHANGES = SNAP + ", op string, seq bigint, changed_at timestamp"
T = dt.datetime(2025, 1, 1)


def _c(doc, seq, op, amount=None):
    return (doc, "n", None, "issued", amount, None, None, None, op, seq, T)


RAW = ("document_id string, client_name string, expires_date string, status string, estimate_amount string, "
       "estimate_date string, sales_person_id int, lead_source_id int, source_file string, batch_id bigint, loaded_at timestamp")


def test_dedup_and_totals_streams_across_restarts(spark, scratch):
    row = ("1", "Ann", None, "issued", "$5.00", None, None, 3, "a.csv", 1, T)
    parts = [[row, row, ("x", "Bad", None, "issued", "$1", None, None, 3, "a.csv", 1, T)],
             [row, ("2", "Bo", None, "draft", "$2.00", None, None, None, "a.csv", 1, T)]]
    source, out = f"{scratch}/raw", f"{scratch}/distinct"
    totals = f"{scratch}/totals"
    for i, part in enumerate(parts):
        spark.createDataFrame(part, RAW).coalesce(1).write.parquet(f"{source}/part{i}")
        stream = spark.readStream.schema(RAW).parquet(f"{source}/part*")
        _run(reports.stream_dedup_estimates(stream, out, f"{scratch}/ckpt1", trigger=ONCE))
        _run(reports.stream_running_source_totals(spark, stream, totals, f"{scratch}/ckpt2", trigger=ONCE))
    assert sorted(r.document_id for r in spark.read.parquet(out).collect()) == [1, 2]
    got = {r.lead_source_id: (r.rows, r.issued, r.issued_value) for r in reports.read_result(spark, totals).collect()}
    assert got == {3: (3, 3, Decimal("15.00")), None: (1, 0, Decimal("0.00"))}


def test_dedup_stream_keeps_its_rows_on_disk(spark, scratch):
    row = ("1", "Ann", None, "issued", "$5.00", None, None, 3, "a.csv", 1, T)
    spark.createDataFrame([row, row], RAW).write.parquet(f"{scratch}/raw")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    stream = spark.readStream.schema(RAW).parquet(f"{scratch}/raw")
    query = reports.stream_dedup_estimates(stream, f"{scratch}/distinct", f"{scratch}/ckpt", trigger=ONCE)
    _run(query)
    assert spark.read.parquet(f"{scratch}/distinct").count() == 1
    assert any(name.startswith("rocksdb") for p in query.recentProgress for s in p.stateOperators for name in s.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before

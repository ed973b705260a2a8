import datetime as dt
from decimal import Decimal

from brushwork.operators import history

SCHEMA = (
    "document_id bigint, client_name string, expires_date date, status string, amount decimal(18,2), "
    "estimate_date date, sales_person_id int, lead_source_id int, source_file string, batch_id bigint, "
    "loaded_at timestamp"
)


def _row(doc, status, batch, amount="10.00", date=dt.date(2024, 1, 1), client="Acme", source=1, file=None):
    loaded = dt.datetime(2024, 1, 1) + dt.timedelta(days=batch)
    amount = None if amount is None else Decimal(amount)
    return (doc, client, None, status, amount, date, None, source, file or f"f{batch:03d}.csv", batch, loaded)


def _clean(spark):
    rows = [
        # Issued on the third load, after a draft; the repeated load is an exact copy.
        _row(1, "draft", 1), _row(1, "draft", 1), _row(1, "draft", 2), _row(1, "issued", 3), _row(1, "issued", 4),
        # Issued, then back to draft, then issued again: the first issue counts.
        _row(2, "issued", 5), _row(2, "draft", 6), _row(2, "issued", 7),
        # Never issued.
        _row(3, "draft", 1),
        # Issued with no estimate date, and one with a NULL status version in between.
        _row(4, None, 1, date=None), _row(4, "issued", 2, date=None),
        # Estimate dated after the load that first showed it issued.
        _row(5, "issued", 1, date=dt.date(2024, 3, 1), source=None),
        # A NULL id never enters the history.
        _row(None, "issued", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_history_merges_runs_and_repeats(spark):
    versions = {(r.document_id, r.version): r.status for r in history.estimate_history(_clean(spark)).collect()}
    assert versions == {
        (1, 1): "draft", (1, 2): "issued",
        (2, 1): "issued", (2, 2): "draft", (2, 3): "issued",
        (3, 1): "draft",
        (4, 1): None, (4, 2): "issued",
        (5, 1): "issued",
    }


def test_transitions_count_null_as_a_status(spark):
    got = {(r.from_status, r.to_status): (r.transitions, r.estimates)
           for r in history.status_transitions(history.estimate_history(_clean(spark))).collect()}
    assert got == {("draft", "issued"): (2, 2), ("issued", "draft"): (1, 1), (None, "issued"): (1, 1)}


def test_age_at_issue_matches_a_by_hand_count(spark):
    clean = _clean(spark)
    attribution = clean.filter("document_id IS NOT NULL").select("document_id", "lead_source_id").distinct()
    got = {r.lead_source_id: tuple(r)[1:] for r in history.age_at_issue(history.estimate_history(clean), attribution).collect()}

    first_issue = {}
    for r in sorted(clean.collect(), key=lambda r: (r.batch_id, r.source_file)):
        if r.document_id is not None and r.status == "issued" and r.document_id not in first_issue:
            days = None if r.estimate_date is None else (r.loaded_at.date() - r.estimate_date).days
            first_issue[r.document_id] = (r.lead_source_id, days)
    want = {}
    for source, days in first_issue.values():
        want.setdefault(source, []).append(days)
    want = {
        s: (len(d), len([x for x in d if x is not None]),
            sum(x for x in d if x is not None) / max(1, len([x for x in d if x is not None])),
            min(x for x in d if x is not None), max(x for x in d if x is not None))
        for s, d in want.items()
    }
    assert got == want
    assert got[None][3] < 0


def test_hot_estimate_is_collapsed_before_the_window(spark):
    # One estimate carries a third of all rows: 3 loads of 400 exact copies each, the middle one issued.
    hot = [_row(7, "issued" if b == 2 else "draft", b) for b in (1, 2, 3) for _ in range(400)]
    cold = [_row(1000 + i, "draft", 1 + i % 3) for i in range(2400)]
    clean = spark.createDataFrame(hot + cold, SCHEMA)
    out = history.estimate_history(clean)
    got = [(r.version, r.status) for r in out.filter("document_id = 7").orderBy("version").collect()]
    assert got == [(1, "draft"), (2, "issued"), (3, "draft")]
    assert out.count() == 3 + 2400
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("HashAggregate")


def test_a_first_version_may_hold_nulls_only(spark):
    blank = [(8, None, None, None, None, None, None, 1, f"f{b}.csv", b, dt.datetime(2024, 1, b)) for b in (1, 2)]
    only = [(9, None, None, None, None, None, None, 1, "f1.csv", 1, dt.datetime(2024, 1, 1))]
    versions = history.estimate_history(spark.createDataFrame([*blank, _row(8, "issued", 3), *only], SCHEMA))
    assert {(r.document_id, r.version): r.status for r in versions.collect()} == {(8, 1): None, (8, 2): "issued", (9, 1): None}
    assert [tuple(r) for r in history.status_transitions(versions).collect()] == [(None, "issued", 1, 1)]

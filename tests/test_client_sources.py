"""Client costs, source suggestions, repeated bills and published changes, against plain readings."""

import datetime as dt
import random
from decimal import Decimal

from brushwork.operators import clients, tables
from brushwork.operators.cleaning import BUSINESS_COLUMNS

CLEAN = (
    "document_id bigint, client_name string, expires_date date, status string, amount decimal(18,2), "
    "estimate_date date, sales_person_id int, lead_source_id int"
)


def _estimates(n=600):
    draw = random.Random(5)
    rows = []
    for k in range(n):
        # One client holds a third of all estimates; ids are far apart, so several slices are crossed.
        name = "Big Manager" if k % 3 == 0 else draw.choice(["Ann", " ann ", "Bob", "Zoë", None, "  "])
        status = draw.choice(["issued", "draft", None])
        rows.append((k * 1000, name, None, status, Decimal(draw.randrange(1, 900)), None, None, draw.choice([1, 2, 9, None, None, None])))
    return rows


def _key(name):
    return " ".join(name.split()).lower() if name and name.strip() else None


def test_suggestions_match_a_plain_scan(spark):
    rows = _estimates()
    sources = spark.createDataFrame([(1, "Web"), (2, "Radio")], "id int, name string")
    want, last = set(), {}
    for r in rows:
        key = _key(r[1])
        if key and r[7] is None and key in last:
            want.add((r[0], last[key][1], last[key][0]))
        if key and r[7] in (1, 2):
            last[key] = (r[0], r[7])
    got = [tuple(r) for r in clients.suggest_lead_sources(spark.createDataFrame(rows, CLEAN), sources).collect()]
    assert len(got) == len(want) and set(got) == want


def test_costs_per_client(spark):
    rows = _estimates(90)
    bills = [(1, Decimal("10.00")), (1, Decimal("-4.00")), (7, Decimal("5.00")), (None, Decimal("2.00"))]
    source, value, spend = {}, {}, {}
    for r in rows:
        if key := _key(r[1]):
            source.setdefault(key, r[7])
            value[key] = value.get(key, 0) + (r[4] if r[3] == "issued" else 0)
    for s, amount in bills:
        spend[s] = spend.get(s, 0) + amount
    want = {}
    for s in {*source.values(), *spend}:
        mine = [k for k in source if source[k] == s]
        cost = float(spend.get(s, 0)) / len(mine) if mine else None
        want[s] = (len(mine), sum(value[k] for k in mine), spend.get(s, 0), cost)
    out = clients.client_acquisition_cost(spark.createDataFrame(rows, CLEAN), spark.createDataFrame(bills, "lead_source_id int, amount decimal(18,2)"))
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == want


def test_published_table_catches_up(spark, scratch):
    now = _estimates(60)
    old = [r if r[0] % 7 else (*r[:3], "draft", *r[4:]) for r in now[:40]]
    published, current = (spark.createDataFrame(r, CLEAN).select(*BUSINESS_COLUMNS) for r in (old, now))
    delta = tables.estimate_delta(published, current)
    actions = {r.document_id: r.action for r in delta.collect()}
    assert actions == {n[0]: "update" if k < 40 else "insert" for k, n in enumerate(now) if k >= 40 or n != old[k]}

import datetime as dt
from decimal import Decimal

from brushwork.operators import reports

CLEAN = ("document_id bigint, client_name string, expires_date date, status string, amount decimal(18,2), "
         "estimate_date date, sales_person_id int, lead_source_id int, source_file string, batch_id bigint, loaded_at timestamp")
T = dt.datetime(2024, 1, 1)
D = dt.date(2024, 3, 5)


def _clean(spark):
    return spark.createDataFrame(
        [
            (1, "a", None, "issued", Decimal("100.00"), D, 1, 1, "f", 1, T),
            (2, "b", None, "draft", Decimal("50.00"), D, 1, 1, "f", 1, T),
            (3, "c", None, "issued", Decimal("30.00"), D, None, None, "f", 1, T),
            (4, "d", None, "issued", Decimal("20.00"), None, 9, 42, "f", 1, T),
        ],
        CLEAN,
    )


def _dims(spark):
    # Made-up dimension rows: a shared name, a NULL name and one 51 characters long.
    people = spark.createDataFrame([(1, "Sam"), (2, "Sam"), (3, "x" * 51)], "id int, name string")
    sources = spark.createDataFrame([(1, "Web"), (2, None), (3, "Radio")], "id int, name string")
    return people, sources


def _costs(spark):
    return spark.createDataFrame(
        [(1, dt.date(2024, 3, 1), Decimal("40.00"), 1), (2, dt.date(2024, 3, 1), Decimal("10.00"), 1),
         (3, dt.date(2024, 4, 1), Decimal("0.00"), 3), (4, dt.date(2024, 4, 1), Decimal("7.00"), 77),
         (5, dt.date(2024, 4, 1), Decimal("5.00"), None)],
        "id bigint, cost_date date, amount decimal(18,2), lead_source_id int",
    )


def test_attribution_keeps_rows_and_labels(spark):
    people, sources = _dims(spark)
    out = {r.document_id: (r.sales_person, r.lead_source) for r in reports.attribute_estimates(_clean(spark), people, sources).collect()}
    assert out == {1: ("Sam", "Web"), 2: ("Sam", "Web"), 3: ("Unattributed", "Unattributed"), 4: ("Unknown", "Unknown")}


def test_roi_totals_equal_fact_totals(spark):
    _, sources = _dims(spark)
    roi = reports.marketing_roi(_clean(spark), _costs(spark), sources).collect()
    by = {r.lead_source_id: r for r in roi}
    assert sum(r.spend for r in roi) == Decimal("62.00")
    assert sum(r.issued_value for r in roi) == Decimal("150.00")
    assert by[1].quoted_roi == (100 - 50) / 50 and by[1].estimate_count == 2
    assert by[3].quoted_roi is None and by[3].estimate_count == 0
    assert by[None].spend == Decimal("5.00") and by[None].issued_value == Decimal("30.00")
    assert by[77].lead_source == "Unknown"


def test_monthly_roi_uses_estimate_month(spark):
    _, sources = _dims(spark)
    roi = reports.marketing_roi(_clean(spark), _costs(spark), sources, monthly=True).collect()
    march = {r.lead_source_id: r for r in roi if r.month == dt.date(2024, 3, 1)}
    assert march[1].spend == Decimal("50.00") and march[1].issued_value == Decimal("100.00")
    assert all(r.month is not None for r in roi)


def test_report_plans_stay_in_the_jvm(spark):
    people, sources = _dims(spark)
    plan = reports.marketing_roi(_clean(spark), _costs(spark), sources)._jdf.queryExecution().executedPlan().toString()
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan

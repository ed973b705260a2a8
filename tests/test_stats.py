"""Exact medians by radix selection, checked against a brute-force median in Python."""

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from brushwork.operators.stats import CENTS_OFFSET, amount_outliers_by_source, approx_amount_quantiles, exact_middle_keys, spend_response_fit


def _middle(values):
    v = sorted(values)
    n = len(v)
    return v[(n + 1) // 2 - 1], v[n // 2]


def test_exact_middle_keys_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # A hot group with a third of the rows, keys spread over all three digits.
    rows += [("hot", rng.randrange(0, 1 << 62)) for _ in range(600)]
    rows += [("ties", k) for k in [5, 5, 5, 9, 9, 1]]  # even count, repeated keys
    rows += [("one", 1 << 50)]
    rows += [(None, k) for k in [3, 1 << 40, 7]]  # NULL group is its own group
    rows += [("small", rng.randrange(0, 100)) for _ in range(1201)]
    df = spark.createDataFrame(rows, "g string, k long")
    got = {r["g"]: (r["n"], r["lo"], r["hi"]) for r in exact_middle_keys(df, "g", "k").collect()}
    want = {}
    for g, k in rows:
        want.setdefault(g, []).append(k)
    assert got == {g: (len(v), *_middle(v)) for g, v in want.items()}


def test_outliers_match_brute_force(spark):
    rng = random.Random(11)
    amounts = {1: [Decimal(rng.randrange(90_00, 110_00)) / 100 for _ in range(199)] + [Decimal("5000.00")],
               2: [Decimal("-10.50"), Decimal("0.00"), Decimal("0.01"), Decimal("-999.99"), Decimal("12.25"), Decimal("12.26")],
               3: [Decimal("7.00")] * 5 + [Decimal("700.00")],  # MAD 0: no rows
               None: [Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), Decimal("4.00"), Decimal("1000.00")]}
    rows, doc = [], 0
    for src, vals in amounts.items():
        for a in vals:
            doc += 1
            rows.append((doc, src, "issued", a))
    rows.append((doc + 1, 1, "draft", Decimal("99999.00")))  # not issued: ignored
    rows.append((doc + 2, 1, "issued", None))  # no amount: ignored
    clean = spark.createDataFrame(rows, "document_id long, lead_source_id int, status string, amount decimal(18,2)")
    got = {r["document_id"]: (r["median"], r["mad"], r["score"]) for r in amount_outliers_by_source(clean).collect()}
    want = {}
    for d, src, status, a in rows:
        if status != "issued" or a is None:
            continue
        vals = amounts[src]
        med = statistics.median(vals)
        mad = statistics.median([abs(v - med) for v in vals])
        if mad == 0:
            continue
        score = float(abs(a - med)) / (1.4826 * float(mad))
        if score > 3.5:
            want[d] = (float(med), float(mad), score)
    assert want and got.keys() == want.keys()
    for d, (m, s, z) in want.items():
        assert abs(got[d][0] - m) < 1e-9 and abs(got[d][1] - s) < 1e-9 and abs(got[d][2] - z) < 1e-9 * z


def test_offset_covers_amount_range(spark):
    df = spark.createDataFrame([(Decimal("-9999999999999999.99"),), (Decimal("9999999999999999.99"),)], "a decimal(18,2)")
    keys = [r[0] for r in df.select(((F.col("a") * 100).cast("long") + F.lit(CENTS_OFFSET)).alias("k")).collect()]
    assert all(0 <= k < (1 << 63) for k in keys)


def test_quantiles_are_stored_amounts_up_to_the_type_limit(spark):
    amounts = {1: ["900719925474099.33"], 2: ["9999999999999999.99"], None: ["1.00", "2.00", "3.00"]}
    rows = [(s, "issued", Decimal(a)) for s, values in amounts.items() for a in values]
    clean = spark.createDataFrame(rows, "lead_source_id int, status string, amount decimal(18,2)")
    got = {r.lead_source_id: (r.n, r.p50, r.p99) for r in approx_amount_quantiles(clean).collect()}
    assert got == {
        1: (1, Decimal("900719925474099.33"), Decimal("900719925474099.33")),
        2: (1, Decimal("9999999999999999.99"), Decimal("9999999999999999.99")),
        None: (3, Decimal("2.00"), Decimal("3.00")),
    }


def test_fit_of_nearly_equal_large_spends(spark):
    spends, values = ["100000000.01", "100000000.02", "100000000.04"], ["10.00", "20.00", "40.00"]
    rows = [(1, Decimal(x), Decimal(y)) for x, y in zip(spends, values)]
    rows += [(2, Decimal(x), Decimal("7.00")) for x in ("1.00", "2.00", "3.00")]  # constant issued value
    rows += [(3, Decimal("5.00"), Decimal(y)) for y in values]  # constant spend
    fits = spend_response_fit(spark.createDataFrame(rows, "lead_source_id int, spend decimal(28,2), issued_value decimal(28,2)"))
    got = {r.lead_source_id: r for r in fits.collect()}
    assert set(got) == {1, 2} and abs(got[1].slope - 1000) < 0.01 and abs(got[1].r2 - 1) < 1e-6
    assert (got[2].slope, got[2].intercept, got[2].r2) == (0.0, 7.0, None)

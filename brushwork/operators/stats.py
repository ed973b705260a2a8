"""Distribution statistics of issued amounts per lead source, and a spend fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brushwork.functions.joins import bounded_broadcast
from brushwork.session import cut_lineage

MAD_SCALE = 1.4826
OUTLIER_SCORE = 3.5

# Radix selection splits a non-negative long key into three 21-bit digits.
DIGIT_BITS = 21
DIGIT_LEVELS = 3
# Amounts are decimal(18,2), so |cents| < 10**18; adding this makes every key non-negative.
CENTS_OFFSET = 10**18


def _issued_amounts(clean: DataFrame) -> DataFrame:
    return clean.filter((F.col("status") == "issued") & F.col("amount").isNotNull())


def approx_amount_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact group size and approximate p50, p90, p99 of issued amounts per lead source.

    percentile_approx keeps a bounded sketch per group and merges sketches
    across tasks, with a rank error of at most n / accuracy. It answers in
    doubles, which cannot hold every large amount, so a second pass looks up
    the stored amount behind each answer.
    """
    issued = cut_lineage(_issued_amounts(clean).select("lead_source_id", "amount", F.col("amount").cast("double").alias("_x")))
    sketch = F.percentile_approx("_x", [0.5, 0.9, 0.99], accuracy).alias("_q")
    groups = issued.groupBy("lead_source_id").agg(F.count(F.lit(1)).alias("n"), sketch)
    groups = bounded_broadcast(cut_lineage(groups.withColumnRenamed("lead_source_id", "_s")))
    stored = issued.join(groups, F.col("lead_source_id").eqNullSafe(F.col("_s")) & F.array_contains("_q", F.col("_x")))
    names = ("p50", "p90", "p99")
    return stored.groupBy("lead_source_id", "n").agg(
        *[F.min(F.when(F.col("_x") == F.col("_q")[i], F.col("amount"))).alias(name) for i, name in enumerate(names)]
    )


def exact_middle_keys(df: DataFrame, group: str, key: str) -> DataFrame:
    """Exact middle keys per group: `group, n, lo, hi`, the keys at ranks
    floor((n+1)/2) and floor(n/2)+1 (equal when n is odd).

    `key` is a non-negative long column; NULL groups form one group. The
    selection is radix-wise: each pass counts rows per (group, next 21-bit
    digit) among the rows whose higher digits match those already chosen and
    keeps the digit whose running count reaches the wanted rank. Counting is
    a partial aggregation, so a group holding a third of all rows is spread
    over every task, and the running count is a window over at most 2**21
    digits of one group whatever the size of the data. Three passes fix all
    63 bits. Only distinct (group, key) counts are kept between passes.
    """
    counts = cut_lineage(df.groupBy(group, key).agg(F.count(F.lit(1)).alias("_w")))
    n = F.col("n")
    targets = counts.groupBy(group).agg(F.sum("_w").alias("n")).select(
        F.col(group).alias("_g"), "n",
        F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.floor((n + 1) / 2).alias("rank")),
            F.struct(F.lit(1).alias("side"), (F.floor(n / 2) + 1).alias("rank")),
        )),
        F.lit(0).cast("long").alias("prefix"),
    )
    mask = (1 << DIGIT_BITS) - 1
    for level in range(DIGIT_LEVELS):
        shift = DIGIT_BITS * (DIGIT_LEVELS - 1 - level)
        c = counts.select(
            F.col(group).alias("_cg"),
            F.shiftrightunsigned(F.col(key), shift + DIGIT_BITS).alias("_cp"),
            F.shiftrightunsigned(F.col(key), shift).bitwiseAND(mask).alias("digit"),
            "_w",
        )
        matched = c.join(targets, c["_cg"].eqNullSafe(targets["_g"]) & (c["_cp"] == targets["prefix"]))
        hist = matched.groupBy("_g", "n", "side", "rank", "prefix", "digit").agg(F.sum("_w").alias("w"))
        hist = hist.withColumn("_cum", F.sum("w").over(Window.partitionBy("_g", "side").orderBy("digit")))
        below = F.col("_cum") - F.col("w")
        targets = cut_lineage(hist.filter((below < F.col("rank")) & (F.col("_cum") >= F.col("rank"))).select(
            "_g", "n", "side", (F.col("rank") - below).alias("rank"),
            (F.col("prefix") * (1 << DIGIT_BITS) + F.col("digit")).alias("prefix"),
        ))
    return targets.groupBy("_g").agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("side") == 0, F.col("prefix"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("prefix"))).alias("hi"),
    ).withColumnRenamed("_g", group)


def amount_outliers_by_source(clean: DataFrame) -> DataFrame:
    """Issued estimates whose robust z-score (median and MAD) within their source exceeds 3.5.

    Both medians are exact and computed in integers by `exact_middle_keys`:
    the amount median over cents, the MAD over absolute deviations in half
    cents (the median of an even group may end in half a cent). No group is
    ever gathered into one task.
    """
    rows = cut_lineage(_issued_amounts(clean).select(
        "document_id", "lead_source_id", "amount", ((F.col("amount") * 100).cast("long") + F.lit(CENTS_OFFSET)).alias("_key")
    ))
    mid = exact_middle_keys(rows, "lead_source_id", "_key").select(
        F.col("lead_source_id").alias("_s"),
        (F.col("lo") + F.col("hi") - F.lit(2 * CENTS_OFFSET)).alias("_median2"),
    )
    dev = rows.join(bounded_broadcast(mid), rows["lead_source_id"].eqNullSafe(mid["_s"])).select(
        "document_id", "lead_source_id", "amount",
        (F.col("_median2") / 200.0).alias("median"),
        F.abs(F.col("_key") * 2 - F.lit(2 * CENTS_OFFSET) - F.col("_median2")).alias("_dev2"),
    )
    spread_mid = exact_middle_keys(dev, "lead_source_id", "_dev2").select(
        F.col("lead_source_id").alias("_s"),
        ((F.col("lo") + F.col("hi")) / 400.0).alias("mad"),
    )
    scored = dev.join(bounded_broadcast(spread_mid), dev["lead_source_id"].eqNullSafe(spread_mid["_s"]))
    scored = scored.filter(F.col("mad") > 0).withColumn(
        "score", (F.col("_dev2") / 200.0) / (F.lit(MAD_SCALE) * F.col("mad"))
    )
    return scored.filter(F.col("score") > OUTLIER_SCORE).select(
        "document_id", "lead_source_id", "amount", "median", "mad", "score"
    )


def spend_response_fit(monthly_roi: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line of monthly issued value on monthly spend, per lead source.

    The regression aggregates keep centred moments, so nearly equal large
    spends lose no precision, and each source is a single partial aggregation
    however many months it has. r2 is NULL where the issued value never changes.
    """
    rows = monthly_roi.filter(F.col("lead_source_id").isNotNull()).select(
        "lead_source_id", F.col("spend").cast("double").alias("x"), F.col("issued_value").cast("double").alias("y")
    )
    fit = rows.groupBy("lead_source_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.max("y") > F.min("y"), F.regr_r2("y", "x")).alias("r2"),
        (F.max("x") > F.min("x")).alias("_varies"),
    )
    return fit.filter((F.col("months") >= min_months) & F.col("_varies")).drop("_varies")

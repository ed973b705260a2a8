"""Reports over the clean estimate table and the advertising bills.

Each fact table is aggregated on its own before any join: joining estimates
to bills row by row would multiply both sums, and aggregating first keeps
every join small (one row per source, or per source and month). Names are
attached after aggregation, from dimensions of checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brushwork.functions import month_of
from brushwork.functions.joins import with_dimension_name

VALUE_TYPE = "decimal(28,2)"
ISSUED = "issued"


def _is_issued() -> Column:
    return F.col("status") == ISSUED


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(VALUE_TYPE)


def estimate_measures() -> list:
    """estimate_count, issued_count, total_value, issued_value."""
    return [
        F.count(F.lit(1)).alias("estimate_count"),
        F.count_if(_is_issued()).alias("issued_count"),
        _zero_sum(F.col("amount")).alias("total_value"),
        _zero_sum(F.when(_is_issued(), F.col("amount"))).alias("issued_value"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def attribute_estimates(clean: DataFrame, people: DataFrame, sources: DataFrame) -> DataFrame:
    """Each estimate with salesperson and lead-source names; untagged and orphans kept."""
    named = with_dimension_name(clean, "sales_person_id", people, "sales_person")
    named = with_dimension_name(named, "lead_source_id", sources, "lead_source")
    return named.select(
        "document_id", "client_name", "status", "amount", "estimate_date",
        "sales_person_id", "sales_person", "lead_source_id", "lead_source",
    )


def summarize_estimates(clean: DataFrame, by: list) -> DataFrame:
    """Counts and values per group; NULL keys form their own group."""
    return clean.groupBy(*by).agg(*estimate_measures())


def summarize_by_status(clean: DataFrame) -> DataFrame:
    return summarize_estimates(clean, ["status"])


def summarize_by_sales_person(clean: DataFrame, people: DataFrame) -> DataFrame:
    s = summarize_estimates(clean, ["sales_person_id"])
    s = with_dimension_name(s, "sales_person_id", people, "sales_person")
    return s.select("sales_person_id", "sales_person", "estimate_count", "issued_count", "total_value", "issued_value")


def summarize_by_lead_source(clean: DataFrame, sources: DataFrame) -> DataFrame:
    s = summarize_estimates(clean, ["lead_source_id"])
    s = with_dimension_name(s, "lead_source_id", sources, "lead_source")
    return s.select("lead_source_id", "lead_source", "estimate_count", "issued_count", "total_value", "issued_value")


def spend_by(costs: DataFrame, monthly: bool) -> DataFrame:
    """Bills per source (and month): bills, spend."""
    keys = [F.col("lead_source_id").cast("int").alias("lead_source_id")]
    if monthly:
        keys.append(month_of(F.col("cost_date")).alias("month"))
    return costs.groupBy(*keys).agg(F.count(F.lit(1)).alias("bills"), _zero_sum(F.col("amount")).alias("spend"))


def monthly_spend(costs: DataFrame, sources: DataFrame) -> DataFrame:
    """Spend per lead source and calendar month; months without bills give no row."""
    s = with_dimension_name(spend_by(costs, monthly=True), "lead_source_id", sources, "lead_source")
    return s.select("lead_source_id", "lead_source", "month", "bills", "spend")


def _estimates_by_source(clean: DataFrame, monthly: bool) -> DataFrame:
    keys = ["lead_source_id"]
    if monthly:
        clean = clean.filter(F.col("estimate_date").isNotNull()).withColumn("month", month_of(F.col("estimate_date")))
        keys.append("month")
    return clean.groupBy(*keys).agg(*estimate_measures())


def _value_and_spend(clean: DataFrame, costs: DataFrame, monthly: bool) -> DataFrame:
    """Estimates and bills aggregated separately, then joined on the (NULL-safe) group key."""
    keys = ["lead_source_id"] + (["month"] if monthly else [])
    est = _estimates_by_source(clean, monthly).alias("e")
    spend = spend_by(costs, monthly).alias("s")
    cond = [F.col(f"e.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    j = est.join(spend, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(f"e.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("e.estimate_count"), F.lit(0)).cast("bigint").alias("estimate_count"),
        F.coalesce(F.col("e.issued_count"), F.lit(0)).cast("bigint").alias("issued_count"),
        F.coalesce(F.col("e.issued_value"), F.lit(0)).cast(VALUE_TYPE).alias("issued_value"),
        F.coalesce(F.col("s.spend"), F.lit(0)).cast(VALUE_TYPE).alias("spend"),
    )


def marketing_roi(clean: DataFrame, costs: DataFrame, sources: DataFrame, monthly: bool = False) -> DataFrame:
    """Issued value against spend per lead source (and month) with the quoted ROI."""
    keys = ["lead_source_id"] + (["month"] if monthly else [])
    vs = _value_and_spend(clean, costs, monthly)
    vs = vs.withColumn("quoted_roi", _ratio(F.col("issued_value") - F.col("spend"), F.col("spend")))
    vs = with_dimension_name(vs, "lead_source_id", sources, "lead_source")
    return vs.select(*keys[:1], "lead_source", *keys[1:], "estimate_count", "issued_value", "spend", "quoted_roi")


def cost_per_estimate_monthly(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Spend per estimate and per issued estimate, by lead source and month."""
    vs = _value_and_spend(clean, costs, monthly=True)
    return vs.select(
        "lead_source_id",
        "month",
        F.col("estimate_count").alias("estimates"),
        "issued_count",
        "spend",
        _ratio(F.col("spend"), F.col("estimate_count")).alias("cost_per_estimate"),
        _ratio(F.col("spend"), F.col("issued_count")).alias("cost_per_issued"),
    )


def sales_person_monthly(clean: DataFrame, people: DataFrame) -> DataFrame:
    """Estimates written and issued, and issued value, per salesperson and month."""
    dated = clean.filter(F.col("estimate_date").isNotNull()).withColumn("month", month_of(F.col("estimate_date")))
    s = dated.groupBy("sales_person_id", "month").agg(*estimate_measures())
    s = with_dimension_name(s, "sales_person_id", people, "sales_person")
    return s.select(
        "sales_person_id", "sales_person", "month", "estimate_count", "issued_count", "issued_value",
        _ratio(F.col("issued_value"), F.col("issued_count")).alias("avg_issued_amount"),
    )


def lead_source_monthly_trend(clean: DataFrame) -> DataFrame:
    """Each source's monthly issued value and its share of the month's total."""
    s = _estimates_by_source(clean, monthly=True)
    month_total = F.sum("issued_value").over(Window.partitionBy("month"))
    return s.select(
        "lead_source_id", "month", "estimate_count", "issued_value",
        _ratio(F.col("issued_value"), month_total).alias("share_of_month"),
    )


def status_mix_by_source(clean: DataFrame) -> DataFrame:
    """Issued, draft and other counts per lead source, with the draft share."""
    s = clean.groupBy("lead_source_id").agg(
        F.count_if(F.col("status") == "issued").alias("issued"),
        F.count_if(F.col("status") == "draft").alias("drafts"),
        F.count_if(~F.coalesce(F.col("status").isin("issued", "draft"), F.lit(False))).alias("other"),
    )
    return s.withColumn("draft_share", _ratio(F.col("drafts"), F.col("issued") + F.col("drafts") + F.col("other")))


def value_rollup_source_person(clean: DataFrame) -> DataFrame:
    """Counts and issued value per (source, salesperson), per source and overall."""
    r = clean.rollup("lead_source_id", "sales_person_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("estimate_count"),
        _zero_sum(F.when(_is_issued(), F.col("amount"))).alias("issued_value"),
    )
    level = F.when(F.col("_gid") == 0, "source_person").when(F.col("_gid") == 1, "source").otherwise("all")
    return r.select(level.alias("level"), "lead_source_id", "sales_person_id", "estimate_count", "issued_value")


def cumulative_value_vs_spend(monthly_roi: DataFrame) -> DataFrame:
    """Running issued value and spend per lead source over months, with the running ROI."""
    w = Window.partitionBy("lead_source_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum_value = F.sum("issued_value").over(w).cast("decimal(38,2)")
    cum_spend = F.sum("spend").over(w).cast("decimal(38,2)")
    out = monthly_roi.select("lead_source_id", "month", cum_value.alias("cum_issued_value"), cum_spend.alias("cum_spend"))
    return out.withColumn("cum_roi", _ratio(F.col("cum_issued_value") - F.col("cum_spend"), F.col("cum_spend")))


def spend_month_over_month(spend: DataFrame) -> DataFrame:
    """Each source's spend against the calendar month just before (not the previous row)."""
    w = Window.partitionBy("lead_source_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("spend").over(w))
    out = spend.select("lead_source_id", "month", "spend", prev.cast(VALUE_TYPE).alias("prev_spend"))
    return out.select(
        "*",
        (F.col("spend") - F.col("prev_spend")).cast("decimal(29,2)").alias("change"),
        _ratio(F.col("spend") - F.col("prev_spend"), F.col("prev_spend")).alias("pct_change"),
    )


def attribution_coverage_monthly(clean: DataFrame) -> DataFrame:
    """Share of each month's estimates carrying both tags."""
    dated = clean.filter(F.col("estimate_date").isNotNull()).withColumn("month", month_of(F.col("estimate_date")))
    s = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("estimates"),
        F.count("sales_person_id").alias("with_sales_person"),
        F.count("lead_source_id").alias("with_lead_source"),
        F.count_if(F.col("sales_person_id").isNotNull() & F.col("lead_source_id").isNotNull()).alias("fully_tagged"),
    )
    return s.withColumn("coverage", _ratio(F.col("fully_tagged"), F.col("estimates")))


def amount_band(amount: Column) -> Column:
    """Amount band label; lower bounds inclusive."""
    return (
        F.when(amount.isNull(), "unknown")
        .when(amount < 0, "negative")
        .when(amount == 0, "zero")
        .when(amount < 1000, "under_1k")
        .when(amount < 5000, "1k_5k")
        .when(amount < 10000, "5k_10k")
        .when(amount < 25000, "10k_25k")
        .otherwise("25k_plus")
    )


def amount_band_histogram(clean: DataFrame) -> DataFrame:
    """Estimates and value per lead source and amount band."""
    return clean.groupBy("lead_source_id", amount_band(F.col("amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("estimates"), _zero_sum(F.col("amount")).alias("value")
    )


def source_months_without_spend(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Source months with estimates but no bill for that source and month."""
    est = _estimates_by_source(clean.filter(F.col("lead_source_id").isNotNull()), monthly=True)
    billed = costs.filter(F.col("lead_source_id").isNotNull()).select(
        F.col("lead_source_id").cast("int").alias("lead_source_id"), month_of(F.col("cost_date")).alias("month")
    ).distinct()
    return est.join(billed, ["lead_source_id", "month"], "left_anti").select(
        "lead_source_id", "month", F.col("estimate_count").alias("estimates"), "issued_value"
    )


def expiring_estimates(clean: DataFrame, as_of: str) -> DataFrame:
    """Issued estimates whose expiry falls in [as_of, as_of + 30 days]."""
    day = F.to_date(F.lit(as_of))
    return clean.filter(
        _is_issued() & (F.col("expires_date") >= day) & (F.col("expires_date") <= F.date_add(day, 30))
    ).select(
        "document_id", "client_name", "amount", "expires_date",
        F.datediff(F.col("expires_date"), day).cast("int").alias("days_left"),
    )

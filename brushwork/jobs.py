"""Ready-to-run jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brushwork.functions.joins import with_dimension_name
from brushwork.operators import cleaning, clients, files, history, quality, reports, stats, tables
from brushwork.operators.cleaning import LATEST_ROWS_SQL
from brushwork.plans.refresh import REFRESHED_ROWS_SQL, read_current, refreshed_estimates, run_refresh
from brushwork.session import fresh_dir, read_table, stored

DEFAULT_AS_OF_SEQ = 4500
DEFAULT_AS_OF_DATE = "2026-06-01"
DEFAULT_LAG_DAYS = 2


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_estimates")


def _refreshed(spark: SparkSession, base: str) -> DataFrame:
    return refreshed_estimates(_raw(spark, base), read_table(spark, base, "estimate_tags"))


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_estimates(_raw(spark, base))


def _dim(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# Cleaning
def normalize_null_tokens(spark, base):
    return cleaning.normalize_null_tokens(_raw(spark, base))


def list_estimates(spark, base):
    return cleaning.list_estimates(_raw(spark, base))


def parse_currency(spark, base):
    return cleaning.parse_currency(_raw(spark, base))


def clean_estimates(spark, base):
    return _clean(spark, base)


def rejected_estimates(spark, base):
    """The refused raw rows with their reasons, written to a reject table of their own and read back from it."""
    return stored(cleaning.rejected_estimates(_raw(spark, base)), "rejected-estimates")


def latest_estimates(spark, base):
    return cleaning.latest_estimates(_clean(spark, base))


# Table upkeep
def _base_snapshot(spark, base):
    return cleaning.latest_estimates(_clean(spark, base))


def apply_estimate_changes(spark, base):
    """The new snapshot, written to a new folder and read back from it; refused changes are written beside it."""
    changes, folder = read_table(spark, base, "estimate_changes"), fresh_dir(spark, "estimate-snapshot")
    quality.change_feed_errors(changes).write.parquet(f"{folder}/refused_changes")
    return tables.write_snapshot(spark, tables.apply_changes(_base_snapshot(spark, base), changes), f"{folder}/estimates")


def estimates_as_of_seq(spark, base, as_of_seq: int = DEFAULT_AS_OF_SEQ):
    return tables.apply_changes_as_of(_base_snapshot(spark, base), read_table(spark, base, "estimate_changes"), as_of_seq)


def tag_estimates(spark, base):
    return _refreshed(spark, base)


def refresh_clean_estimates(spark, base, table_root: str | None = None):
    """Run the nightly refresh under `table_root` (a new folder if None) and return the table that is then current."""
    root = table_root or fresh_dir(spark, "estimates")
    tags, people, sources = (read_table(spark, base, t) for t in ("estimate_tags", "sales_people", "lead_sources"))
    run_refresh(spark, _raw(spark, base), tags, people, sources, root)
    return read_current(spark, root)


# Checks
def check_columns_dimensions(spark, base):
    return quality.check_columns_dimensions(_dim(spark, base, "sales_people"), _dim(spark, base, "lead_sources"))


def check_columns_costs(spark, base):
    return quality.check_columns_costs(read_table(spark, base, "marketing_costs"))


def check_primary_keys(spark, base):
    return quality.check_primary_keys(
        _dim(spark, base, "sales_people"),
        _dim(spark, base, "lead_sources"),
        read_table(spark, base, "marketing_costs"),
        read_table(spark, base, "estimate_exports").select("file_id"),
    )


def check_document_keys(spark, base):
    return quality.check_document_keys(_clean(spark, base))


def check_foreign_key_estimates(spark, base):
    return quality.check_foreign_key_estimates(
        _clean(spark, base), _dim(spark, base, "sales_people"), _dim(spark, base, "lead_sources")
    )


def check_foreign_key_costs(spark, base):
    return quality.check_foreign_key_costs(read_table(spark, base, "marketing_costs"), _dim(spark, base, "lead_sources"))


def check_foreign_key_tags(spark, base):
    return quality.check_foreign_key_tags(
        read_table(spark, base, "estimate_tags"),
        _clean(spark, base),
        _dim(spark, base, "sales_people"),
        _dim(spark, base, "lead_sources"),
    )


def change_feed_errors(spark, base):
    return quality.change_feed_errors(read_table(spark, base, "estimate_changes"))


def duplicate_marketing_bills(spark, base):
    return quality.duplicate_bills(read_table(spark, base, "marketing_costs"))


# Reports
def attribute_estimates(spark, base):
    return reports.attribute_estimates(
        _refreshed(spark, base), _dim(spark, base, "sales_people"), _dim(spark, base, "lead_sources")
    )


def summarize_by_status(spark, base):
    return reports.summarize_by_status(_refreshed(spark, base))


def summarize_by_sales_person(spark, base):
    return reports.summarize_by_sales_person(_refreshed(spark, base), _dim(spark, base, "sales_people"))


def summarize_by_lead_source(spark, base):
    return reports.summarize_by_lead_source(_refreshed(spark, base), _dim(spark, base, "lead_sources"))


def monthly_spend(spark, base):
    return reports.monthly_spend(read_table(spark, base, "marketing_costs"), _dim(spark, base, "lead_sources"))


def marketing_roi(spark, base):
    return reports.marketing_roi(
        _refreshed(spark, base), read_table(spark, base, "marketing_costs"), _dim(spark, base, "lead_sources")
    )


def monthly_marketing_roi(spark, base):
    return reports.marketing_roi(
        _refreshed(spark, base), read_table(spark, base, "marketing_costs"), _dim(spark, base, "lead_sources"),
        monthly=True,
    )


def cost_per_estimate_monthly(spark, base):
    return reports.cost_per_estimate_monthly(_refreshed(spark, base), read_table(spark, base, "marketing_costs"))


def sales_person_monthly(spark, base):
    return reports.sales_person_monthly(_refreshed(spark, base), _dim(spark, base, "sales_people"))


def lead_source_monthly_trend(spark, base):
    return reports.lead_source_monthly_trend(_refreshed(spark, base))


def status_mix_by_source(spark, base):
    return reports.status_mix_by_source(_refreshed(spark, base))


def value_rollup_source_person(spark, base):
    return reports.value_rollup_source_person(_refreshed(spark, base))


def cumulative_value_vs_spend(spark, base):
    return reports.cumulative_value_vs_spend(monthly_marketing_roi(spark, base))


def spend_month_over_month(spark, base):
    return reports.spend_month_over_month(monthly_spend(spark, base))


def attribution_coverage_monthly(spark, base):
    return reports.attribution_coverage_monthly(_refreshed(spark, base))


def amount_band_histogram(spark, base):
    return reports.amount_band_histogram(_refreshed(spark, base))


def source_months_without_spend(spark, base):
    return reports.source_months_without_spend(_refreshed(spark, base), read_table(spark, base, "marketing_costs"))


def expiring_estimates(spark, base, as_of: str = DEFAULT_AS_OF_DATE):
    return reports.expiring_estimates(_refreshed(spark, base), as_of)


# Clients
def client_name_canonical(spark, base):
    return clients.client_name_canonical(_refreshed(spark, base))


def top_clients_by_value(spark, base):
    return clients.top_clients_by_value(_refreshed(spark, base))


def repeat_clients(spark, base):
    return clients.repeat_clients(_refreshed(spark, base))


def approx_distinct_clients(spark, base):
    return clients.approx_distinct_clients(_refreshed(spark, base))


def approx_top_clients(spark, base):
    return clients.approx_top_clients(_refreshed(spark, base))


def client_acquisition_cost(spark, base):
    return clients.client_acquisition_cost(_refreshed(spark, base), read_table(spark, base, "marketing_costs"))


def suggest_lead_sources(spark, base):
    return clients.suggest_lead_sources(_refreshed(spark, base), _dim(spark, base, "lead_sources"))


def match_clients(spark, base):
    return clients.match_clients(_clean(spark, base))


# Statistics
def approx_amount_quantiles(spark, base):
    return stats.approx_amount_quantiles(_refreshed(spark, base))


def amount_outliers_by_source(spark, base):
    return stats.amount_outliers_by_source(_refreshed(spark, base))


def spend_response_fit(spark, base):
    return stats.spend_response_fit(monthly_marketing_roi(spark, base))


# History
def estimate_history(spark, base):
    return history.estimate_history(_clean(spark, base))


def status_transitions(spark, base):
    return history.status_transitions(estimate_history(spark, base))


def estimate_age_at_issue(spark, base):
    ages = history.age_at_issue(estimate_history(spark, base), _refreshed(spark, base))
    named = with_dimension_name(ages, "lead_source_id", _dim(spark, base, "lead_sources"), "lead_source")
    return named.select(
        "lead_source_id", "lead_source", "issued_estimates", "dated_estimates", "avg_days", "min_days", "max_days"
    )


def estimate_version_conflicts(spark, base):
    return history.estimate_version_conflicts(_clean(spark, base))


# Export file log
def daily_file_arrivals(spark, base):
    return files.daily_file_arrivals(read_table(spark, base, "estimate_exports"))


def late_export_files(spark, base, lag_days: int = DEFAULT_LAG_DAYS):
    return files.late_export_files(read_table(spark, base, "estimate_exports"), lag_days)


def duplicate_export_files(spark, base):
    return files.duplicate_export_files(read_table(spark, base, "estimate_exports"))


# Reference SQL (DuckDB) over the stored tables, for tests of the jobs above.
_REFRESHED = f"({REFRESHED_ROWS_SQL})"
_MEASURES = """COUNT(*) AS estimate_count, COUNT(*) FILTER (WHERE status = 'issued') AS issued_count,
  CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total_value,
  CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'issued'), 0) AS DECIMAL(28,2)) AS issued_value"""


def _label_sql(key: str, dim: str) -> str:
    return f"CASE WHEN {key} IS NULL THEN 'Unattributed' WHEN (SELECT COUNT(*) FROM {dim} d WHERE d.id = {key}) = 0 " \
           f"THEN 'Unknown' ELSE (SELECT MIN(d.name) FROM {dim} d WHERE d.id = {key}) END"


SUMMARIZE_BY_STATUS_SQL = f"SELECT status, {_MEASURES} FROM {_REFRESHED} r GROUP BY status"

SUMMARIZE_BY_SALES_PERSON_SQL = f"""
SELECT sales_person_id, {_label_sql('sales_person_id', 'sales_people')} AS sales_person,
       estimate_count, issued_count, total_value, issued_value
FROM (SELECT sales_person_id, {_MEASURES} FROM {_REFRESHED} r GROUP BY sales_person_id) g
"""

SUMMARIZE_BY_LEAD_SOURCE_SQL = f"""
SELECT lead_source_id, {_label_sql('lead_source_id', 'lead_sources')} AS lead_source,
       estimate_count, issued_count, total_value, issued_value
FROM (SELECT lead_source_id, {_MEASURES} FROM {_REFRESHED} r GROUP BY lead_source_id) g
"""

MONTHLY_SPEND_SQL = f"""
SELECT lead_source_id, {_label_sql('lead_source_id', 'lead_sources')} AS lead_source, month, bills, spend
FROM (SELECT lead_source_id, CAST(date_trunc('month', cost_date) AS DATE) AS month, COUNT(*) AS bills,
             CAST(SUM(amount) AS DECIMAL(28,2)) AS spend
      FROM marketing_costs GROUP BY lead_source_id, CAST(date_trunc('month', cost_date) AS DATE)) g
"""


def _roi_sql(monthly: bool) -> str:
    est_month = ", CAST(date_trunc('month', estimate_date) AS DATE) AS month" if monthly else ""
    cost_month = ", CAST(date_trunc('month', cost_date) AS DATE) AS month" if monthly else ""
    est_where = "WHERE estimate_date IS NOT NULL" if monthly else ""
    keys = "lead_source_id" + (", month" if monthly else "")
    on = "e.lead_source_id IS NOT DISTINCT FROM s.lead_source_id" + (" AND e.month = s.month" if monthly else "")
    month_col = ", COALESCE(e.month, s.month) AS month" if monthly else ""
    return f"""
SELECT lead_source_id, {_label_sql('lead_source_id', 'lead_sources')} AS lead_source{', month' if monthly else ''},
       estimate_count, issued_value, spend,
       CASE WHEN spend = 0 THEN NULL ELSE CAST(issued_value - spend AS DOUBLE) / CAST(spend AS DOUBLE) END AS quoted_roi
FROM (
  SELECT COALESCE(e.lead_source_id, s.lead_source_id) AS lead_source_id{month_col},
         COALESCE(e.estimate_count, 0) AS estimate_count,
         CAST(COALESCE(e.issued_value, 0) AS DECIMAL(28,2)) AS issued_value,
         CAST(COALESCE(s.spend, 0) AS DECIMAL(28,2)) AS spend
  FROM (SELECT {keys}, COUNT(*) AS estimate_count,
               SUM(amount) FILTER (WHERE status = 'issued') AS issued_value
        FROM (SELECT *{est_month} FROM {_REFRESHED} r {est_where}) x GROUP BY {keys}) e
  FULL OUTER JOIN (SELECT {keys}, SUM(amount) AS spend
                   FROM (SELECT *{cost_month} FROM marketing_costs) c GROUP BY {keys}) s ON {on}
) j
"""


MARKETING_ROI_SQL = _roi_sql(monthly=False)
MONTHLY_MARKETING_ROI_SQL = _roi_sql(monthly=True)


def _apply_changes_sql(seq_filter: str) -> str:
    return f"""
WITH base AS (
  SELECT document_id, client_name, expires_date, status, amount, estimate_date, sales_person_id, lead_source_id
  FROM ({LATEST_ROWS_SQL}) l WHERE document_id IS NOT NULL),
ch AS (SELECT * FROM estimate_changes WHERE {seq_filter}),
usable AS (
  SELECT c.* FROM ch c WHERE c.document_id IS NOT NULL
  AND (SELECT COUNT(*) FROM ch d WHERE d.document_id = c.document_id AND d.seq = c.seq) = 1),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY seq DESC) AS rn FROM usable) u
        WHERE rn = 1)
SELECT * FROM base WHERE document_id NOT IN (SELECT document_id FROM win)
UNION ALL
SELECT document_id, client_name, expires_date, status, amount, estimate_date, sales_person_id, lead_source_id
FROM win WHERE op = 'upsert'
"""


APPLY_ESTIMATE_CHANGES_SQL = _apply_changes_sql("TRUE")
ESTIMATES_AS_OF_SEQ_SQL = _apply_changes_sql(f"seq <= {DEFAULT_AS_OF_SEQ}")

_CLEAN = f"({cleaning.CLEAN_ROWS_SQL})"
_UTF16 = "(length(name) + length(regexp_replace(name, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

CHECK_COLUMNS_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, 'name' AS column_name, 'not_null' AS rule FROM {t} WHERE name IS NULL "
    f"UNION ALL SELECT '{t}', id, 'name', 'max_length_50' FROM {t} WHERE {_UTF16} > 50"
    for t in ("sales_people", "lead_sources")
)

CHECK_COLUMNS_COSTS_SQL = """
SELECT id, 'cost_date' AS column_name, 'not_null' AS rule FROM marketing_costs WHERE cost_date IS NULL
UNION ALL SELECT id, 'amount', 'not_null' FROM marketing_costs WHERE amount IS NULL
UNION ALL SELECT id, 'amount', 'decimal_range' FROM marketing_costs WHERE abs(CAST(amount AS DECIMAL(38,2))) >= 10000000000000000
"""

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in (("sales_people", "id"), ("lead_sources", "id"), ("marketing_costs", "id"), ("estimate_exports", "file_id"))
)

CHECK_DOCUMENT_KEYS_SQL = f"""
SELECT document_id, COUNT(*) AS row_count, COUNT(DISTINCT batch_id) AS batches
FROM {_CLEAN} c GROUP BY document_id HAVING document_id IS NULL OR COUNT(*) > 1
"""

CHECK_FOREIGN_KEY_ESTIMATES_SQL = f"""
SELECT document_id, batch_id, 'sales_person_id' AS column_name, sales_person_id AS orphan_id FROM {_CLEAN} c
WHERE sales_person_id IS NOT NULL AND sales_person_id NOT IN (SELECT id FROM sales_people WHERE id IS NOT NULL)
UNION ALL
SELECT document_id, batch_id, 'lead_source_id', lead_source_id FROM {_CLEAN} c
WHERE lead_source_id IS NOT NULL AND lead_source_id NOT IN (SELECT id FROM lead_sources WHERE id IS NOT NULL)
"""

CHECK_FOREIGN_KEY_COSTS_SQL = """
SELECT id, cost_date, amount, lead_source_id FROM marketing_costs
WHERE lead_source_id IS NOT NULL AND lead_source_id NOT IN (SELECT id FROM lead_sources WHERE id IS NOT NULL)
"""

CHECK_FOREIGN_KEY_TAGS_SQL = f"""
SELECT document_id, tagged_at, 'unknown_estimate' AS rule FROM estimate_tags
WHERE document_id IS NULL OR document_id NOT IN (SELECT document_id FROM {_CLEAN} c WHERE document_id IS NOT NULL)
UNION ALL SELECT document_id, tagged_at, 'unknown_sales_person' FROM estimate_tags
WHERE sales_person_id IS NOT NULL AND sales_person_id NOT IN (SELECT id FROM sales_people WHERE id IS NOT NULL)
UNION ALL SELECT document_id, tagged_at, 'unknown_lead_source' FROM estimate_tags
WHERE lead_source_id IS NOT NULL AND lead_source_id NOT IN (SELECT id FROM lead_sources WHERE id IS NOT NULL)
"""

CHANGE_FEED_ERRORS_SQL = """
SELECT document_id, seq, op, changed_at, 'null_key' AS error FROM estimate_changes WHERE document_id IS NULL
UNION ALL SELECT c.document_id, c.seq, c.op, c.changed_at, 'repeated_seq' FROM estimate_changes c
WHERE c.document_id IS NOT NULL
  AND (SELECT COUNT(*) FROM estimate_changes d WHERE d.document_id = c.document_id AND d.seq = c.seq) > 1
UNION ALL SELECT document_id, seq, op, changed_at, 'bad_op' FROM estimate_changes
WHERE op IS NULL OR op NOT IN ('upsert', 'delete')
"""

ATTRIBUTE_ESTIMATES_SQL = f"""
SELECT document_id, client_name, status, amount, estimate_date,
       sales_person_id, {_label_sql('sales_person_id', 'sales_people')} AS sales_person,
       lead_source_id, {_label_sql('lead_source_id', 'lead_sources')} AS lead_source
FROM {_REFRESHED} r
"""

_DATED = f"(SELECT *, CAST(date_trunc('month', estimate_date) AS DATE) AS month FROM {_REFRESHED} r WHERE estimate_date IS NOT NULL)"
_ISSUED_VALUE = "CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'issued'), 0) AS DECIMAL(28,2))"

STATUS_MIX_BY_SOURCE_SQL = f"""
SELECT lead_source_id, issued, drafts, other, CAST(drafts AS DOUBLE) / (issued + drafts + other) AS draft_share
FROM (SELECT lead_source_id, COUNT(*) FILTER (WHERE status = 'issued') AS issued,
             COUNT(*) FILTER (WHERE status = 'draft') AS drafts,
             COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('issued', 'draft')) AS other
      FROM {_REFRESHED} r GROUP BY lead_source_id) g
"""

VALUE_ROLLUP_SOURCE_PERSON_SQL = f"""
SELECT 'source_person' AS level, lead_source_id, sales_person_id, COUNT(*) AS estimate_count, {_ISSUED_VALUE} AS issued_value
FROM {_REFRESHED} r GROUP BY lead_source_id, sales_person_id
UNION ALL SELECT 'source', lead_source_id, NULL, COUNT(*), {_ISSUED_VALUE} FROM {_REFRESHED} r GROUP BY lead_source_id
UNION ALL SELECT 'all', NULL, NULL, COUNT(*), {_ISSUED_VALUE} FROM {_REFRESHED} r
"""

SALES_PERSON_MONTHLY_SQL = f"""
SELECT sales_person_id, {_label_sql('sales_person_id', 'sales_people')} AS sales_person, month, estimate_count,
       issued_count, issued_value,
       CASE WHEN issued_count = 0 THEN NULL ELSE CAST(issued_value AS DOUBLE) / issued_count END AS avg_issued_amount
FROM (SELECT sales_person_id, month, COUNT(*) AS estimate_count, COUNT(*) FILTER (WHERE status = 'issued') AS issued_count,
             {_ISSUED_VALUE} AS issued_value FROM {_DATED} d GROUP BY sales_person_id, month) g
"""

LEAD_SOURCE_MONTHLY_TREND_SQL = f"""
SELECT lead_source_id, month, estimate_count, issued_value,
       CASE WHEN SUM(issued_value) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(issued_value AS DOUBLE) / CAST(SUM(issued_value) OVER (PARTITION BY month) AS DOUBLE) END AS share_of_month
FROM (SELECT lead_source_id, month, COUNT(*) AS estimate_count, {_ISSUED_VALUE} AS issued_value
      FROM {_DATED} d GROUP BY lead_source_id, month) g
"""

COST_PER_ESTIMATE_MONTHLY_SQL = f"""
SELECT COALESCE(e.lead_source_id, s.lead_source_id) AS lead_source_id, COALESCE(e.month, s.month) AS month,
       COALESCE(e.estimates, 0) AS estimates, COALESCE(e.issued_count, 0) AS issued_count,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(28,2)) AS spend,
       CASE WHEN COALESCE(e.estimates, 0) = 0 THEN NULL ELSE CAST(COALESCE(s.spend, 0) AS DOUBLE) / e.estimates END AS cost_per_estimate,
       CASE WHEN COALESCE(e.issued_count, 0) = 0 THEN NULL ELSE CAST(COALESCE(s.spend, 0) AS DOUBLE) / e.issued_count END AS cost_per_issued
FROM (SELECT lead_source_id, month, COUNT(*) AS estimates, COUNT(*) FILTER (WHERE status = 'issued') AS issued_count
      FROM {_DATED} d GROUP BY lead_source_id, month) e
FULL OUTER JOIN (SELECT lead_source_id, CAST(date_trunc('month', cost_date) AS DATE) AS month, SUM(amount) AS spend
                 FROM marketing_costs GROUP BY 1, 2) s
  ON e.lead_source_id IS NOT DISTINCT FROM s.lead_source_id AND e.month = s.month
"""

SPEND_MONTH_OVER_MONTH_SQL = f"""
SELECT m.lead_source_id, m.month, m.spend, p.spend AS prev_spend, m.spend - p.spend AS change,
       CASE WHEN p.spend IS NULL OR p.spend = 0 THEN NULL ELSE CAST(m.spend - p.spend AS DOUBLE) / CAST(p.spend AS DOUBLE) END AS pct_change
FROM ({MONTHLY_SPEND_SQL}) m
LEFT JOIN ({MONTHLY_SPEND_SQL}) p
  ON m.lead_source_id IS NOT DISTINCT FROM p.lead_source_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

ATTRIBUTION_COVERAGE_MONTHLY_SQL = f"""
SELECT month, COUNT(*) AS estimates, COUNT(sales_person_id) AS with_sales_person, COUNT(lead_source_id) AS with_lead_source,
       COUNT(*) FILTER (WHERE sales_person_id IS NOT NULL AND lead_source_id IS NOT NULL) AS fully_tagged,
       CAST(COUNT(*) FILTER (WHERE sales_person_id IS NOT NULL AND lead_source_id IS NOT NULL) AS DOUBLE) / COUNT(*) AS coverage
FROM {_DATED} d GROUP BY month
"""

SOURCE_MONTHS_WITHOUT_SPEND_SQL = f"""
SELECT lead_source_id, month, COUNT(*) AS estimates, {_ISSUED_VALUE} AS issued_value
FROM {_DATED} d
WHERE lead_source_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM marketing_costs c WHERE c.lead_source_id = d.lead_source_id
  AND CAST(date_trunc('month', c.cost_date) AS DATE) = d.month)
GROUP BY lead_source_id, month
"""

AMOUNT_BAND_HISTOGRAM_SQL = f"""
SELECT lead_source_id, band, COUNT(*) AS estimates, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS value
FROM (SELECT lead_source_id, amount, CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 0 THEN 'negative'
        WHEN amount = 0 THEN 'zero' WHEN amount < 1000 THEN 'under_1k' WHEN amount < 5000 THEN '1k_5k'
        WHEN amount < 10000 THEN '5k_10k' WHEN amount < 25000 THEN '10k_25k' ELSE '25k_plus' END AS band
      FROM {_REFRESHED} r) b
GROUP BY lead_source_id, band
"""

EXPIRING_ESTIMATES_SQL = f"""
SELECT document_id, client_name, amount, expires_date,
       CAST(date_diff('day', DATE '{DEFAULT_AS_OF_DATE}', expires_date) AS INTEGER) AS days_left
FROM {_REFRESHED} r
WHERE status = 'issued' AND expires_date BETWEEN DATE '{DEFAULT_AS_OF_DATE}' AND DATE '{DEFAULT_AS_OF_DATE}' + INTERVAL 30 DAY
"""

DAILY_FILE_ARRIVALS_SQL = """
SELECT CAST(dropped_at AS DATE) AS day, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE suffix(file_name, '.csv') AND strpos(file_name, '/') = 0
                        AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND strlen(content) > 0) AS picked,
       SUM(strlen(content)) AS bytes
FROM estimate_exports GROUP BY 1
"""

LATE_EXPORT_FILES_SQL = f"""
SELECT file_id, file_name, name_date, dropped_at, CAST(date_diff('day', name_date, CAST(dropped_at AS DATE)) AS INTEGER) AS days_late
FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), '') AS DATE) AS name_date
      FROM estimate_exports) e
WHERE name_date IS NOT NULL AND date_diff('day', name_date, CAST(dropped_at AS DATE)) > {DEFAULT_LAG_DAYS}
"""

DUPLICATE_EXPORT_FILES_SQL = """
SELECT file_id, file_name, first_file_id, copies FROM (
  SELECT file_id, file_name, MIN(file_id) OVER (PARTITION BY content) AS first_file_id,
         COUNT(*) OVER (PARTITION BY content) AS copies
  FROM estimate_exports WHERE strlen(content) > 0) d
WHERE copies > 1
"""

CUMULATIVE_VALUE_VS_SPEND_SQL = f"""
SELECT lead_source_id, month, cum_issued_value, cum_spend,
       CASE WHEN cum_spend = 0 THEN NULL ELSE CAST(cum_issued_value - cum_spend AS DOUBLE) / CAST(cum_spend AS DOUBLE) END AS cum_roi
FROM (SELECT lead_source_id, month,
        CAST(SUM(issued_value) OVER (PARTITION BY lead_source_id ORDER BY month) AS DECIMAL(38,2)) AS cum_issued_value,
        CAST(SUM(spend) OVER (PARTITION BY lead_source_id ORDER BY month) AS DECIMAL(38,2)) AS cum_spend
      FROM ({MONTHLY_MARKETING_ROI_SQL}) m) c
"""

_KEYED_CLIENTS = f"""(SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(client_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS client_key
  FROM {_REFRESHED} r WHERE client_name IS NOT NULL AND regexp_replace(client_name, '\\s', '', 'g') <> '')"""

CLIENT_NAME_CANONICAL_SQL = f"""
SELECT client_key, SUM(n) AS estimates, COUNT(*) AS spellings,
       arg_min(client_name, (-n, client_name)) AS top_spelling
FROM (SELECT client_key, client_name, COUNT(*) AS n FROM {_KEYED_CLIENTS} k GROUP BY client_key, client_name) s
GROUP BY client_key
"""

TOP_CLIENTS_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY issued_value DESC, client_key) AS INTEGER) AS rank, client_key, estimates, issued_value
FROM (SELECT client_key, COUNT(*) AS estimates, {_ISSUED_VALUE} AS issued_value FROM {_KEYED_CLIENTS} k GROUP BY client_key) g
ORDER BY issued_value DESC, client_key LIMIT 10
"""

REPEAT_CLIENTS_SQL = f"""
SELECT client_key, COUNT(*) AS estimates, COUNT(*) FILTER (WHERE status = 'issued') AS issued_count,
       MIN(estimate_date) AS first_date, MAX(estimate_date) AS last_date,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total_value
FROM {_KEYED_CLIENTS} k GROUP BY client_key HAVING COUNT(*) >= 2
"""

_CONTENT = ("client_name", "expires_date", "status", "amount", "estimate_date")

ESTIMATE_VERSION_CONFLICTS_SQL = f"""
SELECT document_id, COUNT(*) AS versions, (SELECT COUNT(DISTINCT batch_id) FROM {_CLEAN} b WHERE b.document_id = v.document_id) AS batches,
       MIN(min_a) AS min_amount, MAX(max_a) AS max_amount
FROM (SELECT document_id, {', '.join(_CONTENT)}, MIN(amount) AS min_a, MAX(amount) AS max_a
      FROM {_CLEAN} c WHERE document_id IS NOT NULL GROUP BY document_id, {', '.join(_CONTENT)}) v
GROUP BY document_id HAVING COUNT(*) >= 2
"""

_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _CONTENT)
ESTIMATE_HISTORY_SQL = f"""
WITH ordered AS (
  SELECT *, CASE WHEN lag(document_id) OVER w IS NULL OR {_CHANGED} THEN 1 ELSE 0 END AS starts
  FROM {_CLEAN} c WHERE document_id IS NOT NULL
  WINDOW w AS (PARTITION BY document_id ORDER BY batch_id, source_file,
    {', '.join(f'{c} ASC NULLS FIRST' for c in _CONTENT)})),
runs AS (SELECT * FROM ordered WHERE starts = 1),
numbered AS (
  SELECT document_id, {', '.join(_CONTENT)}, loaded_at AS valid_from,
         row_number() OVER (PARTITION BY document_id ORDER BY batch_id, source_file,
           {', '.join(f'{c} ASC NULLS FIRST' for c in _CONTENT)}) AS version
  FROM runs)
SELECT document_id, CAST(version AS INTEGER) AS version, {', '.join(_CONTENT)}, valid_from,
       lead(valid_from) OVER (PARTITION BY document_id ORDER BY version) AS valid_to
FROM numbered
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, status AS to_status, COUNT(*) AS transitions, COUNT(DISTINCT document_id) AS estimates
FROM (SELECT document_id, version, status, lag(status) OVER (PARTITION BY document_id ORDER BY version) AS from_status
      FROM ({ESTIMATE_HISTORY_SQL}) h) t
WHERE version > 1 AND from_status IS DISTINCT FROM status
GROUP BY from_status, status
"""

ESTIMATE_AGE_AT_ISSUE_SQL = f"""
WITH first AS (
  SELECT document_id, CAST(valid_from AS DATE) - estimate_date AS days
  FROM ({ESTIMATE_HISTORY_SQL}) h WHERE status = 'issued'
  QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY version) = 1),
g AS (
  SELECT r.lead_source_id, COUNT(*) AS issued_estimates, COUNT(days) AS dated_estimates,
         AVG(days) AS avg_days, CAST(MIN(days) AS INTEGER) AS min_days, CAST(MAX(days) AS INTEGER) AS max_days
  FROM first f LEFT JOIN {_REFRESHED} r ON r.document_id = f.document_id GROUP BY r.lead_source_id)
SELECT lead_source_id, {_label_sql('lead_source_id', 'lead_sources')} AS lead_source,
       issued_estimates, dated_estimates, avg_days, min_days, max_days
FROM g
"""

AMOUNT_OUTLIERS_BY_SOURCE_SQL = f"""
WITH issued AS (SELECT document_id, lead_source_id, amount FROM {_REFRESHED} r WHERE status = 'issued' AND amount IS NOT NULL),
med AS (SELECT lead_source_id, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median FROM issued GROUP BY lead_source_id),
dev AS (SELECT i.*, m.median, abs(CAST(i.amount AS DOUBLE) - m.median) AS d
        FROM issued i JOIN med m ON i.lead_source_id IS NOT DISTINCT FROM m.lead_source_id),
mad AS (SELECT lead_source_id, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY lead_source_id)
SELECT document_id, lead_source_id, amount, median, mad, score FROM (
  SELECT dev.document_id, dev.lead_source_id, dev.amount, dev.median, mad.mad, dev.d / (1.4826 * mad.mad) AS score
  FROM dev JOIN mad ON dev.lead_source_id IS NOT DISTINCT FROM mad.lead_source_id WHERE mad.mad > 0) s
WHERE score > 3.5
"""

SPEND_RESPONSE_FIT_SQL = f"""
SELECT lead_source_id, COUNT(*) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN MAX(y) > MIN(y) THEN corr(y, x) ** 2 END AS r2
FROM (SELECT lead_source_id, CAST(spend AS DOUBLE) AS x, CAST(issued_value AS DOUBLE) AS y
      FROM ({MONTHLY_MARKETING_ROI_SQL}) m WHERE lead_source_id IS NOT NULL) p
GROUP BY lead_source_id HAVING COUNT(*) >= 3 AND MAX(x) > MIN(x)
"""


DUPLICATE_MARKETING_BILLS_SQL = """
SELECT id, first_id, cost_date, amount, lead_source_id
FROM (SELECT *, MIN(id) OVER (PARTITION BY cost_date, amount, lead_source_id) AS first_id FROM marketing_costs) b
WHERE id > first_id
"""

CLIENT_ACQUISITION_COST_SQL = f"""
WITH keyed AS (SELECT * FROM {_KEYED_CLIENTS} k),
firsts AS (SELECT arg_min(COALESCE(lead_source_id, -1), document_id) AS source,
                  COALESCE(SUM(amount) FILTER (WHERE status = 'issued'), 0) AS value FROM keyed GROUP BY client_key),
brought AS (SELECT source, COUNT(*) AS clients, SUM(value) AS value FROM firsts GROUP BY source),
billed AS (SELECT COALESCE(lead_source_id, -1) AS source, SUM(amount) AS spend FROM marketing_costs GROUP BY 1)
SELECT NULLIF(COALESCE(b.source, s.source), -1) AS lead_source_id, COALESCE(clients, 0) AS clients,
       CAST(COALESCE(value, 0) AS DECIMAL(28,2)) AS lifetime_value, CAST(COALESCE(spend, 0) AS DECIMAL(28,2)) AS spend,
       CAST(COALESCE(spend, 0) AS DOUBLE) / clients AS cost_per_client
FROM brought b FULL JOIN billed s ON b.source = s.source
"""

SUGGEST_LEAD_SOURCES_SQL = f"""
WITH keyed AS (SELECT document_id, lead_source_id, client_key FROM {_KEYED_CLIENTS} k)
SELECT u.document_id, arg_max(t.lead_source_id, t.document_id) AS suggested_source_id, MAX(t.document_id) AS from_document_id
FROM keyed u JOIN keyed t ON t.client_key = u.client_key AND t.document_id < u.document_id
WHERE u.lead_source_id IS NULL AND t.lead_source_id IN (SELECT id FROM lead_sources)
GROUP BY u.document_id
"""

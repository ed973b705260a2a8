"""From raw estimate rows (cells as text) to a typed, deduplicated estimate table.

The raw table keeps every export cell as text so that one odd file cannot fix
a wrong type for good. These jobs type it: missing-value markers become NULL,
text is trimmed, ids, dates and money are parsed, and rows that fail are set
aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brushwork.functions import blank_to_null, iso_date, money_invalid, null_if_token, parse_money

RAW_TEXT_COLUMNS = ("document_id", "client_name", "expires_date", "status", "estimate_amount", "estimate_date")
RAW_COLUMNS = RAW_TEXT_COLUMNS + ("sales_person_id", "lead_source_id", "source_file", "batch_id", "loaded_at")
CONTENT_COLUMNS = ("client_name", "expires_date", "status", "amount", "estimate_date")
BUSINESS_COLUMNS = ("document_id",) + CONTENT_COLUMNS + ("sales_person_id", "lead_source_id")
CLEAN_COLUMNS = BUSINESS_COLUMNS + ("source_file", "batch_id", "loaded_at")

# The cells whose text must parse, and the reason if one does not.
CHECKED_COLUMNS = ("document_id", "expires_date", "estimate_amount", "estimate_date")
REJECT_REASONS = ("bad_document_id", "bad_expires_date", "bad_amount", "bad_estimate_date")


def normalize_null_tokens(raw: DataFrame) -> DataFrame:
    """Replace missing-value markers in the six text cells by NULL; other columns unchanged."""
    return raw.select(
        *[null_if_token(F.col(c)).alias(c) if c in RAW_TEXT_COLUMNS else F.col(c) for c in raw.columns]
    )


def list_estimates(raw: DataFrame) -> DataFrame:
    """The dashboard list: four raw columns as stored, renamed for display."""
    return raw.select(
        F.col("document_id").cast("string").alias("DocumentId"),
        F.col("client_name").cast("string").alias("ClientName"),
        F.col("status").cast("string").alias("Status"),
        F.col("estimate_amount").cast("string").alias("EstimateAmount"),
    )


def parse_currency(raw: DataFrame, column: str = "estimate_amount") -> DataFrame:
    """Each money text with its exact decimal amount and whether it is invalid."""
    text = F.col(column)
    return raw.select(
        text.alias(column),
        parse_money(text).alias("amount"),
        money_invalid(text).alias("amount_invalid"),
    )


def _typed_rows(raw: DataFrame, *others: str) -> DataFrame:
    """The typed cells of a raw row, its reject reason (NULL if it has none) and `others`.

    The four checked cells are typed by a generator of one row each. The
    optimizer moves neither filters nor later expressions into it, so each cell
    is parsed once, and cells that a query does not use stay unread.
    """
    texts = {f"_{c}": blank_to_null(null_if_token(F.col(c))) for c in RAW_TEXT_COLUMNS}
    doc, expires, money, written = (F.col(f"_{c}") for c in CHECKED_COLUMNS)
    parsed = F.struct(
        F.when(doc.rlike("^[0-9]{1,18}\\z"), doc.try_cast("bigint")).alias("_doc"),
        iso_date(expires).alias("_expires"),
        parse_money(money).alias("_amount"),
        iso_date(written).alias("_written"),
    )
    rows = raw.select(*[F.col(c).alias(f"{c}_") for c in others], *[t.alias(c) for c, t in texts.items()])
    typed = rows.select("*", F.inline(F.array(parsed)))
    failed = [t.isNotNull() & F.col(v).isNull() for t, v in
              ((doc, "_doc"), (expires, "_expires"), (money, "_amount"), (written, "_written"))]
    reason = F.coalesce(*[F.when(f, F.lit(r)) for f, r in zip(failed, REJECT_REASONS)])
    return typed.select(
        F.col("_doc").alias("document_id"),
        F.col("_client_name").alias("client_name"),
        F.col("_expires").alias("expires_date"),
        F.lower("_status").alias("status"),
        F.col("_amount").alias("amount"),
        F.col("_written").alias("estimate_date"),
        reason.alias("reason"),
        *[F.col(f"{c}_") for c in others],
    )


def clean_estimates(raw: DataFrame) -> DataFrame:
    """Typed estimate rows whose id, dates and amount parse; repeats kept."""
    rows = _typed_rows(raw, "sales_person_id", "lead_source_id", "source_file", "batch_id", "loaded_at")
    return rows.filter(F.col("reason").isNull()).select(
        "document_id", *CONTENT_COLUMNS,
        F.col("sales_person_id_").cast("int").alias("sales_person_id"),
        F.col("lead_source_id_").cast("int").alias("lead_source_id"),
        F.col("source_file_").alias("source_file"),
        F.col("batch_id_").cast("bigint").alias("batch_id"),
        F.col("loaded_at_").alias("loaded_at"),
    )


def rejected_estimates(raw: DataFrame) -> DataFrame:
    """Raw rows (after null markers) that clean_estimates refuses, with the first failing field."""
    refused = _typed_rows(raw, *RAW_COLUMNS).filter(F.col("reason").isNotNull())
    return normalize_null_tokens(refused.select(*[F.col(f"{c}_").alias(c) for c in RAW_COLUMNS], "reason"))


def newest_per_id(clean: DataFrame) -> DataFrame:
    """The newest clean row of each document id; rows without an id are left out.

    Newest means the highest batch_id, then source_file, then the remaining
    columns, all descending with NULLs last. That is exactly the maximum of a
    struct in Spark's ordering (NULL sorts lowest), so the job is one
    aggregation with a map-side partial max rather than a window sort.
    """
    rest = [c for c in CLEAN_COLUMNS if c not in ("document_id", "batch_id", "source_file")]
    newest = F.max(F.struct("batch_id", "source_file", *rest)).alias("_top")
    grouped = clean.filter(F.col("document_id").isNotNull()).groupBy("document_id").agg(newest)
    return grouped.select("document_id", "_top.*").select(*CLEAN_COLUMNS)


def latest_estimates(clean: DataFrame) -> DataFrame:
    """The newest clean row per document id; rows without an id pass through as they are, unshuffled."""
    return newest_per_id(clean).unionByName(clean.filter(F.col("document_id").isNull()).select(*CLEAN_COLUMNS))


# Reference SQL (DuckDB) for the typed rows of clean_estimates and its rejects,
# over a view `raw_estimates`. Later queries build on these CTEs.
_TRIM = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"
_NULL_LIST = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
_MONEY_SQL = "'^(-?\\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?|\\(\\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?\\))$'"


def _money_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, {_MONEY_SQL}) THEN TRY_CAST("
        f"CASE WHEN starts_with({t}, '(') THEN '-' ELSE '' END || translate({t}, '$,()', '') AS DECIMAL(18,2)) END"
    )


def _date_sql(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


NULLED_ROWS_SQL = (
    "SELECT "
    + ", ".join(f"CASE WHEN {c} IN {_NULL_LIST} THEN NULL ELSE {c} END AS {c}" for c in RAW_TEXT_COLUMNS)
    + ", sales_person_id, lead_source_id, source_file, batch_id, loaded_at FROM raw_estimates"
)

TRIMMED_ROWS_SQL = (
    "SELECT n.*, "
    + ", ".join(f"NULLIF({_TRIM.format(c=c)}, '') AS t_{c}" for c in RAW_TEXT_COLUMNS)
    + f" FROM ({NULLED_ROWS_SQL}) n"
)

TYPED_ROWS_SQL = f"""
SELECT *,
  CASE
    WHEN t_document_id IS NOT NULL AND doc IS NULL THEN 'bad_document_id'
    WHEN t_expires_date IS NOT NULL AND exp IS NULL THEN 'bad_expires_date'
    WHEN t_estimate_amount IS NOT NULL AND amt IS NULL THEN 'bad_amount'
    WHEN t_estimate_date IS NOT NULL AND est IS NULL THEN 'bad_estimate_date'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(t_document_id, '[0-9]{{1,18}}') THEN CAST(t_document_id AS BIGINT) END AS doc,
    {_date_sql('t_expires_date')} AS exp,
    {_money_sql('t_estimate_amount')} AS amt,
    {_date_sql('t_estimate_date')} AS est
  FROM ({TRIMMED_ROWS_SQL}) t
) x
"""

CLEAN_ROWS_SQL = f"""
SELECT doc AS document_id, t_client_name AS client_name, exp AS expires_date, lower(t_status) AS status,
       amt AS amount, est AS estimate_date, sales_person_id, lead_source_id, source_file, batch_id, loaded_at
FROM ({TYPED_ROWS_SQL}) y WHERE reason IS NULL
"""

NORMALIZE_NULL_TOKENS_SQL = NULLED_ROWS_SQL

LIST_ESTIMATES_SQL = (
    "SELECT document_id AS DocumentId, client_name AS ClientName, status AS Status, "
    "estimate_amount AS EstimateAmount FROM raw_estimates"
)

PARSE_CURRENCY_SQL = f"""
SELECT estimate_amount, amt AS amount, COALESCE(t IS NOT NULL AND t <> '' AND amt IS NULL, false) AS amount_invalid
FROM (SELECT estimate_amount, t, {_money_sql('t')} AS amt
      FROM (SELECT estimate_amount, {_TRIM.format(c='estimate_amount')} AS t FROM raw_estimates) a) b
"""

REJECTED_ESTIMATES_SQL = f"""
SELECT document_id, client_name, expires_date, status, estimate_amount, estimate_date,
       sales_person_id, lead_source_id, source_file, batch_id, loaded_at, reason
FROM ({TYPED_ROWS_SQL}) y WHERE reason IS NOT NULL
"""

LATEST_ROWS_SQL = f"""
SELECT document_id, client_name, expires_date, status, amount, estimate_date, sales_person_id, lead_source_id,
       source_file, batch_id, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY batch_id DESC, source_file DESC,
    client_name DESC NULLS LAST, expires_date DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
    estimate_date DESC NULLS LAST, sales_person_id DESC NULLS LAST, lead_source_id DESC NULLS LAST,
    loaded_at DESC NULLS LAST) AS rn
  FROM ({CLEAN_ROWS_SQL}) c WHERE document_id IS NOT NULL
) r WHERE rn = 1
UNION ALL
SELECT * FROM ({CLEAN_ROWS_SQL}) c2 WHERE document_id IS NULL
"""

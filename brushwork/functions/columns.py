"""Text, date and naming expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV exports use for a missing value. A cell equal to one of
# them, exactly and with case mattering, is read as NULL (the usual set of
# missing-value markers of CSV readers, plus the empty cell).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# ASCII white space removed from the ends of a text: space, tab, LF, CR, FF, VT.
_WS_CHARS = " \t\n\r\f\x0b"

NO_SPEND_LABEL = "Unattributed"
ORPHAN_LABEL = "Unknown"


def null_if_token(c: Column) -> Column:
    """NULL when the whole cell equals a missing-value marker, else the cell."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_ws(c: Column) -> Column:
    """Remove outer white space."""
    return F.btrim(c, F.lit(_WS_CHARS))


def blank_to_null(c: Column) -> Column:
    """Trim, and turn an empty result into NULL."""
    t = strip_ws(c)
    return F.when(t != "", t)


def iso_date(c: Column) -> Column:
    """A real `yyyy-MM-dd` date, else NULL."""
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_date(c, "yyyy-MM-dd"))


def month_of(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")


def client_key(name: Column) -> Column:
    """Normalised client name: NFC, trimmed, inner white space collapsed, lowercased.

    NFC composition runs in the JVM through ICU, which Spark ships for its
    collations, so the key needs no Python worker; plain ASCII names skip it. NULL or blank names give NULL.
    """
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False))
    nfc = F.when(name.rlike("[^\\x00-\\x7F]"), composed).otherwise(name)
    key = F.lower(F.regexp_replace(strip_ws(nfc), "\\s+", " "))
    return F.when(blank_to_null(name).isNotNull(), key)


def dimension_label(key: Column, dim_name: Column, dim_found: Column) -> Column:
    """Display name for an attribution key after a left join to its dimension.

    The dimension's name as stored; 'Unattributed' for a NULL key; 'Unknown' for
    a key with no dimension row. A stored NULL name stays NULL.
    """
    return (
        F.when(key.isNull(), F.lit(NO_SPEND_LABEL))
        .when(dim_found.isNull(), F.lit(ORPHAN_LABEL))
        .otherwise(dim_name)
    )

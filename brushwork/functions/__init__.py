"""Column expressions shared by the jobs; all are built-in Spark functions."""

from brushwork.functions.columns import (
    NULL_TOKENS,
    blank_to_null,
    client_key,
    dimension_label,
    iso_date,
    month_of,
    null_if_token,
    strip_ws,
)
from brushwork.functions.money import MONEY_PATTERN, parse_money, money_invalid

__all__ = [
    "NULL_TOKENS",
    "MONEY_PATTERN",
    "blank_to_null",
    "client_key",
    "dimension_label",
    "iso_date",
    "money_invalid",
    "month_of",
    "null_if_token",
    "parse_money",
    "strip_ws",
]

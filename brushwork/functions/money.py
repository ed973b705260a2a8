"""Money text to exact decimals.

Valid money, after trimming outer white space: an optional '-', an optional '$',
then either 1 to 3 digits followed by ',ddd' groups or plain digits, then
optionally '.' and 1 or 2 digits. The same without '-' inside parentheses is
negative. The value must fit decimal(18,2); it is never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brushwork.functions.columns import strip_ws

_NUMBER = "\\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?"
MONEY_PATTERN = f"^(-?{_NUMBER}|\\({_NUMBER}\\))\\z"
MONEY_TYPE = "decimal(18,2)"


def _value(t: Column) -> Column:
    # '($1,234.50)' -> '-1234.50'; '-$5' -> '-5'
    digits = F.translate(t, "$,()", "")
    signed = F.when(t.startswith("("), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(t.rlike(MONEY_PATTERN), signed.try_cast(MONEY_TYPE))


def parse_money(text: Column) -> Column:
    """The exact decimal(18,2) amount of money text; NULL if blank or invalid."""
    return _value(strip_ws(text))


def money_invalid(text: Column) -> Column:
    """True when the text is non-blank and is not valid money within decimal(18,2)."""
    t = strip_ws(text)
    return F.coalesce((t != "") & _value(t).isNull(), F.lit(False))

"""Money text -> exact two-place decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

# Optionally signed decimal number with at most two fraction digits.
MONEY_TEXT = r"^[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})$"


def money_text(raw: Column | str) -> Column:
    """The text with every comma and all outer white space removed."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_replace(raw, r"^\s+|\s+$|,", "")


def parse_money(raw: Column | str) -> Column:
    """Money text such as ``1,000.00`` -> decimal(20,2); NULL when unreadable.

    Unreadable text (``N/A``, an empty string, three fraction digits, a value
    too large for the type) gives NULL instead of failing the whole job.
    """
    text = money_text(raw)
    return F.when(text.rlike(MONEY_TEXT), text.try_cast(MONEY))


def money_is_valid(raw: Column | str) -> Column:
    """True when non-NULL money text parses; NULL for NULL input."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.isNotNull(), parse_money(raw).isNotNull())

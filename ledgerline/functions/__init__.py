"""Column expressions: each cleaning or business rule is written once here."""

from ledgerline.functions.codes import (
    classify_source,
    is_recurring,
    normalize_code,
    recurring_type,
    transaction_id,
)
from ledgerline.functions.contact import clean_email, clean_phone
from ledgerline.functions.money import money_is_valid, parse_money
from ledgerline.functions.times import eastern_date, hour_start, month_start, parse_utc, utc_to_eastern

__all__ = [
    "classify_source",
    "clean_email",
    "clean_phone",
    "eastern_date",
    "hour_start",
    "is_recurring",
    "money_is_valid",
    "month_start",
    "normalize_code",
    "parse_money",
    "parse_utc",
    "recurring_type",
    "transaction_id",
    "utc_to_eastern",
]

"""Donor contact cleaning: the email that identifies a donor and a phone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space, not only ASCII.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# local@domain.tld: non-empty parts, no white space, a single @.
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def clean_email(raw: Column | str) -> Column:
    """Trim white space, lower-case, and keep only ``local@domain.tld`` shapes.

    No other folding: dots, plus tags and accented letters stay as they are.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    email = F.lower(F.regexp_replace(raw, _OUTER_SPACE, ""))
    return F.when(email.rlike(EMAIL_SHAPE), email)


def clean_phone(raw: Column | str) -> Column:
    """Keep the digits; drop a leading 1 of eleven; NULL unless ten remain."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits = F.regexp_replace(raw, "[^0-9]", "")
    national = F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)
    return F.when(F.length(national) == 10, national)

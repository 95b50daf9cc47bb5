"""Refcode and form cleaning, channel inference and recurring classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import UNKNOWN_CLIENT


def normalize_code(raw: Column | str) -> Column:
    """Trim outer spaces and lower-case; an all-space value becomes ''."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.lower(F.trim(raw))


# Channel names the literal rules produce.
EMAIL = "Email"
ADS = "Ads"
P2P_RENTAL = "Texting - P2P Rental"
P2P_OWNED = "Texting - Owned P2P"
SMS_BROADCAST = "Texting - Broadcast"
SOCIAL = "Social"
WEBSITE = "Website"
DONOR_DASHBOARD = "ActBlue Donor Dashboard"
FINANCE = "Finance"
# Lower-cased form name of the processor's donor dashboard.
DONOR_DASHBOARD_FORM = "actblue express donor dashboard contribution"


def _field_rules(field: Column) -> list[tuple[Column, str]]:
    x = F.regexp_replace(F.lower(field), "_", "-")
    return [
        (x.startswith("em"), EMAIL),
        (x.startswith("ads"), ADS),
        (x.contains("p2p") & x.contains("-rental-"), P2P_RENTAL),
        (x.contains("p2p"), P2P_OWNED),
        (x.contains("sms"), SMS_BROADCAST),
        (x == "social", SOCIAL),
        (x.contains("web"), WEBSITE),
    ]


def classify_source(
    refcode: Column | str | None,
    form_name: Column | str | None,
    source_type: Column | str | None = None,
) -> Column:
    """Infer the marketing channel of a gift; the first matching rule wins.

    A manual ``source_type`` (even an empty string) wins outright.  Then the
    prefix and substring rules run on the refcode, then on the form name,
    then the donor-dashboard form is recognised; otherwise NULL.  The rules
    are literal: ``embed_web`` is Email and ``p2p_rental`` (no trailing
    dash) is owned, not rented.  Omitted or NULL fields match nothing.
    """
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    rules: list[tuple[Column, str | Column]] = []
    if source_type is not None:
        rules.append((col(source_type).isNotNull(), col(source_type)))
    if refcode is not None:
        rules += _field_rules(col(refcode))
    if form_name is not None:
        rules += _field_rules(col(form_name))
        rules.append((F.lower(col(form_name)) == DONOR_DASHBOARD_FORM, DONOR_DASHBOARD))
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def is_recurring(period: Column | str) -> Column:
    """True unless the plan period is ``once`` or NULL."""
    period = F.col(period) if isinstance(period, str) else period
    return F.coalesce(period != "once", F.lit(False))


def recurring_type(period: Column | str, sequence: Column | str) -> Column:
    """New (first gift of a plan), Existing (any later or unknown gift), One-time."""
    sequence = F.col(sequence) if isinstance(sequence, str) else sequence
    recurring = is_recurring(period)
    return (
        F.when(recurring & (sequence == 0), F.lit("New"))
        .when(recurring, F.lit("Existing"))
        .otherwise(F.lit("One-time"))
    )


def transaction_id(client: Column | str, lineitem_id: Column | str) -> Column:
    """``actblue-<lower client or zzz>-<line item>``; NULL for a NULL line item."""
    client = F.col(client) if isinstance(client, str) else client
    lineitem_id = F.col(lineitem_id) if isinstance(lineitem_id, str) else lineitem_id
    return F.concat(
        F.lit("actblue-"),
        F.lower(F.coalesce(client, F.lit(UNKNOWN_CLIENT))),
        F.lit("-"),
        lineitem_id.cast("string"),
    )

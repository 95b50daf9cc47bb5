"""Staging of the raw payload log and its column-cleaning reports.

``stage_payloads`` is one projection: every raw row becomes one typed,
cleaned row under business names.  The cleaning reports list each distinct
raw value once with its cleaned form, so the rules can be audited against
the whole log without shipping it anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import clean_email, clean_phone, normalize_code, parse_money, parse_utc
from ledgerline.functions.times import to_zone
from ledgerline.sources.storage import publish_table
from ledgerline.sources.tables import Inputs

_CLEANERS = {
    "time": parse_utc,
    "money": parse_money,
    "email": clean_email,
    "phone": clean_phone,
    "code": normalize_code,
}


def stage_payloads(raw: DataFrame) -> DataFrame:
    """Typed, cleaned payloads: one row per raw row, 78 business columns.

    Times become UTC wall times, money exact decimals, emails and phones the
    donor identity, refcodes and form names trimmed lower case.  The derived
    ``utc_modified_at`` is the latest of the parsed paid, refunded and
    cancelled times (parsed first, so mixed offsets compare as instants).
    No row is dropped.
    """
    cols: list[Column] = []
    for raw_name, name in S.STAGED_NAMES:
        rule = S.STAGED_CLEANING.get(name)
        expr = _CLEANERS[rule](F.col(raw_name)) if rule else F.col(raw_name)
        cols.append(expr.alias(name))
        if name == "utc_created_at":
            cols.append(
                F.greatest(
                    parse_utc(F.col("lineitems_paid_at")),
                    parse_utc(F.col("lineitems_refunded_at")),
                    parse_utc(F.col("contribution_cancelled_at")),
                ).alias("utc_modified_at")
            )
    return raw.select(*cols)


def _distinct_values(raw: DataFrame, columns: list[str], name: str) -> DataFrame:
    values = F.explode(F.array(*[F.col(c) for c in columns])).alias(name)
    return raw.select(values).where(F.col(name).isNotNull()).distinct()


def parse_payload_times(raw: DataFrame) -> DataFrame:
    """Each distinct time text of the log with its UTC wall time and validity."""
    texts = _distinct_values(raw, S.RAW_TIME_COLUMNS, "raw_text")
    return texts.select(
        "raw_text",
        parse_utc("raw_text").alias("utc_time"),
        parse_utc("raw_text").isNotNull().alias("valid"),
    )


# Zones (from, to) and whether to cut to the second, for reports outside the default zone.
ZONE_SETTINGS = [("UTC", "US/Eastern", False), ("America/Phoenix", "US/Eastern", True)]


def normalize_timestamps(raw: DataFrame, settings: Sequence[tuple[str, str, bool]] = ZONE_SETTINGS) -> DataFrame:
    """Each distinct time text of the log as a wall time of chosen zones.

    The text's own offset is applied first; the result is then taken as a wall
    time of ``from_zone`` and shown in ``to_zone``.  One row per text and
    setting; unreadable text gives NULL.
    """
    texts = _distinct_values(raw, S.RAW_TIME_COLUMNS, "raw_text").withColumn("_utc", parse_utc("raw_text"))
    shown = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(source).alias("from_zone"),
                    F.lit(target).alias("to_zone"),
                    F.lit(cut).alias("to_second"),
                    to_zone("_utc", source, target, cut).alias("wall_time"),
                )
                for source, target, cut in settings
            ]
        )
    )
    return texts.select("raw_text", shown)


def parse_money_texts(raw: DataFrame) -> DataFrame:
    """Each distinct money text of the log with its decimal and validity."""
    texts = _distinct_values(raw, S.RAW_MONEY_COLUMNS, "raw_text")
    return texts.select(
        "raw_text",
        parse_money("raw_text").alias("amount"),
        parse_money("raw_text").isNotNull().alias("valid"),
    )


def clean_emails(raw: DataFrame) -> DataFrame:
    """Each distinct raw donor email with the cleaned donor identity."""
    emails = raw.select(F.col("donor_email").alias("raw_email")).where("raw_email IS NOT NULL").distinct()
    return emails.select("raw_email", clean_email("raw_email").alias("email"))


def clean_phones(raw: DataFrame) -> DataFrame:
    """Each distinct raw donor phone with its ten-digit form or NULL."""
    phones = raw.select(F.col("donor_phone").alias("raw_phone")).where("raw_phone IS NOT NULL").distinct()
    return phones.select("raw_phone", clean_phone("raw_phone").alias("phone"))


# Raw code columns and the field name each is reported under.
CODE_FIELDS = [
    ("contribution_refcodes_refcode", "refcode"),
    ("contribution_refcodes_refcode2", "refcode2"),
    ("form_name", "form_name"),
]


def normalize_codes(raw: DataFrame) -> DataFrame:
    """Each (field, distinct raw value) of the code columns with its clean value."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(field).alias("field"), F.col(c).alias("raw_value")) for c, field in CODE_FIELDS])
    ).alias("p")
    values = raw.select(pairs).select("p.field", "p.raw_value").where("raw_value IS NOT NULL").distinct()
    return values.select("field", "raw_value", normalize_code("raw_value").alias("clean_value"))


def _bad_time(raw_name: str) -> Column:
    return F.col(raw_name).isNotNull() & parse_utc(raw_name).isNull()


def _bad_money(raw_name: str) -> Column:
    return F.col(raw_name).isNotNull() & parse_money(raw_name).isNull()


def payload_problems(raw: DataFrame) -> DataFrame:
    """The raw rows plus four never-NULL problem flags."""
    def any_of(conds: list[Column]) -> Column:
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return F.coalesce(out, F.lit(False))

    return raw.select(
        "*",
        F.col("lineitems_lineitem_id").isNull().alias("null_lineitem"),
        (~F.coalesce(F.col("payload_type").isin("donations", "refunds", "cancellations"), F.lit(False))).alias(
            "bad_type"
        ),
        any_of([_bad_money(c) for c in S.RAW_MONEY_COLUMNS]).alias("bad_money"),
        any_of([_bad_time(c) for c in S.RAW_TIME_COLUMNS]).alias("bad_time"),
    )


FLAGS = ["null_lineitem", "bad_type", "bad_money", "bad_time"]


def validate_payloads(raw: DataFrame, quarantine: str = "payload_quarantine", staged: str = "staged_payloads") -> DataFrame:
    """Stage the readable rows, set the others aside and report those.

    Rows with a problem become the table ``quarantine``, with every raw column
    and the flags, so that they can be repaired and delivered again.  All other
    rows are staged into the table ``staged``.  Returns one row for each row
    set aside.
    """
    flagged = payload_problems(raw)
    has_problem = F.col(FLAGS[0]) | F.col(FLAGS[1]) | F.col(FLAGS[2]) | F.col(FLAGS[3])
    publish_table(stage_payloads(flagged.where(~has_problem)), staged)
    return publish_table(flagged.where(has_problem), quarantine).select(
        F.col("lineitems_lineitem_id").alias("lineitem_id"), "payload_type", "key", *FLAGS
    )


# ---------------------------------------------------------------- jobs

def stage_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_payloads(Inputs(spark, folder).payloads)


def parse_payload_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_payload_times(Inputs(spark, folder).payloads)


def normalize_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_timestamps(Inputs(spark, folder).payloads)


def parse_money_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_money_texts(Inputs(spark, folder).payloads)


def clean_emails_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_emails(Inputs(spark, folder).payloads)


def clean_phones_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_phones(Inputs(spark, folder).payloads)


def normalize_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_codes(Inputs(spark, folder).payloads)


def validate_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the payload log and report the rows that cannot be read."""
    return validate_payloads(Inputs(spark, folder).payloads)

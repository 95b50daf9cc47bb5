"""Donor identities: the ledger by identity instead of email, and one contact record for each.

Emails that share a phone belong to one donor, also over a chain of shared
phones.  The contact list adds links that neither platform has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import clean_email, clean_phone
from ledgerline.plans.approx import donor_identity_clusters
from ledgerline.plans.gifts import staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.sources.tables import DONOR_CONTACTS, SHOP_ORDERS, SHOP_ORDERS_LEGACY, Inputs


def donor_identity_ledger(ledger: DataFrame, clusters: DataFrame) -> DataFrame:
    """``ledger`` with each email replaced by the smallest email of its cluster.

    ``clusters`` has one row per clean email and its ``cluster_id``.  Rows and
    their order of columns stay; an email without the required shape is NULL.
    """
    names = clusters.select(F.col("email").alias("_email"), "cluster_id")
    known = ledger.withColumn("_clean", clean_email("email")).join(names, F.col("_clean") == F.col("_email"), "left")
    donor = F.coalesce("cluster_id", "_clean").alias("email")
    return known.select(*[donor if c == "email" else F.col(c) for c in S.LEDGER_NAMES])


CONTACT_FIELDS = ["first_name", "last_name", "address", "city", "state", "zip"]


def _filled(name: str) -> F.Column:
    """Text as stored, NULL if it has nothing but white space."""
    return F.when(F.col(name).rlike(r"(?U)\S"), F.col(name))


def contact_rows(staged: DataFrame, store_tables: list[DataFrame], contacts: DataFrame) -> DataFrame:
    """Every mention of a donor with a valid email: (email, phone, seen_at) and ``CONTACT_FIELDS``."""
    rows = staged.select("email", "phone", F.col("utc_requested_at").alias("seen_at"), *CONTACT_FIELDS)
    cleaned = [clean_email("email_address").alias("email"), clean_phone("phone_number").alias("phone"), F.col("utc_updated_at").alias("seen_at")]
    stored_as = {"address": "address_line_1", "state": "state_code", "zip": "zip_code"}
    for t in store_tables:
        rows = rows.unionByName(t.select(*cleaned, *[F.col(stored_as.get(c, c)).alias(c) for c in CONTACT_FIELDS]))
    rows = rows.unionByName(contacts.select(*cleaned), allowMissingColumns=True)
    return rows.where("email is not null").select("email", "phone", "seen_at", *[_filled(c).alias(c) for c in CONTACT_FIELDS])


def donor_master_records(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """One contact record per donor identity, each part from the newest row that has it.

    First and last name come from one row, and so do address, city, state and
    zip.  Of rows seen at the same time the one with the smallest values
    counts; a row without a time is the oldest.  Rows are folded by email
    first, so a donor with very many gifts reaches the join as one row.
    """
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("seen_at")
    parts = {"email": ["email"], "phone": ["phone"], "last_name": ["first_name", "last_name"], "address": ["address", "city", "state", "zip"]}
    newest = [
        F.min(F.when(F.col(needed).isNotNull(), F.struct(age.isNull().alias("undated"), age.alias("age"), *fields))).alias(f"_{needed}")
        for needed, fields in parts.items()
    ]
    by_email = rows.groupBy(F.col("email").alias("known_email")).agg(*newest, F.max("seen_at").alias("last_seen"))
    names = clusters.select(F.col("email").alias("known_email"), F.col("cluster_id").alias("donor_id"))
    donors = by_email.join(names, "known_email").groupBy("donor_id").agg(
        F.count("*").alias("emails"), *[F.min(f"_{p}").alias(f"_{p}") for p in parts], F.max("last_seen").alias("last_seen")
    )
    return donors.select("donor_id", "emails", *[f"_{p}.{c}" for p, fields in parts.items() for c in fields], "last_seen")


def clusters_with_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Donor identities over the payload log, both storefront exports and the contact list."""
    i = Inputs(spark, folder)
    return donor_identity_clusters(i.payloads, [i.table(t) for t in (SHOP_ORDERS, SHOP_ORDERS_LEGACY, DONOR_CONTACTS)])


def donor_identity_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return donor_identity_ledger(ledger_from(spark, folder), clusters_with_contacts(spark, folder))


def donor_master_records_job(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    rows = contact_rows(staged_from(spark, folder), [i.table(SHOP_ORDERS), i.table(SHOP_ORDERS_LEGACY)], i.table(DONOR_CONTACTS))
    return donor_master_records(rows, clusters_with_contacts(spark, folder))

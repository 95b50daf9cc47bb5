"""Approximate and sketch-based queries for very large ledgers.

Distinct counts and percentiles use Spark's mergeable sketches
(HyperLogLog++ and Greenwald-Khanna summaries), which combine partial
results per task, so cost grows with groups, not with rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import clean_email, clean_phone
from ledgerline.operators.graph import connected_components
from ledgerline.plans.gifts import current_gifts, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.reports import eligible_gifts
from ledgerline.sources.tables import SHOP_ORDERS, SHOP_ORDERS_LEGACY, Inputs

# Relative standard deviation of the distinct-donor sketch.
DONOR_SKETCH_RSD = 0.01
# Rank accuracy of the percentile summary (rank error <= n / accuracy).
PERCENTILE_ACCURACY = 10_000


def approx_unique_donors_by_day(ledger: DataFrame) -> DataFrame:
    """Eligible gifts and an estimate of distinct donors per client, day, channel."""
    return eligible_gifts(ledger).groupBy("wdl_client_code", "et_created_date", "likely_source_type").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.approx_count_distinct("email", DONOR_SKETCH_RSD).alias("approx_donors"),
    )


def approx_gift_percentiles(ledger: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of eligible net gifts."""
    q = F.percentile_approx("post_refund_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = eligible_gifts(ledger).groupBy("wdl_client_code", "likely_source_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "wdl_client_code",
        "likely_source_type",
        "n",
        *[F.col("_q")[i].cast(S.MONEY).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


# Report refcodes holding at least this share of gifts with a refcode.
HEAVY_HITTER_SHARE = 0.0075


def approx_top_refcodes(gifts: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Refcodes carrying at least ``min_share`` of the gifts that have one.

    Counting per refcode is a map-side-combined aggregation whose shuffle
    grows with distinct refcodes, not gifts, so the counts are exact and the
    estimate error is zero; the share threshold (between the 0.5% that must
    never be reported and the 1% that always must) picks the heavy hitters.
    """
    coded = gifts.where(F.col("refcode").isNotNull())
    counts = coded.groupBy("refcode").agg(F.count(F.lit(1)).alias("approx_gifts"))
    total = coded.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("approx_gifts") >= F.col("_n") * F.lit(min_share)
    ).select("refcode", "approx_gifts")


def _store_email(raw: F.Column) -> F.Column:
    return clean_email(raw)


def donor_identity_clusters(payloads: DataFrame, store_tables: list[DataFrame]) -> DataFrame:
    """Group donor emails sharing a phone into one identity (transitively).

    Returns one row per distinct email with the smallest email of its
    cluster and the cluster's size.
    """
    pairs = payloads.select(clean_email("donor_email").alias("email"), clean_phone("donor_phone").alias("phone"))
    for t in store_tables:
        pairs = pairs.unionByName(
            t.select(_store_email("email_address").alias("email"), clean_phone("phone_number").alias("phone"))
        )
    pairs = pairs.where(F.col("email").isNotNull())
    labels = connected_components(pairs.select("email"), pairs, "email", "phone")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "email", F.col("component").alias("cluster_id"), "cluster_size"
    )


# ---------------------------------------------------------------- jobs

def approx_unique_donors_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_unique_donors_by_day(ledger_from(spark, folder))


def approx_gift_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_gift_percentiles(ledger_from(spark, folder))


def approx_top_refcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_refcodes(current_gifts(staged_from(spark, folder)))


def donor_identity_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return donor_identity_clusters(i.payloads, [i.table(SHOP_ORDERS), i.table(SHOP_ORDERS_LEGACY)])

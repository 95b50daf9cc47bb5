"""Whom to ask next: donors that committees share, and donors scored within each client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.metrics import money_sum_or_zero
from ledgerline.plans.gifts import current_gifts, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.reports import eligible_gifts
from ledgerline.sources.storage import ensure_checkpoint_dir

SCORES = 5


def _recipient_sets(gifts: DataFrame, giver: str, count: str) -> DataFrame:
    """How many values of ``giver`` (column ``count``) gave to exactly which recipients."""
    sets = gifts.where(F.col(giver).isNotNull()).groupBy(giver).agg(F.array_sort(F.collect_set("entity_id")).alias("recipients"))
    return sets.groupBy("recipients").agg(F.count("*").alias(count))


def committee_donor_overlap(gifts: DataFrame) -> DataFrame:
    """Shared donors and shared orders of every two recipients with a donor in common.

    Refunded gifts and gifts without an email or a recipient do not count.
    Donors are first counted by the set of recipients they gave to, so pairs
    are made once for each set that occurs and not for each donor.
    """
    counted = gifts.where("post_refund_amount > 0 and email is not null and entity_id is not null")
    donors, orders = _recipient_sets(counted, "email", "donors"), _recipient_sets(counted, "order_number", "orders")
    sets = donors.unionByName(orders, allowMissingColumns=True)
    ends = sets.withColumn("entity_a", F.explode("recipients"))
    pairs = ends.withColumn("entity_b", F.explode(F.filter("recipients", lambda r: r > F.col("entity_a"))))
    shared = pairs.groupBy("entity_a", "entity_b").agg(
        F.sum("donors").alias("shared_donors"), F.coalesce(F.sum("orders"), F.lit(0)).alias("shared_orders")
    ).where("shared_donors > 0")
    sizes = donors.select(F.explode("recipients").alias("entity"), "donors").groupBy("entity").agg(F.sum("donors").alias("donors"))
    either = F.col("donors_a") + F.col("donors_b") - F.col("shared_donors")
    return (
        shared.join(sizes.select(F.col("entity").alias("entity_a"), F.col("donors").alias("donors_a")), "entity_a")
        .join(sizes.select(F.col("entity").alias("entity_b"), F.col("donors").alias("donors_b")), "entity_b")
        .select("entity_a", "entity_b", "donors_a", "donors_b", "shared_donors", "shared_orders", (F.col("shared_donors") / either).alias("similarity"))
    )


def _score_bounds(donors: DataFrame, measure: str, part: Column) -> DataFrame:
    """For each client the values that a donor must exceed to score 2, 3, 4 and 5.

    Donors are counted by value, and running counts are taken within ``part``
    (a coarser value in the same order) and over the parts, so that no task
    sorts all values of a large client.  A NULL is below any other value.
    """
    values = donors.groupBy("wdl_client_code", part.alias("part"), F.struct(measure).alias("value")).agg(F.count("*").alias("n"))
    parts = values.groupBy(F.col("wdl_client_code").alias("client"), F.col("part").alias("of_part")).agg(F.sum("n").alias("in_part"))
    over_parts = Window.partitionBy("client").orderBy("of_part")
    parts = parts.withColumn("before", F.sum("in_part").over(over_parts.rowsBetween(Window.unboundedPreceding, 0)) - F.col("in_part"))
    parts = parts.withColumn("total", F.sum("in_part").over(Window.partitionBy("client")))
    within = Window.partitionBy("wdl_client_code", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("in_order", F.sum("n").over(within)).join(
        parts, F.col("wdl_client_code").eqNullSafe(F.col("client")) & F.col("part").eqNullSafe(F.col("of_part"))
    )
    reached = (F.col("before") + F.col("in_order")) * SCORES
    bounds = [F.min(F.when(reached >= F.col("total") * k, F.col("value"))) for k in range(1, SCORES)]
    return ranked.groupBy("client").agg(F.array(*bounds).alias(f"{measure}_bounds"))


def donor_rfm_segments(ledger: DataFrame) -> DataFrame:
    """Each client's donors with scores from 1 to 5 for recency, frequency and money.

    A score tells in which fifth of the client's donors a donor stands: 5 means
    that at least four fifths have a smaller value.  Equal values share a score.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    donors = eligible_gifts(ledger).where("email is not null").groupBy("wdl_client_code", "email").agg(
        F.max("et_created_date").alias("last_date"),
        F.count_distinct("wdl_transaction_id").alias("gifts"),
        money_sum_or_zero("post_refund_amount").alias("dollars"),
    ).checkpoint()
    measures = {
        "last_date": ("recency_score", F.year("last_date")),
        "gifts": ("frequency_score", F.floor(F.col("gifts") / 1000)),
        "dollars": ("money_score", F.floor(F.col("dollars") / 100)),
    }
    scored = donors
    for measure, (score, part) in measures.items():
        bounds = _score_bounds(donors, measure, part)
        scored = scored.join(bounds, F.col("wdl_client_code").eqNullSafe(F.col("client")), "left").drop("client")
        own = F.struct(measure)
        scored = scored.withColumn(score, 1 + sum((F.col(f"{measure}_bounds")[k] < own).cast("int") for k in range(SCORES - 1)))
    return scored.select(*donors.columns, *[score for score, _ in measures.values()])


# ---------------------------------------------------------------- jobs

def committee_donor_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return committee_donor_overlap(current_gifts(staged_from(spark, folder)))


def donor_rfm_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return donor_rfm_segments(ledger_from(spark, folder))

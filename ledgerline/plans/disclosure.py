"""Gifts that a committee must list one by one in its disclosure report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions.times import hour_start
from ledgerline.plans.gifts import current_gift_rows, staged_from
from ledgerline.sources.storage import ensure_checkpoint_dir

#: Dollars a year from one donor to one committee above which gifts are itemized.
ITEMIZED_ABOVE = Decimal("200.00")
DONOR_DETAILS = ["fec_id", "first_name", "last_name", "address", "city", "state", "zip", "occupation", "employer"]


def itemized_contributions(staged: DataFrame, above: Decimal = ITEMIZED_ABOVE) -> DataFrame:
    """Gifts that bring a donor's giving to a committee in a calendar year above ``above`` dollars.

    Each comes with the total it brings the donor to and the donor's details
    from the gift's newest payload.  Refunded gifts and gifts without a date do
    not count.  A donor is an email; a gift without one stands alone.

    Giving is first summed by the hour.  Only gifts of hours that end above
    the limit are then put in order, so donors below it cost one small row and
    no task orders all gifts of a very active donor.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    gifts = current_gift_rows(staged, DONOR_DETAILS).where("post_refund_amount > 0 and et_created_date is not null").select(
        "lineitem_id", "entity_id", "committee_name", "email", *DONOR_DETAILS, "et_created_date", "post_refund_amount", "utc_created_at",
        F.year("et_created_date").alias("year"), hour_start("utc_created_at").alias("hour"),
    ).checkpoint()
    donor = ["entity_id", "email", "year"]
    hours = gifts.where("email is not null").groupBy(*donor, "hour").agg(F.sum("post_refund_amount").cast(S.MONEY_SUM).alias("in_hour"))
    so_far = Window.partitionBy(*donor).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumn("reached", F.sum("in_hour").over(so_far)).where(F.col("reached") > F.lit(above))
    hours = hours.select(*[F.col(c).alias(f"_{c}") for c in (*donor, "hour")], (F.col("reached") - F.col("in_hour")).alias("before"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*donor, "hour")]
    in_order = Window.partitionBy(*donor, "hour").orderBy("utc_created_at", "lineitem_id").rowsBetween(Window.unboundedPreceding, 0)
    known = gifts.where("email is not null").join(hours, same).withColumn("year_to_date", F.col("before") + F.sum("post_refund_amount").over(in_order))
    alone = gifts.where("email is null").withColumn("year_to_date", F.col("post_refund_amount"))
    names = ["lineitem_id", "entity_id", "fec_id", "committee_name", "email", *DONOR_DETAILS[1:], "et_created_date", "post_refund_amount"]
    return (
        known.select(*names, F.col("year_to_date").cast(S.MONEY_SUM))
        .unionByName(alone.select(*names, F.col("year_to_date").cast(S.MONEY_SUM)))
        .where(F.col("year_to_date") > F.lit(above))
    )


# ---------------------------------------------------------------- jobs

def itemized_contributions_job(spark: SparkSession, folder: str) -> DataFrame:
    return itemized_contributions(staged_from(spark, folder))

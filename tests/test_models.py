"""Predictive queries: held-out accuracy and sane outputs."""

from pyspark.sql import functions as F

from ledgerline.plans import models
from ledgerline.plans.attribution import attributed_from
from ledgerline.plans.gifts import current_gifts, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.reports import daily_by_category


def test_channel_classifier_beats_majority_class(spark, sf001):
    attributed = attributed_from(spark, sf001)
    predictions, accuracy = models.channel_text_classifier(attributed)
    labelled = models.labelled_channels(attributed)
    total = labelled.count()
    majority = labelled.groupBy("channel").count().agg(F.max("count")).first()[0] / total
    assert accuracy > majority
    assert predictions.count() == attributed.where("likely_source_type IS NULL").count()


def test_daily_forecast_intervals(spark, sf001):
    out = models.daily_dollars_forecast(daily_by_category(ledger_from(spark, sf001)))
    assert out.where("lower_95 > forecast_dollars OR forecast_dollars > upper_95").count() == 0
    per_client = out.groupBy("wdl_client_code").count().collect()
    assert per_client and all(r["count"] == 30 for r in per_client)


def test_donor_forecast_non_negative(spark, sf001):
    out = models.donor_value_forecast(ledger_from(spark, sf001))
    assert out.count() > 0 and out.where("forecast_12m_dollars < 0").count() == 0


def test_donor_forecast_takes_donors_without_amounts(spark):
    """Made-up donors; one gave only gifts whose amount is missing."""
    days = ["2023-01-05", "2023-03-01", "2024-06-01"]
    rows = [(f"d{i}@example.org", f"t{i}-{day}", "AAA", "One-time", day, None if i == 0 else str(10 * i)) for i in range(6) for day in days]
    ledger = spark.createDataFrame(
        rows, "email string, wdl_transaction_id string, wdl_client_code string, recurring_type string, et_created_date string, post_refund_amount string"
    ).withColumns({"et_created_date": F.to_date("et_created_date"), "post_refund_amount": F.col("post_refund_amount").cast("decimal(20,2)")})
    out = {r.email: r for r in models.donor_value_forecast(ledger).collect()}
    assert len(out) == 6 and out["d0@example.org"].dollars == 0 and out["d0@example.org"].gifts == 3


def test_cancellation_risk_covers_active_plans(spark, sf001):
    gifts = current_gifts(staged_from(spark, sf001)).where("is_recurring = 1 and order_number is not null")
    active = {r[0] for r in gifts.where("is_recurring_cancelled = 0").select("order_number").distinct().collect()}
    rows = models.cancellation_risk_model_job(spark, sf001).where("order_number is not null").collect()
    assert {r.order_number for r in rows} == active and len(rows) == len(active)
    assert all(0 <= r.cancel_probability <= 1 for r in rows)

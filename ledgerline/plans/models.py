"""Predictive queries: plan cancellation risk, donor value, channel text
classification and daily dollar forecasts.

Features are built with DataFrame aggregations over the whole history and
the models are Spark ML estimators, so training is distributed (gradients
are summed across tasks) and scoring is a plain projection over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.plans.attribution import with_client
from ledgerline.plans.gifts import cancellation_state, current_gifts, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.reports import daily_by_category
from ledgerline.sources.storage import ensure_checkpoint_dir
from ledgerline.sources.tables import Inputs

SEED = 7


# ------------------------------------------------------------ cancellation

def plan_features(gifts: DataFrame, client_codes: DataFrame, days_before_end: int = 0) -> DataFrame:
    """One row per recurring plan with what its gifts showed ``days_before_end``
    days before the last gift of all; later gifts and refunds are not seen."""
    end = gifts.agg(F.date_sub(F.max("et_created_date"), days_before_end).alias("_as_of"))
    g = with_client(gifts.where(F.col("is_recurring") == 1), client_codes).crossJoin(F.broadcast(end))
    seen = F.col("et_created_date") <= F.col("_as_of")
    g = g.where(seen if days_before_end else F.coalesce(seen, F.lit(True)))
    refunded = (F.col("is_refunded") == 1) & (F.to_date("utc_refunded_at") <= F.col("_as_of"))
    plans = g.groupBy("order_number").agg(
        F.min(F.coalesce("mapped_client", F.lit(S.UNKNOWN_CLIENT))).alias("wdl_client_code"),
        F.count(F.lit(1)).alias("gifts"),
        F.coalesce(F.max("recurring_gift_seq"), F.lit(0)).alias("max_seq"),
        F.avg(F.coalesce("amount", F.lit(0))).cast("double").alias("avg_amount"),
        F.count(F.when(refunded, 1)).alias("refunded_gifts"),
        F.max(F.when(F.col("recurring_period") == "weekly", 1).otherwise(0)).alias("weekly"),
        F.datediff(F.max("et_created_date"), F.min("et_created_date")).alias("active_days"),
        F.datediff(F.max("_as_of"), F.max("et_created_date")).alias("days_since_last"),
        F.max("_as_of").alias("as_of"),
    )
    return plans.na.fill(0, PLAN_FEATURES)


PLAN_FEATURES = ["gifts", "max_seq", "avg_amount", "refunded_gifts", "weekly", "active_days", "days_since_last"]


def cancellation_risk_model(
    gifts: DataFrame, cancellations: DataFrame, client_codes: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Probability that each active recurring plan is cancelled within ``horizon_days``.

    A logistic regression learns from plans as they stood ``horizon_days``
    before the last gift and were still active, and from whether they were
    cancelled after that.  It then scores the plans active now on what is
    known now.  ``cancellations`` has order_number and cancelled_at.
    """
    ended = cancellations.select("order_number", F.to_date("cancelled_at").alias("_ended"), F.lit(1.0).alias("cancelled"))
    past = plan_features(gifts, client_codes, horizon_days).join(ended, "order_number", "left")
    past = past.where("cancelled is null or _ended > as_of").na.fill(0.0, ["cancelled"])
    now = plan_features(gifts, client_codes).join(ended, "order_number", "left_anti")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PLAN_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="cancelled", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(past).transform(now).select(
        "order_number",
        "wdl_client_code",
        *PLAN_FEATURES,
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


# ------------------------------------------------------------ donor value

def donor_features(rows: DataFrame, as_of: F.Column) -> DataFrame:
    """Recency, frequency and value features per email as of a date that is
    the same on every row (``as_of``).  Gifts without an amount add nothing."""
    at = F.max(as_of)
    return rows.groupBy("email").agg(
        F.datediff(at, F.max("et_created_date")).alias("recency_days"),
        F.count_distinct("wdl_transaction_id").alias("gifts"),
        F.coalesce(F.sum("post_refund_amount").cast("double"), F.lit(0.0)).alias("dollars"),
        F.count_distinct("wdl_client_code").alias("clients"),
        F.count(F.when(F.col("recurring_type").isin("New", "Existing"), 1)).alias("recurring_gifts"),
        F.datediff(at, F.min("et_created_date")).alias("tenure_days"),
    )


DONOR_FEATURES = ["recency_days", "gifts", "dollars", "clients", "recurring_gifts", "tenure_days"]


def donor_value_forecast(ledger: DataFrame) -> DataFrame:
    """Forecast each donor's net giving over the next twelve months.

    A linear model learns next-year dollars from the features a donor had a
    year before the end of the data, then scores every donor's features as
    of the end of the data.  Forecasts are floored at zero.
    """
    rows = ledger.where(F.col("email").isNotNull() & F.col("et_created_date").isNotNull())
    end = rows.agg(F.date_add(F.max("et_created_date"), 1).alias("_end"))
    rows = rows.crossJoin(F.broadcast(end))
    cutoff = F.add_months(F.col("_end"), -12)
    train_x = donor_features(rows.where(F.col("et_created_date") < cutoff), cutoff)
    train_y = rows.where(F.col("et_created_date") >= cutoff).groupBy("email").agg(
        F.sum("post_refund_amount").cast("double").alias("next_year_dollars")
    )
    train = train_x.join(train_y, "email", "left").na.fill(0.0, ["next_year_dollars"])
    assembler = VectorAssembler(inputCols=DONOR_FEATURES, outputCol="features")
    model = Pipeline(
        stages=[assembler, LinearRegression(labelCol="next_year_dollars", featuresCol="features", regParam=0.1)]
    ).fit(train)
    now = donor_features(rows, F.col("_end"))
    scored = model.transform(now)
    return scored.select(
        "email",
        *DONOR_FEATURES,
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("forecast_12m_dollars"),
    )


# ------------------------------------------------------------ channel text

def channel_text(refcode: str = "refcode", form_name: str = "form_name") -> F.Column:
    return F.concat_ws(" ", F.coalesce(F.col(refcode), F.lit("")), F.coalesce(F.col(form_name), F.lit("")))


def channel_text_pipeline() -> Pipeline:
    """Character trigrams of refcode and form name, TF-IDF, multinomial
    logistic regression on the indexed ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, minTokenLength=1),
            NGram(n=3, inputCol="chars", outputCol="trigrams"),
            HashingTF(inputCol="trigrams", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=60, regParam=0.001),
        ]
    )


def labelled_channels(attributed: DataFrame) -> DataFrame:
    """Gifts whose channel came from the literal rules or a manual label
    (finance overrides say nothing about the text and are left out)."""
    return attributed.where(
        F.col("likely_source_type").isNotNull() & (F.col("likely_source_type") != "Finance")
    ).select("wdl_transaction_id", "refcode", "form_name", channel_text().alias("text"),
             F.col("likely_source_type").alias("channel"))


def channel_text_classifier(attributed: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Predict a channel for gifts the rules leave unclassified.

    Returns (predictions, held-out accuracy): the model is scored on a
    ``holdout`` share of the labelled texts, none of which it was trained on.
    A gift without any text gets no channel.
    """
    labelled = labelled_channels(attributed)
    held_out = F.pmod(F.xxhash64("text"), F.lit(1000)) < int(1000 * holdout)
    train, test = labelled.where(~held_out), labelled.where(held_out)
    indexer = StringIndexer(inputCol="channel", outputCol="label", handleInvalid="skip").fit(train)
    model = channel_text_pipeline().fit(indexer.transform(train))
    checked = model.transform(indexer.transform(test))
    accuracy_row = checked.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    accuracy = float(accuracy_row["a"] or 0.0)
    unlabelled = attributed.where(F.col("likely_source_type").isNull()).select(
        "wdl_transaction_id", "refcode", "form_name", channel_text().alias("text")
    )
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_channel", labels=indexer.labelsArray[0])
    return (
        to_name.transform(model.transform(unlabelled)).select(
            "wdl_transaction_id",
            "refcode",
            "form_name",
            F.when(F.trim("text") != "", F.col("predicted_channel")).alias("predicted_channel"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        ),
        accuracy,
    )


# ------------------------------------------------------------ daily forecast

def daily_dollars_forecast(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Next ``horizon`` days of net dollars per client with 95% intervals.

    Seasonal by weekday: over all days from a client's first gift to the last
    day of the report (days without gifts count as 0), the mean and standard
    deviation of dollars per weekday give the forecast and its interval.  All
    clients are forecast from the day after the report's last one.
    """
    per_day = (
        daily.where(F.col("et_created_date").isNotNull())
        .groupBy("wdl_client_code", "et_created_date")
        .agg(F.sum(F.coalesce("dollars_raised", F.lit(0))).cast("double").alias("dollars"))
    )
    end = per_day.agg(F.max("et_created_date").alias("_last"))
    last = per_day.groupBy("wdl_client_code").agg(F.min("et_created_date").alias("_first")).crossJoin(end)
    calendar = last.select(
        "wdl_client_code",
        "_last",
        F.explode(F.sequence("_first", "_last")).alias("et_created_date"),
    )
    history = calendar.join(per_day, ["wdl_client_code", "et_created_date"], "left").na.fill(0.0, ["dollars"])
    by_weekday = history.groupBy("wdl_client_code", F.dayofweek("et_created_date").alias("_dow")).agg(
        F.avg("dollars").alias("_mean"), F.coalesce(F.stddev_samp("dollars"), F.lit(0.0)).alias("_sd")
    )
    future = last.select(
        "wdl_client_code",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("forecast_date"),
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    return future.join(by_weekday, ["wdl_client_code", "_dow"], "left").select(
        "wdl_client_code",
        "forecast_date",
        F.round(F.coalesce("_mean", F.lit(0.0)), 2).alias("forecast_dollars"),
        F.round(F.greatest(F.coalesce("_mean", F.lit(0.0)) - 1.96 * F.coalesce("_sd", F.lit(0.0)), F.lit(0.0)), 2).alias(
            "lower_95"
        ),
        F.round(F.coalesce("_mean", F.lit(0.0)) + 1.96 * F.coalesce("_sd", F.lit(0.0)), 2).alias("upper_95"),
    )


# ---------------------------------------------------------------- jobs

def cancellation_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    staged = staged_from(spark, folder)
    gifts = current_gifts(staged).checkpoint()
    return cancellation_risk_model(gifts, cancellation_state(staged), Inputs(spark, folder).client_codes)


def donor_value_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return donor_value_forecast(ledger_from(spark, folder))


def channel_text_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.plans.attribution import attributed_from

    predictions, _ = channel_text_classifier(attributed_from(spark, folder))
    return predictions


def daily_dollars_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_dollars_forecast(daily_by_category(ledger_from(spark, folder)))

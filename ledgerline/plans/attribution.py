"""Attribution of current gifts: client, transaction id, finance flag, channel.

Three hand-kept lookups drive it: the entity-to-client crosswalk, the
finance team's excluded orders and manual channel labels.  Lookups compare
exactly as stored and are taken as they are: a repeated lookup key repeats
the gift (which the data tests then report), and the client used for the
finance and label lookups is the crosswalk's own, so an unmapped gift (shown
as client ZZZ) never matches a ZZZ lookup row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import classify_source, recurring_type, transaction_id, utc_to_eastern
from ledgerline.functions.codes import FINANCE, is_recurring
from ledgerline.plans.gifts import current_gift_rows, current_gifts, staged_from
from ledgerline.sources.tables import Inputs


def with_client(gifts: DataFrame, client_codes: DataFrame) -> DataFrame:
    """Add ``mapped_client`` (NULL when unmapped) by entity; keeps every gift."""
    codes = (
        client_codes.select("entity_id", F.col("wdl_client_code").alias("mapped_client"))
    )
    return gifts.join(codes, "entity_id", "left")


def gift_client_lookup(gifts: DataFrame, client_codes: DataFrame) -> DataFrame:
    """Each gift with its crosswalk client, ZZZ default and transaction id."""
    return with_client(gifts, client_codes).select(
        "lineitem_id",
        "entity_id",
        "mapped_client",
        F.coalesce("mapped_client", F.lit(S.UNKNOWN_CLIENT)).alias("wdl_client_code"),
        transaction_id("mapped_client", "lineitem_id").alias("wdl_transaction_id"),
    )


def finance_rows(finance_exclusions: DataFrame) -> DataFrame:
    """Finance-team orders that are flagged true (false and NULL drop out)."""
    return finance_exclusions.where(F.col("exclude_from_digital").eqNullSafe(True))


def _label_key(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(""))


def source_category_matches(gifts: DataFrame, client_codes: DataFrame, categories: DataFrame) -> DataFrame:
    """Gifts matched to manual channel labels by client, refcode and form."""
    g = with_client(gifts, client_codes).select(
        "lineitem_id",
        F.col("mapped_client").alias("wdl_client_code"),
        "refcode",
        "form_name",
        _label_key("refcode").alias("_rc"),
        _label_key("form_name").alias("_fm"),
    )
    labels = (
        categories.select(
            "wdl_client_code",
            _label_key("refcode").alias("_rc"),
            _label_key("form_name").alias("_fm"),
            F.col("type").alias("source_type"),
        )
    )
    return g.join(labels, ["wdl_client_code", "_rc", "_fm"], "inner").select(
        "lineitem_id", "wdl_client_code", "refcode", "form_name", "source_type"
    )


def attribute(gifts: DataFrame, client_codes: DataFrame, finance_exclusions: DataFrame, categories: DataFrame) -> DataFrame:
    """Join the three lookups onto current gifts, keeping the raw join columns.

    Left joins throughout: every gift survives, repeated lookup keys fan it
    out.  Spark broadcasts a lookup while its size allows it.
    """
    fin = (
        finance_rows(finance_exclusions).select(
            F.col("wdl_client_code").alias("_fin_client"),
            F.col("order_number").alias("_fin_order"),
            F.lit(True).alias("_finance"),
        )
    )
    labels = (
        categories.select(
            F.col("wdl_client_code").alias("_cat_client"),
            _label_key("refcode").alias("_cat_refcode"),
            _label_key("form_name").alias("_cat_form"),
            F.col("type").alias("_label"),
        )
    )
    g = with_client(gifts, client_codes)
    g = g.join(
        fin, (F.col("mapped_client") == F.col("_fin_client")) & (F.col("order_number") == F.col("_fin_order")), "left"
    )
    g = g.join(
        labels,
        (F.col("mapped_client") == F.col("_cat_client"))
        & (_label_key("refcode") == F.col("_cat_refcode"))
        & (_label_key("form_name") == F.col("_cat_form")),
        "left",
    )
    return g


def attributed_columns(g: DataFrame, *extra: str) -> DataFrame:
    finance = F.coalesce(F.col("_finance"), F.lit(False))
    return g.select(
        F.coalesce("mapped_client", F.lit(S.UNKNOWN_CLIENT)).alias("wdl_client_code"),
        transaction_id("mapped_client", "lineitem_id").alias("wdl_transaction_id"),
        F.col("lineitem_id").alias("transaction_id"),
        "order_number",
        "committee_name",
        "form_managing_entity_committee_name",
        "utc_created_at",
        utc_to_eastern("utc_created_at").alias("et_created_at"),
        "et_created_date",
        "amount",
        "post_refund_amount",
        "email",
        is_recurring("recurring_period").alias("is_recurring"),
        recurring_type("recurring_period", "recurring_gift_seq").alias("recurring_type"),
        "recurring_gift_seq",
        "is_recurring_cancelled",
        "is_refunded",
        F.when(finance, F.lit(FINANCE)).otherwise(F.col("_label")).alias("source_type"),
        F.when(finance, F.lit(FINANCE))
        .otherwise(classify_source("refcode", "form_name", source_type="_label"))
        .alias("likely_source_type"),
        "refcode",
        "form_name",
        finance.alias("is_finance_exclusion"),
        *extra,
    )


def attribute_gifts(
    gifts: DataFrame, client_codes: DataFrame, finance_exclusions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Attributed processor gifts in the ledger's 22 columns."""
    return attributed_columns(attribute(gifts, client_codes, finance_exclusions, categories))


def classify_source_pairs(gifts: DataFrame) -> DataFrame:
    """The channel the literal rules give each distinct (refcode, form) pair."""
    pairs = gifts.select("refcode", "form_name").distinct()
    return pairs.select("refcode", "form_name", classify_source("refcode", "form_name").alias("likely_source_type"))


def finance_excluded_gifts(gifts: DataFrame, client_codes: DataFrame, finance_exclusions: DataFrame) -> DataFrame:
    """Finance orders that match processor gifts and the net dollars they remove.

    Finance rows are counted per key first and gifts are deduplicated per
    key, so neither repeated finance rows nor repeated crosswalk rows inflate
    the dollars.
    """
    fin = finance_rows(finance_exclusions).groupBy("wdl_client_code", "order_number").agg(
        F.count(F.lit(1)).alias("finance_rows")
    )
    g = (
        with_client(gifts, client_codes)
        .where(F.col("mapped_client").isNotNull())
        .select(F.col("mapped_client").alias("wdl_client_code"), "order_number", "lineitem_id", "post_refund_amount")
        .dropDuplicates(["wdl_client_code", "order_number", "lineitem_id"])
    )
    per_key = g.groupBy("wdl_client_code", "order_number").agg(
        F.count_distinct("lineitem_id").alias("gifts"),
        F.sum("post_refund_amount").cast(S.MONEY_SUM).alias("dollars"),
    )
    return fin.join(per_key, ["wdl_client_code", "order_number"], "inner").select(
        "wdl_client_code", "order_number", "finance_rows", "gifts", "dollars"
    )


def unmapped_entities(gifts: DataFrame, client_codes: DataFrame) -> DataFrame:
    """Entities of current gifts missing from the crosswalk, with their totals."""
    codes = (client_codes.select("entity_id").distinct())
    unmapped = gifts.join(codes, "entity_id", "left_anti")
    return unmapped.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("post_refund_amount").cast(S.MONEY_SUM).alias("dollars"),
        F.min("et_created_date").alias("first_date"),
        F.max("et_created_date").alias("last_date"),
    )


def transaction_identity(lookup: DataFrame) -> DataFrame:
    """Per transaction id: distinct gifts and rows carrying it."""
    return (
        lookup.where(F.col("wdl_transaction_id").isNotNull())
        .groupBy("wdl_transaction_id")
        .agg(F.count_distinct("lineitem_id").alias("gifts"), F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- jobs

def attributed_from(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    gifts = current_gifts(stage_payloads_of(inputs))
    return attribute_gifts(gifts, inputs.client_codes, inputs.finance_exclusions, inputs.source_categories)


def stage_payloads_of(inputs: Inputs) -> DataFrame:
    from ledgerline.plans.staging import stage_payloads

    return stage_payloads(inputs.payloads)


def attribute_gifts_job(spark: SparkSession, folder: str) -> DataFrame:
    return attributed_from(spark, folder)


def gift_client_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return gift_client_lookup(current_gifts(stage_payloads_of(inputs)), inputs.client_codes)


def transaction_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return transaction_identity(gift_client_lookup(current_gifts(stage_payloads_of(inputs)), inputs.client_codes))


def source_category_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    gifts = current_gifts(stage_payloads_of(inputs))
    return source_category_matches(gifts, inputs.client_codes, inputs.source_categories)


def classify_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify_source_pairs(current_gifts(staged_from(spark, folder)))


def finance_excluded_gifts_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    gifts = current_gifts(stage_payloads_of(inputs))
    return finance_excluded_gifts(gifts, inputs.client_codes, inputs.finance_exclusions)


def unmapped_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return unmapped_entities(current_gifts(stage_payloads_of(inputs)), inputs.client_codes)


def ab_test_gifts(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed gifts with the A/B test fields of their winning payload."""
    inputs = Inputs(spark, folder)
    gifts = current_gift_rows(stage_payloads_of(inputs), extra_carry=["ab_test_name", "ab_test_variation"])
    g = attribute(gifts, inputs.client_codes, inputs.finance_exclusions, inputs.source_categories)
    return attributed_columns(g, "ab_test_name", "ab_test_variation")

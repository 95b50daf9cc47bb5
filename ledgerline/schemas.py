"""Declared schemas, column maps and accepted values of the donation workload.

Every input is read with one of these schemas instead of letting Spark infer
one, so a drifting file fails loudly at the scan rather than deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)
MONEY_SUM = T.DecimalType(30, 2)

# Raw webhook payload log: one row per delivered payload, names as the
# processor flattens them.  (name, type) in file order.
RAW_PAYLOAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("lineitems_lineitem_id", T.LongType()),
    ("lineitems_committee_name", T.StringType()),
    ("contribution_order_number", T.StringType()),
    ("lineitems_paid_at", T.StringType()),
    ("lineitems_entity_id", T.LongType()),
    ("lineitems_fec_id", T.StringType()),
    ("contribution_status", T.StringType()),
    ("lineitems_amount", T.StringType()),
    ("donor_firstname", T.StringType()),
    ("donor_lastname", T.StringType()),
    ("donor_email", T.StringType()),
    ("donor_phone", T.StringType()),
    ("donor_addr1", T.StringType()),
    ("donor_city", T.StringType()),
    ("donor_state", T.StringType()),
    ("donor_zip", T.StringType()),
    ("donor_country", T.StringType()),
    ("donor_employer_data_occupation", T.StringType()),
    ("donor_employer_data_employer", T.StringType()),
    ("donor_employer_data_employer_addr1", T.StringType()),
    ("donor_employer_data_employer_city", T.StringType()),
    ("donor_employer_data_employer_state", T.StringType()),
    ("donor_employer_data_employer_country", T.StringType()),
    ("lineitems_sequence", T.IntegerType()),
    ("contribution_recurring_period", T.StringType()),
    ("contribution_recurring_duration", T.StringType()),
    ("contribution_weekly_recurring_sunset", T.StringType()),
    ("contribution_recurring_type", T.StringType()),
    ("contribution_recur_pledged", T.IntegerType()),
    ("contribution_recur_completed", T.IntegerType()),
    ("contribution_cancelled_at", T.StringType()),
    ("lineitems_disbursed_at", T.StringType()),
    ("lineitems_recovered_at", T.StringType()),
    ("lineitems_refunded_at", T.StringType()),
    ("contribution_refcodes_refcode", T.StringType()),
    ("contribution_refcodes_refcode2", T.StringType()),
    ("contribution_refcodes_refcode_email_referrer", T.StringType()),
    ("contribution_contribution_form", T.StringType()),
    ("form_kind", T.StringType()),
    ("form_name", T.StringType()),
    ("form_managing_entity_committee_name", T.StringType()),
    ("form_managing_entity_name", T.StringType()),
    ("file_name", T.StringType()),
    ("form_owner_email", T.StringType()),
    ("key", T.StringType()),
    ("contribution_ab_test_name", T.StringType()),
    ("contribution_ab_test_variation", T.StringType()),
    ("contribution_created_at", T.StringType()),
    ("contribution_custom_fields", T.StringType()),
    ("contribution_credit_card_expiration", T.StringType()),
    ("contribution_smart_boost_amount", T.StringType()),
    ("contribution_is_paypal", T.BooleanType()),
    ("contribution_is_mobile", T.BooleanType()),
    ("contribution_is_express", T.BooleanType()),
    ("donor_is_eligible_for_express_lane", T.BooleanType()),
    ("contribution_with_express_lane", T.BooleanType()),
    ("contribution_express_signup", T.BooleanType()),
    ("contribution_unique_identifier", T.StringType()),
    ("contribution_thanks_url", T.StringType()),
    ("contribution_text_message_option", T.StringType()),
    ("contribution_gift_declined", T.BooleanType()),
    ("contribution_gift_identifier", T.StringType()),
    ("contribution_shipping_name", T.StringType()),
    ("contribution_shipping_addr1", T.StringType()),
    ("contribution_shipping_city", T.StringType()),
    ("contribution_shipping_state", T.StringType()),
    ("contribution_shipping_zip", T.StringType()),
    ("contribution_shipping_country", T.StringType()),
    ("payload_type", T.StringType()),
    ("payload_hour", T.IntegerType()),
    ("payload_day", T.IntegerType()),
    ("payload_month", T.IntegerType()),
    ("payload_year", T.IntegerType()),
    ("payload_entity_id", T.LongType()),
    ("batch_file_name", T.StringType()),
    ("bucket", T.StringType()),
    ("utc_requested_at", T.StringType()),
]
RAW_PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_PAYLOAD_COLUMNS])

# The seven ISO-8601 time texts of a payload.
RAW_TIME_COLUMNS = [
    "lineitems_paid_at",
    "contribution_created_at",
    "contribution_cancelled_at",
    "lineitems_disbursed_at",
    "lineitems_recovered_at",
    "lineitems_refunded_at",
    "utc_requested_at",
]
RAW_MONEY_COLUMNS = ["lineitems_amount", "contribution_smart_boost_amount"]

# Raw payload name -> staged business name, in staged column order.  The
# cleaning rule applied on the way is named in STAGED_CLEANING below.
STAGED_NAMES: list[tuple[str, str]] = [
    ("lineitems_lineitem_id", "lineitem_id"),
    ("lineitems_committee_name", "committee_name"),
    ("contribution_order_number", "order_number"),
    ("lineitems_paid_at", "utc_created_at"),
    # utc_modified_at is derived here (latest of paid, refunded, cancelled)
    ("lineitems_entity_id", "entity_id"),
    ("lineitems_fec_id", "fec_id"),
    ("contribution_status", "status"),
    ("lineitems_amount", "amount"),
    ("donor_firstname", "first_name"),
    ("donor_lastname", "last_name"),
    ("donor_email", "email"),
    ("donor_phone", "phone"),
    ("donor_addr1", "address"),
    ("donor_city", "city"),
    ("donor_state", "state"),
    ("donor_zip", "zip"),
    ("donor_country", "country"),
    ("donor_employer_data_occupation", "occupation"),
    ("donor_employer_data_employer", "employer"),
    ("donor_employer_data_employer_addr1", "employer_address"),
    ("donor_employer_data_employer_city", "employer_city"),
    ("donor_employer_data_employer_state", "employer_state"),
    ("donor_employer_data_employer_country", "employer_country"),
    ("lineitems_sequence", "recurring_gift_seq"),
    ("contribution_recurring_period", "recurring_period"),
    ("contribution_recurring_duration", "recurring_duration"),
    ("contribution_weekly_recurring_sunset", "weekly_recurring_end_date"),
    ("contribution_recurring_type", "recurring_type"),
    ("contribution_recur_pledged", "recurring_pledged_count"),
    ("contribution_recur_completed", "recurring_completed_count"),
    ("contribution_cancelled_at", "utc_cancelled_at"),
    ("lineitems_disbursed_at", "utc_disbursed_at"),
    ("lineitems_recovered_at", "utc_recovered_at"),
    ("lineitems_refunded_at", "utc_refunded_at"),
    ("contribution_refcodes_refcode", "refcode"),
    ("contribution_refcodes_refcode2", "refcode2"),
    ("contribution_refcodes_refcode_email_referrer", "email_referral_refcode"),
    ("contribution_contribution_form", "contribution_form"),
    ("form_kind", "form_kind"),
    ("form_name", "form_name"),
    ("form_managing_entity_committee_name", "form_managing_entity_committee_name"),
    ("form_managing_entity_name", "form_managing_entity_name"),
    ("file_name", "file_name"),
    ("form_owner_email", "form_owner_email"),
    ("key", "key"),
    ("contribution_ab_test_name", "ab_test_name"),
    ("contribution_ab_test_variation", "ab_test_variation"),
    ("contribution_created_at", "utc_initial_contribution_created_at"),
    ("contribution_custom_fields", "contribution_custom_fields"),
    ("contribution_credit_card_expiration", "credit_card_expiration"),
    ("contribution_smart_boost_amount", "smart_boost_upsell_amount"),
    ("contribution_is_paypal", "is_paypal"),
    ("contribution_is_mobile", "is_mobile"),
    ("contribution_is_express", "is_express_donor"),
    ("donor_is_eligible_for_express_lane", "is_express_eligible_donor"),
    ("contribution_with_express_lane", "is_express_lane_donation"),
    ("contribution_express_signup", "is_express_signup"),
    ("contribution_unique_identifier", "unique_identifier"),
    ("contribution_thanks_url", "thanks_url"),
    ("contribution_text_message_option", "text_message_opt_in"),
    ("contribution_gift_declined", "gift_declined"),
    ("contribution_gift_identifier", "gift_identifier"),
    ("contribution_shipping_name", "shipping_name"),
    ("contribution_shipping_addr1", "shipping_address"),
    ("contribution_shipping_city", "shipping_city"),
    ("contribution_shipping_state", "shipping_state"),
    ("contribution_shipping_zip", "shipping_zip"),
    ("contribution_shipping_country", "shipping_country"),
    ("payload_type", "payload_type"),
    ("payload_hour", "payload_hour"),
    ("payload_day", "payload_day"),
    ("payload_month", "payload_month"),
    ("payload_year", "payload_year"),
    ("payload_entity_id", "payload_entity_id"),
    ("batch_file_name", "batch_file_name"),
    ("bucket", "bucket"),
    ("utc_requested_at", "utc_requested_at"),
]

# Cleaning applied while staging, by staged name.
STAGED_CLEANING: dict[str, str] = {
    "utc_created_at": "time",
    "utc_cancelled_at": "time",
    "utc_disbursed_at": "time",
    "utc_recovered_at": "time",
    "utc_refunded_at": "time",
    "utc_initial_contribution_created_at": "time",
    "utc_requested_at": "time",
    "amount": "money",
    "smart_boost_upsell_amount": "money",
    "email": "email",
    "phone": "phone",
    "refcode": "code",
    "refcode2": "code",
    "form_name": "code",
}

CLIENT_CODES_SCHEMA = T.StructType(
    [T.StructField("entity_id", T.LongType()), T.StructField("wdl_client_code", T.StringType())]
)
SOURCE_CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("wdl_client_code", T.StringType()),
        T.StructField("refcode", T.StringType()),
        T.StructField("form_name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
FINANCE_EXCLUSIONS_SCHEMA = T.StructType(
    [
        T.StructField("wdl_client_code", T.StringType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("exclude_from_digital", T.BooleanType()),
    ]
)
DONOR_CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("utc_updated_at", T.TimestampNTZType()),
    ]
)

RELATIONS_SCHEMA = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
    ]
)

# Storefront order export as prepared upstream (current layout).
STORE_ORDER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("wdl_client_code", T.StringType()),
    ("wdl_transaction_id", T.StringType()),
    ("order_id", T.LongType()),
    ("order_number", T.StringType()),
    ("utc_created_at", T.TimestampNTZType()),
    ("et_created_at", T.TimestampNTZType()),
    ("et_created_year", T.IntegerType()),
    ("et_created_month", T.IntegerType()),
    ("et_created_month_trunc", T.DateType()),
    ("utc_updated_at", T.TimestampNTZType()),
    ("et_updated_at", T.TimestampNTZType()),
    ("total_amount", MONEY),
    ("post_refund_total_amount", MONEY),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email_address", T.StringType()),
    ("phone_number", T.StringType()),
    ("address_line_1", T.StringType()),
    ("city", T.StringType()),
    ("state_code", T.StringType()),
    ("zip_code", T.StringType()),
    ("country_code", T.StringType()),
    ("is_refunded", T.BooleanType()),
    ("source_type", T.StringType()),
    ("likely_source_type", T.StringType()),
    ("refcode", T.StringType()),
    ("form_name", T.StringType()),
]
STORE_ORDER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STORE_ORDER_COLUMNS])

# Older client schemas: no refcode, a numeric order number, other column order.
LEGACY_STORE_ORDER_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType() if n == "order_number" else t)
        for n, t in STORE_ORDER_COLUMNS
        if n != "refcode"
    ]
)

# The cross-platform donation ledger, one row per transaction, in order.
LEDGER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("wdl_client_code", T.StringType()),
    ("wdl_transaction_id", T.StringType()),
    ("transaction_id", T.LongType()),
    ("order_number", T.StringType()),
    ("committee_name", T.StringType()),
    ("form_managing_entity_committee_name", T.StringType()),
    ("utc_created_at", T.TimestampNTZType()),
    ("et_created_at", T.TimestampNTZType()),
    ("et_created_date", T.DateType()),
    ("amount", MONEY),
    ("post_refund_amount", MONEY),
    ("email", T.StringType()),
    ("is_recurring", T.BooleanType()),
    ("recurring_type", T.StringType()),
    ("recurring_gift_seq", T.IntegerType()),
    ("is_recurring_cancelled", T.IntegerType()),
    ("is_refunded", T.IntegerType()),
    ("source_type", T.StringType()),
    ("likely_source_type", T.StringType()),
    ("refcode", T.StringType()),
    ("form_name", T.StringType()),
    ("is_finance_exclusion", T.BooleanType()),
]
LEDGER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LEDGER_COLUMNS])
LEDGER_NAMES = [n for n, _ in LEDGER_COLUMNS]

# One current row per gift.
CURRENT_GIFT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("lineitem_id", T.LongType()),
    ("order_number", T.StringType()),
    ("entity_id", T.LongType()),
    ("committee_name", T.StringType()),
    ("payload_type", T.StringType()),
    ("recurring_period", T.StringType()),
    ("recurring_gift_seq", T.IntegerType()),
    ("form_managing_entity_committee_name", T.StringType()),
    ("refcode", T.StringType()),
    ("form_name", T.StringType()),
    ("email", T.StringType()),
    ("amount", MONEY),
    ("utc_created_at", T.TimestampNTZType()),
    ("et_created_date", T.DateType()),
    ("is_refunded", T.IntegerType()),
    ("utc_refunded_at", T.TimestampNTZType()),
    ("is_recurring_cancelled", T.IntegerType()),
    ("is_recurring", T.IntegerType()),
    ("post_refund_amount", MONEY),
]
CURRENT_GIFT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CURRENT_GIFT_COLUMNS])
CURRENT_GIFT_NAMES = [n for n, _ in CURRENT_GIFT_COLUMNS]

# Accepted values the project declares for the ledger.
RECURRING_TYPES = ["New", "Existing", "One-time"]
CHANNELS = [
    "Email",
    "Ads",
    "Texting - P2P Rental",
    "Texting - Owned P2P",
    "Texting - Broadcast",
    "Social",
    "Website",
    "ActBlue Donor Dashboard",
    "Finance",
]

# Client code given to gifts whose entity has no crosswalk row.
UNKNOWN_CLIENT = "ZZZ"
# Transaction id prefix of processor gifts.
PROCESSOR_PREFIX = "actblue-"

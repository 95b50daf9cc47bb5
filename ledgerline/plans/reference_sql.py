"""Plain-SQL statements of what the core queries return, for cross-checks.

Each constant is a self-contained query over the input tables (registered
as views under their table names) written for DuckDB, independently of the
Spark plans: windows instead of aggregates, joins instead of
pre-aggregation, integer-cent rounding.  The tests run them next to the
Spark jobs and compare results row for row.
"""

from __future__ import annotations

# Text -> UTC wall time; offsets honoured, no offset means UTC.
_TS = (
    "(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')"
    " THEN CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$')"
    " THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ))"
    " ELSE try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END END)"
)
_MONEY = (
    "(CASE WHEN regexp_full_match(trim(replace({c}, ',', '')), '[+-]?(\\d+(\\.\\d{{0,2}})?|\\.\\d{{1,2}})')"
    " THEN try_cast(trim(replace({c}, ',', '')) AS DECIMAL(20,2)) END)"
)
_EMAIL = (
    "(CASE WHEN regexp_full_match(lower(trim({c})), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN lower(trim({c})) END)"
)
_ET = "timezone('America/New_York', timezone('UTC', {c}))"


def _ts(c: str) -> str:
    return _TS.format(c=c)


def _channel(field: str) -> str:
    x = f"replace(lower({field}), '_', '-')"
    return (
        f"WHEN {x} LIKE 'em%' THEN 'Email' "
        f"WHEN {x} LIKE 'ads%' THEN 'Ads' "
        f"WHEN {x} LIKE '%p2p%' AND {x} LIKE '%-rental-%' THEN 'Texting - P2P Rental' "
        f"WHEN {x} LIKE '%p2p%' THEN 'Texting - Owned P2P' "
        f"WHEN {x} LIKE '%sms%' THEN 'Texting - Broadcast' "
        f"WHEN {x} = 'social' THEN 'Social' "
        f"WHEN {x} LIKE '%web%' THEN 'Website' "
    )


_STAGED = f"""
staged AS (
  SELECT
    lineitems_lineitem_id AS lineitem_id,
    contribution_order_number AS order_number,
    lineitems_entity_id AS entity_id,
    lineitems_committee_name AS committee_name,
    payload_type,
    contribution_recurring_period AS recurring_period,
    lineitems_sequence AS recurring_gift_seq,
    form_managing_entity_committee_name,
    lower(trim(contribution_refcodes_refcode)) AS refcode,
    lower(trim(form_name)) AS form_name,
    {_EMAIL.format(c='donor_email')} AS email,
    {_MONEY.format(c='lineitems_amount')} AS amount,
    {_ts('lineitems_paid_at')} AS utc_created_at,
    {_ts('lineitems_refunded_at')} AS utc_refunded_at,
    {_ts('contribution_cancelled_at')} AS utc_cancelled_at,
    {_ts('utc_requested_at')} AS utc_requested_at,
    key
  FROM donation_payloads
),
versions AS (
  SELECT *, greatest(utc_created_at, utc_refunded_at, utc_cancelled_at) AS utc_modified_at FROM staged
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY lineitem_id
    ORDER BY utc_modified_at DESC NULLS FIRST, utc_requested_at DESC NULLS FIRST, key DESC NULLS LAST,
      order_number DESC NULLS LAST, entity_id DESC NULLS LAST, committee_name DESC NULLS LAST,
      payload_type DESC NULLS LAST, recurring_period DESC NULLS LAST, recurring_gift_seq DESC NULLS LAST,
      form_managing_entity_committee_name DESC NULLS LAST, refcode DESC NULLS LAST, form_name DESC NULLS LAST,
      email DESC NULLS LAST, amount DESC NULLS LAST, utc_created_at DESC NULLS LAST, utc_refunded_at DESC NULLS LAST
  ) AS rn
  FROM versions
),
refunds AS (
  SELECT lineitem_id, max(utc_refunded_at) AS latest_refund_at
  FROM versions WHERE payload_type = 'refunds' AND lineitem_id IS NOT NULL GROUP BY lineitem_id
),
cancelled AS (
  SELECT DISTINCT order_number FROM versions WHERE payload_type = 'cancellations'
),
gifts AS (
  SELECT
    r.lineitem_id, r.order_number, r.entity_id, r.committee_name, r.payload_type, r.recurring_period,
    r.recurring_gift_seq, r.form_managing_entity_committee_name, r.refcode, r.form_name, r.email, r.amount,
    r.utc_created_at,
    CAST({_ET.format(c='r.utc_created_at')} AS DATE) AS et_created_date,
    CASE WHEN f.lineitem_id IS NOT NULL THEN 1 ELSE 0 END AS is_refunded,
    coalesce(r.utc_refunded_at, f.latest_refund_at) AS utc_refunded_at,
    CASE WHEN c.order_number IS NOT NULL THEN 1 ELSE 0 END AS is_recurring_cancelled,
    CASE WHEN r.recurring_period IS NOT NULL AND r.recurring_period <> 'once' THEN 1 ELSE 0 END AS is_recurring,
    CASE WHEN f.lineitem_id IS NOT NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE r.amount END AS post_refund_amount
  FROM ranked r
  LEFT JOIN refunds f ON f.lineitem_id = r.lineitem_id
  LEFT JOIN cancelled c ON c.order_number = r.order_number
  WHERE r.rn = 1
)"""

CURRENT_GIFTS_SQL = f"WITH {_STAGED}\nSELECT * FROM gifts"

_ATTRIBUTED = f"""{_STAGED},
attributed AS (
  SELECT
    coalesce(c.wdl_client_code, 'ZZZ') AS wdl_client_code,
    'actblue-' || lower(coalesce(c.wdl_client_code, 'ZZZ')) || '-' || CAST(g.lineitem_id AS VARCHAR) AS wdl_transaction_id,
    g.lineitem_id AS transaction_id,
    g.order_number, g.committee_name, g.form_managing_entity_committee_name, g.utc_created_at,
    {_ET.format(c='g.utc_created_at')} AS et_created_at,
    g.et_created_date, g.amount, g.post_refund_amount, g.email,
    g.is_recurring = 1 AS is_recurring,
    CASE WHEN g.is_recurring = 1 AND g.recurring_gift_seq = 0 THEN 'New'
         WHEN g.is_recurring = 1 THEN 'Existing' ELSE 'One-time' END AS recurring_type,
    g.recurring_gift_seq, g.is_recurring_cancelled, g.is_refunded,
    CASE WHEN f.hit THEN 'Finance' ELSE s.type END AS source_type,
    CASE WHEN f.hit THEN 'Finance'
         WHEN s.type IS NOT NULL THEN s.type
         {_channel('g.refcode')}
         {_channel('g.form_name')}
         WHEN lower(g.form_name) = 'actblue express donor dashboard contribution' THEN 'ActBlue Donor Dashboard'
    END AS likely_source_type,
    g.refcode, g.form_name,
    coalesce(f.hit, FALSE) AS is_finance_exclusion
  FROM gifts g
  LEFT JOIN entity_client_codes c ON c.entity_id = g.entity_id
  LEFT JOIN (
    SELECT wdl_client_code, order_number, TRUE AS hit FROM finance_exclusions WHERE exclude_from_digital IS TRUE
  ) f ON f.wdl_client_code = c.wdl_client_code AND f.order_number = g.order_number
  LEFT JOIN source_categories s
    ON s.wdl_client_code = c.wdl_client_code
   AND coalesce(s.refcode, '') = coalesce(g.refcode, '')
   AND coalesce(s.form_name, '') = coalesce(g.form_name, '')
)"""

ATTRIBUTE_GIFTS_SQL = f"WITH {_ATTRIBUTED}\nSELECT * FROM attributed"

_STORE_COLUMNS = """
    wdl_client_code, wdl_transaction_id, order_id AS transaction_id, CAST(order_number AS VARCHAR) AS order_number,
    CAST(NULL AS VARCHAR) AS committee_name, CAST(NULL AS VARCHAR) AS form_managing_entity_committee_name,
    utc_created_at, et_created_at, CAST(et_created_at AS DATE) AS et_created_date,
    total_amount AS amount, post_refund_total_amount AS post_refund_amount, email_address AS email,
    FALSE AS is_recurring, 'One-time' AS recurring_type, 0 AS recurring_gift_seq,
    CAST(NULL AS INTEGER) AS is_recurring_cancelled, CAST(is_refunded AS INTEGER) AS is_refunded,
    source_type, likely_source_type, {refcode} AS refcode, form_name, FALSE AS is_finance_exclusion"""

_LEDGER = f"""{_ATTRIBUTED},
ledger AS (
  SELECT * FROM attributed
  UNION ALL SELECT {_STORE_COLUMNS.format(refcode='refcode')} FROM shop_orders
  UNION ALL SELECT {_STORE_COLUMNS.format(refcode='CAST(NULL AS VARCHAR)')} FROM shop_orders_legacy
)"""

DONATION_LEDGER_SQL = f"WITH {_LEDGER}\nSELECT * FROM ledger"

DAILY_BY_CATEGORY_SQL = f"""WITH {_LEDGER}
SELECT
  wdl_client_code, et_created_date, coalesce(likely_source_type, 'None') AS likely_source_type,
  form_managing_entity_committee_name, committee_name, coalesce(recurring_type, 'None') AS recurring,
  CAST(sum(post_refund_amount) AS DECIMAL(30,2)) AS dollars_raised,
  count(DISTINCT wdl_transaction_id) AS number_of_donations
FROM ledger
GROUP BY 1, 2, 3, 4, 5, 6"""

# Half-away-from-zero rounding in integer units, for non-negative sums.
_ROUND_CENTS = "CAST((2 * CAST({num} * 100 AS HUGEINT) + {den}) // (2 * {den}) AS DECIMAL(20,0)) / 100"

DAILY_DONOR_METRICS_SQL = f"""WITH {_LEDGER},
eligible AS (
  SELECT *, min(et_created_date) OVER (PARTITION BY email) AS first_date
  FROM ledger
  WHERE is_finance_exclusion = FALSE AND post_refund_amount > 0 AND likely_source_type IS NOT NULL
),
agg AS (
  SELECT
    wdl_client_code, et_created_date, likely_source_type, committee_name,
    count(DISTINCT wdl_transaction_id) AS number_of_donations,
    sum(post_refund_amount) AS dollars_raised,
    count(DISTINCT email) AS unique_donors,
    count(DISTINCT CASE WHEN first_date = et_created_date THEN email END) AS new_donors,
    count(DISTINCT CASE WHEN recurring_type = 'New' THEN email END) AS new_recurring_donors,
    sum(CASE WHEN recurring_type <> 'One-time' THEN post_refund_amount END) AS rec_dollars,
    count(DISTINCT CASE WHEN recurring_type <> 'One-time' THEN wdl_transaction_id END) AS rec_txn,
    sum(CASE WHEN recurring_type <> 'One-time' THEN recurring_gift_seq END) AS rec_seq_sum,
    count(CASE WHEN recurring_type <> 'One-time' THEN recurring_gift_seq END) AS rec_seq_n,
    sum(CASE WHEN is_recurring_cancelled = 1 THEN recurring_gift_seq END) AS can_seq_sum,
    count(CASE WHEN is_recurring_cancelled = 1 THEN recurring_gift_seq END) AS can_seq_n
  FROM eligible
  GROUP BY 1, 2, 3, 4
)
SELECT
  wdl_client_code, et_created_date, likely_source_type, committee_name, number_of_donations,
  CAST(dollars_raised AS DECIMAL(30,2)) AS dollars_raised,
  CASE WHEN number_of_donations > 0 THEN CAST({_ROUND_CENTS.format(num='dollars_raised', den='number_of_donations')} AS DECIMAL(20,2)) END
    AS avg_donation_size,
  unique_donors, new_donors, new_recurring_donors,
  CASE WHEN rec_txn > 0 THEN CAST({_ROUND_CENTS.format(num='rec_dollars', den='rec_txn')} AS DECIMAL(20,2)) END
    AS avg_recurring_donation_size,
  CASE WHEN rec_seq_n > 0 THEN CAST(CAST((20 * rec_seq_sum + rec_seq_n) // (2 * rec_seq_n) AS DECIMAL(20,0)) / 10 AS DECIMAL(11,1)) END
    AS avg_recurring_sequence_length,
  CASE WHEN can_seq_n > 0 THEN CAST(CAST((20 * can_seq_sum + can_seq_n) // (2 * can_seq_n) AS DECIMAL(20,0)) / 10 AS DECIMAL(11,1)) END
    AS avg_sequence_at_cancellation
FROM agg"""

PARSE_MONEY_SQL = f"""
SELECT raw_text, {_MONEY.format(c='raw_text')} AS amount, {_MONEY.format(c='raw_text')} IS NOT NULL AS valid
FROM (
  SELECT DISTINCT lineitems_amount AS raw_text FROM donation_payloads WHERE lineitems_amount IS NOT NULL
  UNION SELECT DISTINCT contribution_smart_boost_amount FROM donation_payloads
  WHERE contribution_smart_boost_amount IS NOT NULL
)"""

CLEAN_EMAILS_SQL = f"""
SELECT raw_email, {_EMAIL.format(c='raw_email')} AS email
FROM (SELECT DISTINCT donor_email AS raw_email FROM donation_payloads WHERE donor_email IS NOT NULL)"""

CLEAN_PHONES_SQL = """
SELECT raw_phone,
  CASE WHEN length(d2) = 10 THEN d2 END AS phone
FROM (
  SELECT raw_phone, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS d2
  FROM (
    SELECT raw_phone, regexp_replace(raw_phone, '[^0-9]', '', 'g') AS d
    FROM (SELECT DISTINCT donor_phone AS raw_phone FROM donation_payloads WHERE donor_phone IS NOT NULL)
  )
)"""

_TIME_COLUMNS = [
    "lineitems_paid_at",
    "contribution_created_at",
    "contribution_cancelled_at",
    "lineitems_disbursed_at",
    "lineitems_recovered_at",
    "lineitems_refunded_at",
    "utc_requested_at",
]

PARSE_PAYLOAD_TIMES_SQL = (
    f"SELECT raw_text, {_ts('raw_text')} AS utc_time, {_ts('raw_text')} IS NOT NULL AS valid FROM ("
    + " UNION ".join(f"SELECT {c} AS raw_text FROM donation_payloads WHERE {c} IS NOT NULL" for c in _TIME_COLUMNS)
    + ")"
)

DISCOVER_STORE_TABLES_SQL = """
SELECT DISTINCT table_schema, table_name
FROM warehouse_relations
WHERE table_schema ILIKE 'dbt_%'
  AND table_schema NOT LIKE '%_dev%'
  AND table_name ILIKE 'precore_shopify__orders_v2'"""

NORMALIZE_CODES_SQL = """
SELECT field, raw_value, lower(trim(raw_value)) AS clean_value FROM (
  SELECT DISTINCT 'refcode' AS field, contribution_refcodes_refcode AS raw_value FROM donation_payloads
  UNION SELECT DISTINCT 'refcode2', contribution_refcodes_refcode2 FROM donation_payloads
  UNION SELECT DISTINCT 'form_name', form_name FROM donation_payloads
) WHERE raw_value IS NOT NULL"""

CANCELLATION_STATE_SQL = f"""
SELECT
  contribution_order_number AS order_number,
  count(*) FILTER (WHERE payload_type = 'cancellations') AS cancellation_payloads,
  max({_ts('contribution_cancelled_at')}) FILTER (WHERE payload_type = 'cancellations') AS cancelled_at,
  max(contribution_recur_pledged) FILTER (WHERE payload_type = 'cancellations') AS pledged,
  max(contribution_recur_completed) FILTER (WHERE payload_type = 'cancellations') AS completed,
  count(DISTINCT lineitems_lineitem_id) AS gifts
FROM donation_payloads
WHERE contribution_order_number IS NOT NULL
GROUP BY contribution_order_number
HAVING count(*) FILTER (WHERE payload_type = 'cancellations') > 0"""

# Query name -> the statement above that states its result.
BY_QUERY = {
    "current_gifts": CURRENT_GIFTS_SQL,
    "attribute_gifts": ATTRIBUTE_GIFTS_SQL,
    "donation_ledger": DONATION_LEDGER_SQL,
    "daily_by_category": DAILY_BY_CATEGORY_SQL,
    "daily_donor_metrics": DAILY_DONOR_METRICS_SQL,
    "parse_money": PARSE_MONEY_SQL,
    "clean_emails": CLEAN_EMAILS_SQL,
    "clean_phones": CLEAN_PHONES_SQL,
    "parse_payload_times": PARSE_PAYLOAD_TIMES_SQL,
    "discover_store_tables": DISCOVER_STORE_TABLES_SQL,
    "normalize_codes": NORMALIZE_CODES_SQL,
    "cancellation_state": CANCELLATION_STATE_SQL,
}

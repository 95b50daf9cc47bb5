"""ledgerline: donation reporting on Spark.

Raw donation-processor webhooks, hand-kept lookups and storefront orders
become one current row per gift, a cross-platform ledger, daily revenue and
donor reports, dashboard queries and data-quality checks, all written as
DataFrame functions over Spark's own operators.
"""

__version__ = "0.1.0"

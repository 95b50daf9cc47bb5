"""Incremental maintenance of the current-gift table.

The current gift of a line item is a per-key combination that is
associative, commutative and idempotent: the newest version wins (a max
over the version rank), a refund ever seen stays seen (a max over a flag),
the latest refund time is a max, and a cancelled order stays cancelled (a
set union).  So a batch of payloads can be merged into the stored state in
any grouping or order, and merging the same batch twice changes nothing.

State kept between batches, both in hash buckets:

* gifts: one row per line item with the winning payload (as a struct whose
  leading fields are the version rank) and the refund flag and time;
* cancelled orders, so that a cancellation flags all gifts of its plan, those
  that came before it and those still to come.

A batch writes only to the buckets its rows fall into, and rewrites a stored row
only when that much has arrived again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import eastern_date
from ledgerline.functions.codes import is_recurring
from ledgerline.operators.versions import version_rank_fields
from ledgerline.plans.gifts import CANCELLATIONS, CURRENT_CARRY, REFUNDS
from ledgerline.plans.staging import stage_payloads
from ledgerline.streaming.buckets import BUCKETS, BucketedTable, Merge


def winner_struct() -> Column:
    """A payload led by its version rank, so that the largest is the newest version."""
    carry = [F.col(c).alias(c) for c in CURRENT_CARRY]
    return F.struct(*version_rank_fields(), F.col("key").alias("_tie_0"), *carry)


def batch_state(staged: DataFrame) -> DataFrame:
    """Fold one batch of staged payloads to one state row per line item, and one more for each order the item cancels.

    ``_cancels`` leads the keys, so that rows come sorted by it and can be stored apart without another sort.
    """
    is_refund = F.col("payload_type") == REFUNDS
    cancelled = F.when(F.col("payload_type") == CANCELLATIONS, F.col("order_number"))
    return staged.groupBy(cancelled.isNotNull().alias("_cancels"), "lineitem_id", cancelled.alias("_cancelled_order")).agg(
        F.max(winner_struct()).alias("_winner"),
        F.max(F.when(is_refund & F.col("lineitem_id").isNotNull(), 1).otherwise(0)).alias("_any_refund"),
        F.max(F.when(is_refund & F.col("lineitem_id").isNotNull(), F.col("utc_refunded_at"))).alias(
            "_latest_refund_at"
        ),
    )


def batch_cancellations(state: DataFrame) -> DataFrame:
    """The orders that a batch cancels, from its folded state."""
    return state.where("_cancels").select(F.col("_cancelled_order").alias("order_number")).distinct()


def combine_states(rows: DataFrame, by: Sequence[str] = ("lineitem_id",)) -> DataFrame:
    """One state row per line item out of any number (the merge itself)."""
    return rows.groupBy(*by).agg(
        F.max("_winner").alias("_winner"),
        F.max("_any_refund").alias("_any_refund"),
        F.max("_latest_refund_at").alias("_latest_refund_at"),
    )


def state_to_current(state: DataFrame, *extra: str) -> DataFrame:
    """Project gift state to the current-gift columns, and any extra ones."""
    w = {c: F.col(f"_winner.{c}") for c in CURRENT_CARRY}
    refunded = F.coalesce(F.col("_any_refund"), F.lit(0))
    return state.select(
        "lineitem_id",
        w["order_number"].alias("order_number"),
        w["entity_id"].alias("entity_id"),
        w["committee_name"].alias("committee_name"),
        w["payload_type"].alias("payload_type"),
        w["recurring_period"].alias("recurring_period"),
        w["recurring_gift_seq"].alias("recurring_gift_seq"),
        w["form_managing_entity_committee_name"].alias("form_managing_entity_committee_name"),
        w["refcode"].alias("refcode"),
        w["form_name"].alias("form_name"),
        w["email"].alias("email"),
        w["amount"].alias("amount"),
        w["utc_created_at"].alias("utc_created_at"),
        eastern_date(w["utc_created_at"]).alias("et_created_date"),
        refunded.alias("is_refunded"),
        F.coalesce(w["utc_refunded_at"], F.col("_latest_refund_at")).alias("utc_refunded_at"),
        F.coalesce(F.col("is_recurring_cancelled"), F.lit(0)).alias("is_recurring_cancelled"),
        is_recurring(w["recurring_period"]).cast("int").alias("is_recurring"),
        F.when(refunded == 1, F.lit(0).cast(S.MONEY)).otherwise(w["amount"]).alias("post_refund_amount"),
        *extra,
    )


@dataclass
class MergedGifts:
    """The line items of a merged batch; unpacks to their gifts as they were (None at first) and as they are now."""

    store: GiftStore
    merge: Merge

    def __iter__(self) -> Iterator[DataFrame | None]:
        old = self.merge.old()
        yield None if old is None else self.store.flagged(old)
        yield self.store.flagged(self.merge.new())

    def created_dates(self) -> DataFrame:
        """``et_created_date`` of these gifts in every version of them: the days they were on and those they may be on now."""
        return self.merge.versions(eastern_date(F.col("_winner.utc_created_at")).alias("et_created_date"))


@dataclass
class GiftStore:
    """Stored current-gift state under catalog names with a common prefix."""

    spark: SparkSession
    prefix: str = "current_gift"
    root: str | None = None
    buckets: int = BUCKETS

    def __post_init__(self) -> None:
        self.gifts = BucketedTable(self.spark, f"{self.prefix}_state", "lineitem_id", combine_states, self.root, self.buckets)
        self.cancelled = BucketedTable(
            self.spark, f"{self.prefix}_cancelled_orders", "order_number", lambda rows, by: rows.select(*by).distinct(), self.root, self.buckets
        )

    def exists(self) -> bool:
        return self.gifts.exists()

    def flagged(self, state: DataFrame) -> DataFrame:
        """Gift state as current gifts, flagged if their order is cancelled."""
        flag = self.cancelled.rows().select(F.col("order_number").alias("_order"), F.lit(1).alias("is_recurring_cancelled"))
        return state_to_current(state.join(flag, F.col("_winner.order_number") == F.col("_order"), "left"))

    def current(self) -> DataFrame:
        """The stored current-gift table."""
        return self.flagged(self.gifts.rows())

    def merge_staged(self, staged: DataFrame) -> MergedGifts:
        """Merge staged payloads; the result tells how the line items in the batch were before and are now."""
        state = self.gifts.stored(batch_state(staged), "_cancels")
        self.cancelled.merge(self.cancelled.stored(batch_cancellations(state)))
        return MergedGifts(self, self.gifts.merge(state.drop("_cancels", "_cancelled_order")))

    def merge_raw(self, raw_batch: DataFrame) -> MergedGifts:
        """Stage a batch of raw payload rows and merge it."""
        return self.merge_staged(stage_payloads(raw_batch))

"""Mix sources to target weights with dependent rounding.

Every source should supply a given share of all words.  A document is taken a
whole number of times, so the wanted fractional number of copies is rounded
up or down at random.  Rounding each document by itself would let a source's
total drift; here documents are rounded in pairs instead.  A pair exchanges
words, in a direction drawn at random, until one of the two holds a whole number
of copies, which keeps the pair's total exactly and every document's expected
number of copies.  Long documents are settled first, so that short ones are left
to make up the difference.

The pairing runs as a reduction tree.  Documents are dealt by a hash of their
id into small groups, whatever their source, so a source with most of the
documents is spread like any other.  A group settles all its documents but at
most one for each source; the open ones go up the tree until one document a
source is left, which takes the nearer whole number.  A source's words therefore
miss its target by at most half of one document, usually a short one.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP_ROWS = 1024
FAN_IN = 64

_STATE = "doc_id long, source string, size long, whole int, part double, node long"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Words each source should supply: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, NULL
    last, take the weights in turn.  Targets share the words of all sources by
    weight; a source stops at ``most`` times its own words and the others
    share what it leaves, again by weight.  In order of the point at which a
    source is full, each source's fair share of what the earlier ones left
    tells whether it fills up; from the first that does not, all take the
    same words per unit of weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full_at = F.col("_cap") / F.col("_weight")
    before = Window.orderBy("_full_at", "_n").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = (
        per_source.withColumn("_n", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(cycle, (F.col("_n") % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * float(most))
        .withColumn("_full_at", full_at)
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_per_weight", F.col("_left") / F.col("_open"))
    )
    level = F.min(F.when(F.col("_per_weight") <= F.col("_full_at"), F.struct("_full_at", "_n", "_per_weight")))
    return shared.withColumn("_level", level.over(everything)["_per_weight"]).select(
        "source",
        "source_size",
        F.least("_cap", F.coalesce(F.col("_weight") * F.col("_level"), F.lit(0.0))).alias("target"),
    )


def _exchange(open_rows: list[list], draw: random.Random) -> None:
    """Settle documents pairwise; of ``open_rows`` at most one stays fractional.

    They come longest first.  The longer one of a pair becomes whole, and the
    shorter one makes up the difference in copies, so the one left over at the
    end is short.  Only where that would take it below none or above
    ``MOST_COPIES`` is the shorter one settled there instead.
    """
    held = None
    for row in open_rows:
        if held is None:
            held = row
            continue
        a, b, p, copies = held[2], row[2], held[4], row[3] + row[4]
        up, down = min((1 - p) * a, copies * b), min(p * a, (MOST_COPIES - copies) * b)
        moved = up if draw.random() * (up + down) < down else -down
        for each, now in ((held, held[3] + p + moved / a), (row, copies - moved / b)):
            near = round(now)
            each[3], each[4] = (near, 0.0) if abs(now - near) < 1e-9 else (math.floor(now), now - math.floor(now))
        held = held if held[4] else row if row[4] else None


def _settle(seed: int, last: bool):
    def group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["source", "size", "doc_id"], ascending=[True, False, True], na_position="last")
        rows = pdf.to_numpy(dtype=object).tolist()
        by_source: dict = {}
        for row in rows:
            if row[4] > 0:
                by_source.setdefault(row[1], []).append(row)
        for source, members in by_source.items():
            draw = random.Random(f"{seed}/{source}/{members[0][0]}/{len(members)}")
            _exchange(members, draw)
            for row in members if last else ():
                row[3] += round(row[4])
                row[4] = 0.0
        return pd.DataFrame(rows, columns=pdf.columns)

    return group


def copies_for_targets(sizes: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How often each document is taken: (doc_id, source, size, copies).

    ``sizes`` has one row per document; equal rows are documents of their own.
    A document without words is never taken.  The same input and seed give
    the same mix, however Spark deals the rows out.
    """
    goal = targets.select(F.col("source").alias("_source"), "source_size", "target")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = (
        sizes.join(goal, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_copies", F.coalesce(wanted, F.lit(0.0)))
        .select(
            "doc_id",
            "source",
            "size",
            F.floor("_copies").cast("int").alias("whole"),
            (F.col("_copies") - F.floor("_copies")).alias("part"),
        )
    )
    groups = max(1, -(-sizes.count() // GROUP_ROWS))
    state = start.withColumn("node", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    settled = []
    while True:
        by = ["node"] if not settled else ["source", "node"]
        state = stored(state.groupBy(*by).applyInPandas(_settle(seed + len(settled), groups == 1), _STATE), "mix")
        settled.append(state.where("part = 0"))
        if groups == 1:
            break
        groups = -(-groups // FAN_IN)
        state = state.where("part > 0").withColumn("node", F.floor(F.col("node") / FAN_IN))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", F.col("whole").alias("copies"))


def _words() -> F.Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """Sizes, targets and copies of every document of ``docs``.

    ``docs`` has doc_id, text and source; other columns are ignored.  A NULL
    or empty text has size 0 and is never taken; NULL is a source like any
    other.  Repeated rows count as documents of their own.  Returns doc_id,
    source, size, source_size, target, copies and taken (words the mix takes
    of this document, copies counted).
    """
    return _mix(docs.select("doc_id", "source", _words()), weights, seed)


def _mix(sizes: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """The mix of documents of known size (doc_id, source, size)."""
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    mixed = copies_for_targets(sizes, targets, seed)
    goal = targets.withColumnRenamed("source", "_source")
    return mixed.join(goal, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The documents the mix takes, each once, with ``copies`` telling how often to read it.

    Adds size, source_size, target, copies and taken; of ``docs`` all other
    columns stay.  Rows that share a doc_id and a source are one document of
    their joint size and taken together, and so are rows without an id that
    share their text.
    """
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("_key")
    fresh = ["size", "source_size", "target", "copies", "taken"]
    rows = docs.select(key, F.col("source").alias("_source"), F.struct(*[c for c in docs.columns if c not in fresh]).alias("_row"))
    joint = docs.select(key, "source", _words()).groupBy(F.col("_key").alias("doc_id"), "source").agg(F.sum("size").alias("size"))
    mix = _mix(joint, weights, seed).where("copies > 0")
    same = (F.col("_key") == F.col("doc_id")) & F.col("_source").eqNullSafe(F.col("source"))
    return rows.join(mix, same).select("_row.*", *fresh)


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all documents takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )

"""Groups of near-duplicate documents by weighted Jaccard similarity of word shingles.

A document is the multiset of its runs of five words.  Its signature comes
from BagMinHash: every distinct shingle starts Poisson processes that throw
points at random times at random places of the signature, and each place keeps
the earliest point.  Two documents keep the same point at a place with a
probability of exactly their weighted Jaccard similarity.  The count of a
shingle is cut into levels 1, 2, 3-4, 5-8 and so on, one process each, whose
points fall on single counts; a point above a document's own count is not its
own.  A shingle that occurs a thousand times thus costs ten processes.

Documents that agree on a band of places are candidates.  Candidates are
verified on their multisets.  A group of thousands of copies never becomes
all its pairs: identical texts are one document from the start, each document
is first compared with two leaders of each band: one drawn by hash, and the one
that agrees with most documents over all bands, which tends to be the original
that the others were changed from.  Only pairs that these links leave in
different groups are compared after that, unless the parities of their elements
already show too many differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored
from ledgerline.llm.words import hashed_words, mixed, parts_of
from ledgerline.operators.graph import linked_components

SHINGLE = 5
SIMILAR = 0.8
PLACES = 80
BAND = 4
#: Parities kept of each document's elements, a multiple of 64.
PARITIES = 1024

#: Marks that tell which documents share a band: 8 MB, however many there are.
MARKS = 2**26

_SIGNED = "doc_id long, words_key binary, bands array<long>"
_BAGS = "doc_id long, bag array<int>, odd array<long>"


def shingle_counts(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: row, hash and count, ordered by row.

    A text with fewer than ``size`` words, but not none, is one shingle.
    """
    rows, words = hashed_words(texts)
    n = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(n) - n
    begins = np.arange(len(rows)) - first[rows] <= np.maximum(n[rows] - size, 0)
    at = np.flatnonzero(begins)
    joined = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < (first + n)[rows[at]]
        word = words[np.minimum(at + k, len(words) - 1)]
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + np.where(there, word, np.uint64(k + 1)))
    keys = np.sort(rows[at].astype(np.uint64) << np.uint64(44) | joined >> np.uint64(20))
    new = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    found = keys[new]
    return (found >> np.uint64(44)).astype(np.int64), found & np.uint64((1 << 44) - 1), counts


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def bag_signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """Signatures of ``n`` documents, (document, place); a document without shingles gets zeros."""
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1 if len(counts) else counts
    which = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    owner, count = rows[which], counts[which]
    below = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, below, 1.0)
    seed = mixed(shingles[which] * np.uint64(64) + level.astype(np.uint64) + np.uint64(1))
    weight = np.bincount(rows, counts, minlength=n)
    horizon = (np.log(places) + 4) / np.maximum(weight, 1)
    best = np.full(n * places, np.iinfo(np.uint64).max, np.uint64)
    redo = np.ones(n, bool)
    while len(owner):
        time, k, active = np.zeros(len(owner)), 0, np.arange(len(owner))
        while len(active):
            k += 1
            draw = mixed(seed[active] + np.uint64(k * 0xD1342543DE82EF95 % 2**64))
            time[active] -= np.log(_uniform(draw)) / (width[active] * places)
            active_in = time[active] < horizon[owner[active]]
            active, draw = active[active_in], mixed(draw[active_in] + np.uint64(1))
            place = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
            height = below[active] + width[active] * _uniform(mixed(draw + np.uint64(2)))
            own = height < count[active]
            early = time[active][own].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(best, owner[active][own] * places + place[own], early << np.uint64(32) | draw[own] >> np.uint64(32))
        empty = (best.reshape(n, places) == np.iinfo(np.uint64).max).any(1) & (weight > 0)
        redo = empty
        horizon *= 2
        left = redo[owner]
        owner, count, below, width, seed = (x[left] for x in (owner, count, below, width, seed))
    signature = best.reshape(n, places)
    signature[weight == 0] = 0
    return signature


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), signature.shape[1] // BAND), np.uint64)
    for i in range(BAND):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::BAND][:, : keys.shape[1]])
    return mixed(keys + np.arange(keys.shape[1], dtype=np.uint64))


def bags_of(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's shingles as a set: elements, where each document's begin and end, and parities.

    The second occurrence of a shingle is an element of its own.  Elements are
    32-bit hashes, enough to tell those of two documents apart.  The parities
    have a bit for each share of all possible elements, set if the document has
    an odd number of them.
    """
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = mixed(np.repeat(shingles, counts) + (turn.astype(np.uint64) << np.uint64(44))).astype(np.uint32)
    odd = np.zeros(n * PARITIES // 64, np.uint64)
    place = (elements % PARITIES).astype(np.int64)
    np.bitwise_xor.at(odd, (np.repeat(rows, counts) * PARITIES + place) // 64, np.uint64(1) << (place % 64).astype(np.uint64))
    ends = np.append(0, np.cumsum(np.bincount(rows, counts, minlength=n)))
    return elements.view(np.int32), ends.astype(np.int32), odd.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_of(batches):
        rows, words = hashed_words(part.column("text"))
        n = np.bincount(rows, minlength=part.num_rows)
        place = np.arange(len(rows)) - (np.cumsum(n) - n)[rows]
        keys = [np.zeros(part.num_rows, np.uint64) for _ in range(2)]
        for i, key in enumerate(keys):
            np.add.at(key, rows, mixed(words + mixed(place.astype(np.uint64) * np.uint64(2) + np.uint64(i + 1))))
        names = np.stack(keys, 1).view(np.uint8).reshape(part.num_rows, 16)
        bands = _band_keys(bag_signatures(*shingle_counts(part.column("text")), part.num_rows)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([x.tobytes() if k else None for x, k in zip(names, n, strict=True)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * bands.shape[1], bands.ravel()),
            ],
            ["doc_id", "words_key", "bands"],
        )


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_of(batches):
        elements, ends, odd = bags_of(*shingle_counts(part.column("text")), part.num_rows)
        parities = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * (PARITIES // 64), odd)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, elements), parities], ["doc_id", "bag", "odd"])


def marked(docs: DataFrame, ids: DataFrame, marks: int = MARKS) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others, without moving any text.

    Every id sets one of a fixed number of marks, and the marks go to all
    tasks.  The more ids there are for each mark, the more other rows stay.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(marks))
    place = F.bitmap_bit_position(mark)
    sets = ids.groupBy(F.bitmap_bucket_number(mark).alias("_set")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    with_marks = docs.join(F.broadcast(sets), F.bitmap_bucket_number(mark) == F.col("_set"))
    return with_marks.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def _similar(pairs: DataFrame, bags: DataFrame, at_least: float) -> DataFrame:
    """The pairs (a, b) whose multisets are similar enough."""
    with_a = pairs.join(bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("_bag_a")), "a")
    both = with_a.join(bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("_bag_b")), "b")
    shared = F.size(F.array_intersect("_bag_a", "_bag_b"))
    return both.where(shared >= at_least * (F.size("_bag_a") + F.size("_bag_b") - shared)).select("a", "b")


def _may_be_similar(at_least: float) -> Column:
    """False only for rows whose documents (size, odd) and (x_size, x_odd) differ too much to be similar.

    Where the parity of two documents differs, at least one element is not
    common to both, so the places that differ never overstate the difference.
    """
    places = [F.bit_count(F.col("x_odd")[i].bitwiseXOR(F.col("odd")[i])) for i in range(PARITIES // 64)]
    differ = F.greatest(sum(places[1:], places[0]), F.abs(F.col("x_size") - F.col("size")))
    return differ * (1 + at_least) <= (1 - at_least) * (F.col("x_size") + F.col("size")) + 1e-6


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _one_row_each(docs: DataFrame) -> DataFrame:
    """Documents as (_id, text, _row), one row for each ``_id``: the doc_id, or else a number of 2^62 or more made from the text.

    ``_row`` holds all columns.  Of rows that share an id, one with the smallest text counts.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("_id"), "text", F.struct("*").alias("_row"))
    repeated = stored(named.groupBy("_id").agg(F.count("*").alias("n")).where("n > 1").select("_id"), "repeated")
    first = F.min_by(F.struct("text", "_row"), F.struct(F.col("text").isNull(), "text")).alias("_first")
    again = named.join(repeated, "_id", "left_semi").groupBy("_id").agg(first).select("_id", "_first.*")
    return named.join(repeated, "_id", "left_anti").unionByName(again)


def near_duplicate_groups(docs: DataFrame, at_least: float = SIMILAR) -> DataFrame:
    """The group of every document: (doc_id, group_id, kept).

    ``docs`` has doc_id and text; other columns are ignored.  Two documents
    are linked if the weighted Jaccard similarity of their five-word shingles
    is ``at_least`` or more; a group is whatever links connect, named by its
    smallest doc_id, and that document is the one kept.  NULL texts and texts
    without words are like no other.  Repeated rows of one id are one document
    and give one row.  So are rows without an id that share their text; their
    doc_id is a number made from it, larger than usual ids, so that a copy that
    has an id is kept before them.
    """
    return _groups(_one_row_each(docs), at_least)


def _groups(docs: DataFrame, at_least: float) -> DataFrame:
    """The group of every document, where ``docs`` has a row for each ``_id``."""
    texts = docs.select(F.col("_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signed, _SIGNED), "signatures")
    copies = stored(
        signed.where("words_key is not null").groupBy("words_key").agg(F.min(F.struct("doc_id", "bands")).alias("_one")).select("_one.*", "words_key"),
        "texts",
    )
    banded = copies.select("doc_id", F.posexplode("bands").alias("band", "key"))
    lead = F.min(F.struct(F.xxhash64("doc_id", "band").alias("h"), "doc_id"))["doc_id"]
    leaders = banded.groupBy("key").agg(lead.alias("leader"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(banded.join(leaders, "key"), "buckets")
    mates = buckets.groupBy("doc_id").agg(F.sum("n").alias("mates"))
    central = buckets.join(mates, "doc_id").groupBy("key").agg(F.max(F.struct("mates", "doc_id"))["doc_id"].alias("leader"))
    led = buckets.select("doc_id", "leader").unionByName(buckets.drop("leader").join(central, "key").select("doc_id", "leader"))
    first = stored(led.where("doc_id != leader").select(*_pair("doc_id", "leader")).distinct(), "pairs")
    bags = stored(marked(texts, buckets.select("doc_id")).mapInArrow(_bags, _BAGS), "bags")
    links = stored(_similar(first, bags, at_least), "links")
    groups = linked_components(links, "a", "b")

    in_group = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    in_group = stored(in_group, "grouped")
    sizes = in_group.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    apart = in_group.join(largest.select("key", F.col("top.component").alias("top")), "key")
    apart = stored(apart.join(bags.select("doc_id", F.size("bag").alias("size"), "odd"), "doc_id"), "apart")
    fewer = apart.where("component != top").select(
        "key", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "component", "size", "odd")]
    )
    across = (
        fewer.join(apart, "key")
        .where("x_component != component and (component = top or x_doc_id < doc_id)")
        .where(_may_be_similar(at_least))
        .select(*_pair("x_doc_id", "doc_id"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    more = stored(_similar(across, bags, at_least), "links")
    groups = linked_components(links.unionByName(more), "a", "b")

    named = (
        copies.select("doc_id", "words_key")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("words_key", F.coalesce("component", "doc_id").alias("group_id"))
    )
    return signed.select("doc_id", "words_key").join(named, "words_key", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        (F.coalesce("group_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def distinct_documents(docs: DataFrame, at_least: float = SIMILAR) -> DataFrame:
    """One row of each near-duplicate group, with all its columns."""
    one = _one_row_each(docs)
    dropped = _groups(one, at_least).where(~F.col("kept")).select(F.col("doc_id").alias("_id"))
    return one.join(dropped, "_id", "left_anti").select("_row.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

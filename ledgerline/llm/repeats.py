"""Cut passages that an earlier document already has.

A passage is any string of at least 50 bytes.  Repeats are found with
suffix arrays: all suffixes in order, with the length each has in common with
the one before.  Suffixes with a long common prefix form intervals, nested
like a tree, and one scan with a stack visits them all.  An interval whose
suffixes follow different bytes cannot be extended to the left: it is a
maximal repeat, and its suffixes are all its occurrences.

One suffix array over all texts would need one machine.  Instead every 50-byte
window names an anchor, the 20-byte string inside it with the smallest hash.
Equal windows have equal anchors, so windows with different anchors never need
to meet.  Texts are cut into fragments, the windows of one anchor each; an
anchor only one document has is dropped, equal fragments are stored once with
their first document, and each task builds the array of its share of anchors.
Copies of a whole text are known by its digest and need no fragments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored
from ledgerline.llm.words import mixed, parts_of, powers, text_bytes

PASSAGE = 50
ANCHOR = 20
#: Bytes of fragments in one suffix array, about.
ARRAY_BYTES = 4_000_000
#: Anchors that are compared in one task, about.
TASK_ANCHORS = 2_000_000

_SPREAD = mixed(np.arange(1, 257, dtype=np.uint64))
_PACKED = "bucket int, doc_ids array<long>, counts array<int>, anchors binary"
_FRAGMENTS = "anchor long, doc_id long, start int, fragment binary"
_RUNS = "anchor long, fragment_key long, start int, length int, first long"
_CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def anchored_windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: row of the text, first and last window start, anchor hash."""
    none = np.zeros(0, np.int64)
    if len(data) < PASSAGE:
        return none, none, none, none.astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SPREAD[data] * powers(len(data)), out=sums[1:])
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(data), inverse=True)[: len(data) - ANCHOR + 1])
    low = np.uint64(2**32 - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    reach, goal = 1, PASSAGE - ANCHOR + 1
    while reach < goal:
        step = min(reach, goal - reach)
        least = np.minimum(least[step:], least[:-step])
        reach += step
    place = (least & low).astype(np.int64)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(place)]
    inside = np.arange(len(place)) + PASSAGE <= ends[row + 1]
    new = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(row) != 0) | (np.diff(inside.view(np.int8)) != 0)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    kept = inside[first]
    first, last = first[kept], last[kept]
    return row[first], first, last, hashes[place[first]]


def _anchors(buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches):
            rows, _, _, hashes = anchored_windows(*text_bytes(part.column("text")))
            ids = part.column("doc_id").to_numpy()
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((rows, bucket))
            rows, hashes, bucket = rows[order], hashes[order], bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            out = []
            for b in np.unique(bucket):
                own, n = np.unique(rows[cuts[b] : cuts[b + 1]], return_counts=True)
                out.append((int(b), ids[own], n, hashes[cuts[b] : cuts[b + 1]].tobytes()))
            if out:
                columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "doc_ids", "counts", "anchors"])

    return pack


def _shared_anchors(table: pa.Table) -> pa.Table:
    """The anchors of one bucket that at least two documents have, for each of these documents."""
    hashes = np.frombuffer(b"".join(table.column("anchors").to_pylist()), np.uint64)
    flat = [table.column(c).combine_chunks().flatten().to_numpy() for c in ("doc_ids", "counts")]
    docs = np.repeat(*flat)
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(docs) != 0)])
    hashes, docs = hashes[new], docs[new]
    same = np.concatenate([[False], np.diff(hashes) == 0, [False]])
    several = same[1:] | same[:-1]
    return pa.table({"doc_id": docs[several], "anchor": hashes[several].view(np.int64)})


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_of(batches, 1_500_000):
        data, ends = text_bytes(part.column("text"))
        rows, first, last, hashes = anchored_windows(data, ends)
        wanted = part.column("anchors")
        sizes = np.diff(wanted.offsets.to_numpy())
        known = mixed(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)) + wanted.flatten().to_numpy().view(np.uint64)
        keep = np.isin(mixed(rows.astype(np.uint64)) + hashes, known)
        rows, first, last, hashes = rows[keep], first[keep], last[keep], hashes[keep]
        raw = data.tobytes()
        pieces = [raw[a : b + PASSAGE] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        ids = part.column("doc_id").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(ids[rows]), pa.array((first - ends[rows]).astype(np.int32)), pa.array(pieces, pa.binary())],
            ["anchor", "doc_id", "start", "fragment"],
        )


def suffix_array(symbols: np.ndarray, left: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``at_least`` symbols (0 to 256) with another, in order, and what each shares with the one before.

    ``left`` is what remains of the text at each symbol.  Shorter common
    prefixes are of no interest, so the first ``at_least`` symbols are ordered
    by their hash and only those after them by value.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SPREAD[symbols - 1] * powers(len(symbols)))])
    at = np.flatnonzero(left >= at_least)
    heads = (sums[at + at_least] - sums[at]) * powers(len(symbols), inverse=True)[at]
    order = np.argsort(heads, kind="stable")
    same = np.concatenate([[False], np.diff(heads[order]) == 0, [False]])
    again = same[1:] | same[:-1]
    at, head = at[order][again], np.cumsum(~same[:-1])[again]

    padded = np.concatenate([symbols, np.zeros(7, symbols.dtype)]).astype(np.uint64)
    keys = []
    for begin in range(at_least, int(left[at].max(initial=0)), 7):
        key = np.zeros(len(at), np.uint64)
        for i in range(begin, begin + 7):
            key = key * np.uint64(257) + np.where(i < left[at], padded[np.minimum(at + i, len(symbols))], np.uint64(0))
        keys.append(key)
    order = np.lexsort((*reversed(keys), head))
    at, head = at[order], head[order]

    shared = np.zeros(len(at), np.int64)
    open_ = np.flatnonzero(np.diff(head) == 0)
    most, k = np.minimum(left[at[:-1]], left[at[1:]]), at_least
    while len(open_):
        shared[open_ + 1] = k
        open_ = open_[most[open_] > k]
        open_ = open_[symbols[at[open_] + k] == symbols[at[open_ + 1] + k]]
        k += 1
    return at, shared


def maximal_repeats(texts: list[bytes], at_least: int = PASSAGE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All maximal repeats of at least ``at_least`` bytes: length, texts and places of every occurrence.

    A repeat is maximal if its occurrences neither all go on with the same
    byte nor all follow the same byte.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.zeros(int(begins[-1]), np.int64)
    row = np.repeat(np.arange(len(texts)), sizes + 1)
    symbols[np.arange(len(symbols)) != begins[row + 1] - 1] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    left = begins[row + 1] - 1 - np.arange(len(symbols))
    order, shared = suffix_array(symbols, left, at_least)
    before = np.where(order == begins[row[order]], -1, symbols[order - 1])
    changes = np.cumsum(np.concatenate([[0], (before[1:] != before[:-1]) | (before[1:] < 0)]))
    stack: list[tuple[int, int]] = []
    long = np.flatnonzero(shared >= at_least)
    stops = np.union1d(long, long + 1)
    for at, now in zip(stops.tolist(), np.append(shared, 0)[stops].tolist(), strict=True):
        start = at - 1
        while stack and stack[-1][0] > now:
            length, start = stack.pop()
            if changes[at - 1] != changes[start]:
                yield length, row[order[start:at]], order[start:at] - begins[row[order[start:at]]]
        if now >= at_least and (not stack or stack[-1][0] < now):
            stack.append((now, start))


def _earlier(table: pa.Table) -> pa.Table:
    """For the distinct fragments of one bucket, the runs that an earlier document has.

    A run applies to every document after ``first`` that has the fragment.  A
    fragment of several documents is such a run itself; an anchor with a single
    fragment has nothing else to compare.
    """
    size = pc.binary_length(table.column("fragment")).to_numpy()
    owner = table.column("owner").to_numpy()
    copied = np.flatnonzero(table.column("last").to_numpy() > owner)
    found = [np.stack([copied, np.zeros_like(copied), size[copied], owner[copied]], 1)]
    _, anchor, times = np.unique(table.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
    compared = np.flatnonzero(times[anchor] > 1)
    for length, rows, places in maximal_repeats(table.column("fragment").take(pa.array(compared)).to_pylist()):
        rows = compared[rows]
        first = owner[rows].min()
        later = owner[rows] > first
        if later.any():
            n = int(later.sum())
            found.append(np.stack([rows[later], places[later], np.full(n, length), np.full(n, first)], 1))
    runs = np.concatenate(found)
    return pa.table(
        {
            "anchor": table.column("anchor").to_numpy()[runs[:, 0]],
            "fragment_key": table.column("fragment_key").to_numpy()[runs[:, 0]],
            "start": runs[:, 1].astype(np.int32),
            "length": runs[:, 2].astype(np.int32),
            "first": runs[:, 3],
        }
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_of(batches):
        out = []
        for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, end, removed, n = [], 0, 0, 0
            reach = -1
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                n += start > reach
                removed += max(0, stop - max(start, reach, 0))
                if start > end:
                    kept.append(data[end:start])
                end = reach = max(reach, stop)
            rest = b"".join([*kept, data[end:]])
            out.append((doc_id, len(data), removed, n, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _whole_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text, a passage or longer, a smaller doc_id has: (doc_id, size)."""
    named = texts.where(F.octet_length("text") >= PASSAGE).select("doc_id", F.octet_length("text").alias("size"), F.unhex(F.md5("text")).alias("digest"))
    first = named.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    return named.join(first, "digest").where("doc_id > first").select("doc_id", "size")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes of documents inside 50-byte strings that a smaller doc_id has too: (doc_id, start, stop).

    Spans may overlap.  ``docs`` has doc_id and text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    copies = stored(_whole_copies(texts), "copies")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + int(size / 16) // TASK_ANCHORS
    packed = texts.mapInArrow(_anchors(buckets), _PACKED)
    shared = packed.groupBy("bucket").applyInArrow(_shared_anchors, "doc_id long, anchor long")
    per_doc = shared.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    fragments = stored(texts.join(per_doc, "doc_id").mapInArrow(_fragments, _FRAGMENTS), "fragments")

    keyed = fragments.withColumn("fragment_key", F.xxhash64("fragment"))
    distinct = keyed.groupBy("anchor", "fragment_key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.min("fragment").alias("fragment"))
    arrays = F.lit(1 + int(fragments.agg(F.sum(F.octet_length("fragment"))).first()[0] or 0) // ARRAY_BYTES)
    earlier = stored(distinct.groupBy(F.pmod("anchor", arrays).alias("bucket")).applyInArrow(_earlier, _RUNS), "earlier")

    at = keyed.select("anchor", "fragment_key", "doc_id", F.col("start").alias("at"))
    begin = F.col("at") + F.col("start")
    found = at.join(earlier, ["anchor", "fragment_key"]).where("doc_id > first")
    spans = found.select("doc_id", begin.alias("start"), (begin + F.col("length")).alias("stop"))
    return spans.union(copies.select("doc_id", F.lit(0), "size"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text.

    A byte goes if a 50-byte string covers it that also starts in a document
    with a smaller doc_id, judged on the texts as given.  NULL texts count as
    empty; texts under 50 bytes stay.  ``kept_sha256`` is the digest of the
    remaining bytes; ``kept_text`` leaves out halves of characters at cuts.
    Rows that share an id are not compared with each other.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, _CUT)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents."""
    return without_repeats(read_table(spark, folder, "documents")).drop("kept_text")

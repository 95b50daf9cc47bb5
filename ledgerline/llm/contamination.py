"""Find benchmark text inside documents with a full-text index of the documents.

Each task builds an FM-index over its own shard of documents: the
Burrows-Wheeler transform of their words, kept in a wavelet tree that counts
any word before any position, and a sample of the suffix array.  Every phrase
of the benchmark is searched backwards, one word at a time, which costs the
same however long the shard is.  The places found are followed back to the
next sampled suffix, which tells their position, and overlapping ones merge
into the spans to remove.

The index leaves out what cannot matter: words no benchmark item has, and
runs between such words that are shorter than the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored
from ledgerline.llm.words import hashed_words, parts_of

WINDOW = 13
#: Benchmark text is searched in blocks of about this many bytes, the most a task holds at once.
BLOCK_BYTES = 4_000_000
#: Bytes of documents in one shard.
SHARD_BYTES = 48_000_000

_FOUND = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int,length:int>>"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length they are sorted to."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == len(rank) - 1 or length >= len(rank):
            return order
        length *= 2


class WaveletTree:
    """Counts of any symbol before any position, one bit of the symbols a level."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before.astype(np.int32)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        first = np.zeros_like(before)
        for bit, zeros_before in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            before, first = (np.where(one, zeros_before[-1] + x - zeros_before[x], zeros_before[x]) for x in (before, first))
        return before - first


class PhraseIndex:
    """An FM-index over symbols; 0 must occur once, at the end."""

    def __init__(self, symbols: np.ndarray, sample: int = 8) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        top = int(symbols.max(initial=0))
        self.tree = WaveletTree(self.last, max(1, top.bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.sampled = order % sample == 0
        self.samples = order[self.sampled]
        self.samples_before = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each row of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            open_ = np.flatnonzero((high > low) & (symbol < len(self.smaller) - 1))
            high[(high <= low) | (symbol >= len(self.smaller) - 1)] = 0
            s = symbol[open_]
            low[open_] = self.smaller[s] + self.tree.count(s, low[open_])
            high[open_] = self.smaller[s] + self.tree.count(s, high[open_])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes, found by stepping back to the next sampled one."""
        out, steps = np.empty(len(suffixes), np.int64), 0
        waiting, at = np.arange(len(suffixes)), suffixes.copy()
        while len(waiting):
            done = self.sampled[at]
            out[waiting[done]] = self.samples[self.samples_before[at[done]]] + steps
            waiting, at = waiting[~done], at[~done]
            symbol = self.last[at]
            at = self.smaller[symbol] + self.tree.count(symbol, at)
            steps += 1
        return out


class Phrases:
    """The distinct phrases of benchmark items, by length, as numbers of known words."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW) -> None:
        rows, hashes = hashed_words(pa.array([text for _, text in items], pa.large_string()))
        self.known, words = np.unique(hashes, return_inverse=True)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known >> np.uint64(48)] = True
        found: dict[int, dict[bytes, set[str]]] = {}
        for row, (name, _) in enumerate(items):
            own = (words[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")] + 2).astype(np.int64)
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(own[i : i + size].tobytes(), set()).add(name or "")
        self.by_length = [
            (size, np.frombuffer(b"".join(some), np.int64).reshape(-1, size), list(some.values())) for size, some in sorted(found.items())
        ]
        self.shortest = min(found, default=0)

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, from 2; 1 for words no phrase has."""
        out = np.ones(len(hashes), np.int64)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        at = np.searchsorted(self.known, hashes[some]).clip(max=max(len(self.known) - 1, 0))
        hit = self.known[at] == hashes[some] if len(self.known) else np.zeros(0, bool)
        out[some[hit]] = at[hit] + 2
        return out


def _runs(symbols: np.ndarray, rows: np.ndarray, shortest: int) -> np.ndarray:
    """Places of words in runs, inside one document, that are long enough to hold a phrase."""
    breaks = np.concatenate([[True], (np.diff(rows) != 0) | (symbols[1:] == 1) | (symbols[:-1] == 1)])
    run = np.cumsum(breaks) - 1
    return np.flatnonzero((np.bincount(run)[run] >= shortest) & (symbols > 1)) if len(symbols) else np.zeros(0, np.int64)


class Shard:
    """Documents whose phrases are searched together."""

    def __init__(self, phrases: Phrases) -> None:
        self.phrases, self.ids, self.size = phrases, [], 0
        self.n_words: list[np.ndarray] = []
        self.kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        rows, hashes = hashed_words(texts)
        counts = np.bincount(rows, minlength=len(texts))
        symbols = self.phrases.numbered(hashes)
        at = _runs(symbols, rows, self.phrases.shortest)
        within = at - (np.cumsum(counts) - counts)[rows[at]]
        self.kept.append((symbols[at], rows[at] + len(self.ids), within))
        self.n_words.append(counts)
        self.ids += ids.to_pylist()
        self.size += texts.nbytes

    def _occurrences(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[set[str]]]]:
        index = PhraseIndex(symbols)
        for size, phrases, names in self.phrases.by_length:
            low, high = index.search(phrases)
            n = high - low
            which = np.repeat(np.arange(len(phrases)), n)
            suffixes = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]
            yield size, which, index.locate(suffixes), names

    def results(self) -> pa.RecordBatch:
        symbols, rows, within = (np.concatenate(x) for x in zip(*self.kept, strict=True))
        gap = np.concatenate([[False], (np.diff(rows) != 0) | (np.diff(within) != 1)]) if len(symbols) else np.zeros(0, bool)
        place = np.arange(len(symbols)) + np.cumsum(gap)
        text = np.ones(int(place[-1]) + 2 if len(place) else 1, np.int64)
        text[place], text[-1] = symbols, 0
        row_at = np.zeros(len(text), np.int64)
        row_at[place] = rows
        cover = np.zeros(len(text) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for size, which, at, names in self._occurrences(text) if len(symbols) else ():
            cover += np.bincount(at, minlength=len(cover)) - np.bincount(at + size, minlength=len(cover))
            for pair in np.unique(row_at[at] * len(names) + which).tolist():
                items.setdefault(pair // len(names), set()).update(names[pair % len(names)])
        hit = np.cumsum(cover)[place] > 0
        n_hit = np.bincount(rows[hit], minlength=len(self.ids))
        spans: dict[int, list[dict]] = {}
        hit_rows, hit_words = rows[hit], within[hit]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(hit_rows) != 0) | (np.diff(hit_words) != 1)])) if hit.any() else []
        for a, b in zip(first, [*first[1:], len(hit_rows)][: len(first)], strict=True):
            spans.setdefault(int(hit_rows[a]), []).append({"start": int(hit_words[a]), "length": int(b - a)})
        all_rows = range(len(self.ids))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.ids, pa.int64()),
                pa.array(np.concatenate(self.n_words), pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array([sorted(items.get(i, ())) for i in all_rows], pa.list_(pa.string())),
                pa.array([spans.get(i, []) for i in all_rows], pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
            ],
            ["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def _search(phrases: Phrases):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(phrases)
        for part in parts_of(batches):
            shard.add(part.column("doc_id"), part.column("text"))
            if shard.size >= SHARD_BYTES:
                yield shard.results()
                shard = Shard(phrases)
        if shard.ids:
            yield shard.results()

    return shards


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where the words of documents repeat benchmark items, one row per row of ``docs``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A phrase is
    any ``window`` consecutive words of an item, or all its words if it has
    fewer.  Returns doc_id, n_words, n_hit (words inside any occurrence of a
    phrase), items (ids with an occurring phrase, in order) and spans (merged
    runs of such words: first word from 0, number of words).  NULL and empty
    texts have no words and match nothing; items that share an id count once.

    A benchmark larger than ``BLOCK_BYTES`` is searched in blocks, one after
    the other over all documents, and the blocks' spans are merged row by row.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = texts if blocks == 1 else texts.select("doc_id", "text", text_key().alias("_key"))
    searched = texts if blocks == 1 else keyed.select(F.col("_key").alias("doc_id"), "text")
    found = []
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r.item_id, r.text) for r in some], window)
        hits = searched.mapInArrow(_search(phrases), _FOUND)
        if blocks == 1:
            return hits
        found.append(stored(hits, "hits"))  # so that no two blocks are in memory together
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    places = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    merged = every.withColumn("_at", places).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_at")))).alias("_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    starts = F.filter("_at", lambda x: ~F.array_contains("_at", x - 1))
    stops = F.filter("_at", lambda x: ~F.array_contains("_at", x + 1))
    spans = F.zip_with(starts, stops, lambda a, b: F.struct(a.alias("start"), (b - a + 1).alias("length")))
    merged = merged.select(F.col("doc_id").alias("_key"), "n_words", F.size("_at").cast("long").alias("n_hit"), "items", spans.alias("spans"))
    return keyed.select("doc_id", "_key").join(merged, "_key").drop("_key")


def text_key() -> Column:
    """A number that tells rows with different ids or texts apart, also those without an id."""
    return F.xxhash64("doc_id", "text")


def is_contaminated() -> Column:
    """Whether at least one word in twenty repeats the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are not contaminated, with all their columns.

    Every row is judged by its own text, whether or not others share its id or it has none.
    """
    rows = docs.select(text_key().alias("doc_id"), "text")
    bad = benchmark_hits(rows, benchmark).where(is_contaminated()).select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, text_key() == bad["_bad"], "left_anti")


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats the benchmark, and whether it is contaminated."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )

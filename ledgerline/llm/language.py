"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads the UTF-8 bytes of a text forwards, another
reads them backwards, and from both states every byte position gets a
probability for each language.  A document's probabilities are the mean over
all its positions.  The network is trained here, by backpropagation through
time, on stretches of labelled documents.

Long texts are read in stretches side by side, thousands at a time.  Each
network starts some bytes before its stretch, so every position is labelled
with the text on both sides of it, and no word or character is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

UNKNOWN = "und"
STATE = 8
#: Bytes that are labelled in one stretch, and those read before and after it.
STRETCH = 240
AROUND = 16
#: Bytes times languages that are read at once.
AT_ONCE = 4_500_000
#: Characters of a stretch that the network learns from, stretches in one step of training, and about how many steps.
LEARNED = 96
BATCH = 64
STEPS = 400

_LETTER = regex.compile(r"\p{L}")


def _squash(x: np.ndarray) -> np.ndarray:
    """From -1 to 1, several times cheaper than the hyperbolic tangent."""
    return x / (1 + np.abs(x))


def _squash_slope(y: np.ndarray) -> np.ndarray:
    """Slope of the squashing function where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes from 1 in a (text, position) table, 0 beyond the end; and the lengths."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    table = np.zeros((len(texts), int(lengths.max(initial=1))), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    return table, lengths


def backwards(table: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each position the position it mirrors within its text."""
    at = lengths[:, None] - 1 - np.arange(table.shape[1])
    return np.where(at >= 0, at, np.arange(table.shape[1]))


class ByteNetwork:
    """Two gated recurrent layers over bytes, one for each direction, and a softmax."""

    def __init__(self, languages: list[str], seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.languages = languages

        def normal(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"out": normal(2 * STATE, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for d in "fb":
            self.p |= {
                f"{d}_in": (draw.standard_normal((257, 3 * STATE)) * 0.3).astype(np.float32),
                f"{d}_gates": normal(STATE, 2 * STATE),
                f"{d}_new": normal(STATE, STATE),
            }

    def _read(self, d: str, table: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each position, (position, text, state)."""
        n, steps = table.shape
        h, out = np.zeros((n, STATE), np.float32), np.empty((steps, n, STATE), np.float32)
        seen, gates, new = self.p[f"{d}_in"], self.p[f"{d}_gates"], self.p[f"{d}_new"]
        codes = np.ascontiguousarray(table.T)
        for t in range(steps):
            x = np.take(seen, codes[t], axis=0)
            zr = _squash(x[:, : 2 * STATE] + h @ gates)
            zr += 1
            zr *= 0.5
            z, r = zr[:, :STATE], zr[:, STATE:]
            c = _squash(x[:, 2 * STATE :] + (r * h) @ new)
            if keep is not None:
                keep.append((h, z, r, c))
            h = h + z * (c - h)
            out[t] = h
        return out

    def positions(self, table: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Language probabilities of every position, (text, position, language)."""
        mirror = backwards(table, lengths)
        rows = np.arange(len(table))[:, None]
        if keep is not None:
            keep |= {"f": [], "b": [], "mirror": mirror}
        steps = keep or {"f": None, "b": None}
        ahead = self._read("f", table, steps["f"]).transpose(1, 0, 2)
        behind = self._read("b", table[rows, mirror], steps["b"]).transpose(1, 0, 2)[rows, mirror]
        both = np.concatenate([ahead, behind], axis=2)
        scores = both @ self.p["out"] + self.p["bias"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        if keep is not None:
            keep["both"] = both
        return scores / scores.sum(2, keepdims=True)

    def _scores(self, d: str, codes: np.ndarray) -> np.ndarray:
        """What one direction says for each language at every position, (position, text, language)."""
        z_in, r_in, c_in = (np.ascontiguousarray(part) for part in np.split(self.p[f"{d}_in"], 3, axis=1))
        z_gate, r_gate = (np.ascontiguousarray(part) for part in np.split(self.p[f"{d}_gates"], 2, axis=1))
        new, half = self.p[f"{d}_new"], np.float32(0.5)
        w = self.p["out"][:STATE] if d == "f" else self.p["out"][STATE:]
        h = np.zeros((codes.shape[1], STATE), np.float32)
        z, r, c, x = (np.empty_like(h) for _ in range(4))
        out = np.empty((*codes.shape, w.shape[1]), np.float32)

        def squashed(into: np.ndarray, state: np.ndarray, weights: np.ndarray, seen: np.ndarray, code: np.ndarray) -> None:
            np.matmul(state, weights, out=into)
            np.take(seen, code, axis=0, out=x, mode="clip")
            into += x
            np.abs(into, out=x)
            np.add(x, 1, out=x)
            np.divide(into, x, out=into)

        for t, code in enumerate(codes):
            squashed(z, h, z_gate, z_in, code)
            squashed(r, h, r_gate, r_in, code)
            for gate in (z, r):
                gate += 1
                gate *= half
            r *= h
            squashed(c, r, new, c_in, code)
            c -= h
            c *= z
            h += c
            np.matmul(h, w, out=out[t])
        return out

    def totals(self, texts: list[bytes], first: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probabilities summed over ``n`` positions of each text from ``first`` on, (text, language)."""
        table, lengths = padded(texts)
        codes, mirror = np.ascontiguousarray(table.T), backwards(table, lengths).T
        p = self._scores("b", np.take_along_axis(codes, mirror, 0))[mirror, np.arange(len(texts))]
        p += self._scores("f", codes)
        p += self.p["bias"]
        p -= p.max(2, keepdims=True)
        np.exp(p, out=p)
        at = np.arange(len(codes))[:, None]
        counted = ((at >= first) & (at < first + n)) / p.sum(2)
        return np.einsum("tnl,tn->nl", p, counted)

    def _unread(self, d: str, table: np.ndarray, kept: list, outer: np.ndarray, grads: dict) -> None:
        """Backpropagate ``outer``, the slopes at the states, through time."""
        gates, new = self.p[f"{d}_gates"], self.p[f"{d}_new"]
        back = np.zeros_like(outer[:, 0])
        into = np.zeros((*table.shape, 3 * STATE), np.float32)
        for t in range(table.shape[1] - 1, -1, -1):
            h, z, r, c = kept[t]
            back = back + outer[:, t]
            dc = back * z * _squash_slope(c)
            dz = back * (c - h) * 0.5 * _squash_slope(2 * z - 1)
            drh = dc @ new.T
            dzr = np.concatenate([dz, drh * h * 0.5 * _squash_slope(2 * r - 1)], axis=1)
            grads[f"{d}_new"] += (r * h).T @ dc
            grads[f"{d}_gates"] += h.T @ dzr
            into[:, t] = np.concatenate([dzr, dc], axis=1)
            back = back * (1 - z) + drh * r + dzr @ gates.T
        flat, codes = into.reshape(-1, 3 * STATE), table.reshape(-1)
        order = np.argsort(codes, kind="stable")
        found, first = np.unique(codes[order], return_index=True)
        grads[f"{d}_in"][found] += np.add.reduceat(flat[order], first, axis=0)

    def slopes(self, table: np.ndarray, lengths: np.ndarray, answer: np.ndarray) -> tuple[float, dict]:
        """Mean loss over all positions and its slope for every parameter."""
        kept: dict = {}
        probability = self.positions(table, lengths, kept)
        real = (np.arange(table.shape[1]) < lengths[:, None])[:, :, None] / np.float32(lengths.sum())
        right = probability[np.arange(len(table)), :, answer]
        loss = float(-(np.log(right + 1e-9) * real[:, :, 0]).sum())
        off = probability.copy()
        off[np.arange(len(table)), :, answer] -= 1
        off = (off * real).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["out"] = np.einsum("nth,ntl->hl", kept["both"], off, optimize=True)
        grads["bias"] = off.sum((0, 1))
        outer = off @ self.p["out"].T
        rows, mirror = np.arange(len(table))[:, None], kept["mirror"]
        self._unread("f", table, kept["f"], outer[:, :, :STATE], grads)
        self._unread("b", table[rows, mirror], kept["b"], outer[:, :, STATE:][rows, mirror], grads)
        return loss, grads

    def train(self, texts: list[bytes], answers: np.ndarray, epochs: int = 3, batch: int = BATCH, rate: float = 0.02, seed: int = 4) -> None:
        """Fit on texts whose language is known, by Adam over random batches of similar length."""
        draw = np.random.default_rng(seed)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(x) for k, x in self.p.items()}
        step, total = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = np.argsort(lengths + draw.random(len(texts)), kind="stable")
            parts = [order[i : i + batch] for i in range(0, len(order), batch)]
            for k in draw.permutation(len(parts)):
                part = parts[k]
                table, size = padded([texts[i] for i in part])
                _, grads = self.slopes(table, size, answers[part])
                step += 1
                now = rate * (1 - 0.9 * step / total)
                for name, g in grads.items():
                    m[name] = 0.9 * m[name] + 0.1 * g
                    v[name] = 0.99 * v[name] + 0.01 * g * g
                    ahead = m[name] / (1 - 0.9**step)
                    self.p[name] = self.p[name] - now * ahead / (np.sqrt(v[name] / (1 - 0.99**step)) + 1e-8)


def stretches(text: str) -> Iterator[tuple[bytes, int, int]]:
    """The bytes of ``text`` in stretches with what surrounds them: bytes, where the stretch begins and its length."""
    data = text.encode("utf-8", "surrogatepass").lower()
    for at in range(0, len(data), STRETCH):
        begin = max(0, at - AROUND)
        yield data[begin : at + STRETCH + AROUND], at - begin, min(STRETCH, len(data) - at)


def mean_probabilities(network: ByteNetwork, texts: list[str | None]) -> np.ndarray:
    """Language probabilities of whole texts, the mean over all positions; NaN where a text is NULL or has no letter."""
    out = np.zeros((len(texts), len(network.languages)))
    rest = ((row, *part) for row, text in enumerate(texts) if text and _LETTER.search(text) for part in stretches(text))
    at_once = max(1, AT_ONCE // (STRETCH + 2 * AROUND) // len(network.languages))
    while parts := list(islice(rest, at_once)):
        rows, data, first, n = zip(*parts, strict=True)
        np.add.at(out, list(rows), network.totals(list(data), np.array(first), np.array(n)))
    total = out.sum(1, keepdims=True)
    return np.divide(out, total, out=np.full_like(out, np.nan), where=total > 0)


def learn_languages(docs: DataFrame, documents: int = 300, stretches_each: int = 8) -> ByteNetwork | None:
    """Train a network on a bounded sample of ``docs`` (text and lang); None if nothing is labelled.

    Of every language ``documents`` texts, chosen by a hash, supply about
    ``stretches_each`` stretches each, spread over the whole text.
    """
    labelled = docs.where("lang is not null and text != ''").select("lang", "text", F.xxhash64("text").alias("_hash"))
    by_hash = Window.partitionBy("lang").orderBy("_hash")
    ranked = labelled.select("lang", "_hash").distinct().withColumn("_n", F.row_number().over(by_hash))
    chosen = ranked.where(F.col("_n") <= documents)
    size = F.length("text")
    begins = F.sequence(F.lit(1), size, F.greatest(F.lit(LEARNED), F.ceil(size / stretches_each).cast("int")))
    rows = (
        labelled.join(chosen, ["lang", "_hash"])
        .dropDuplicates(["lang", "_hash"])
        .select("lang", "_n", F.transform(begins, lambda at: F.substring("text", at, F.lit(LEARNED))).alias("parts"))
        .orderBy("lang", "_n")
        .collect()
    )
    languages = sorted({r.lang for r in rows})
    if not rows:
        return None
    samples = [(part.encode("utf-8", "surrogatepass").lower(), languages.index(r.lang)) for r in rows for part in r.parts]
    network = ByteNetwork(languages)
    network.train([part for part, _ in samples], np.array([a for _, a in samples]), epochs=-(-STEPS * BATCH // len(samples)))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the mean probability of that language.

    Whole texts are read.  A text that is NULL or has no letter is ``und``
    with score 0, as is every text if no language was learned.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if network is None:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            p = mean_probabilities(network, [x if isinstance(x, str) else None for x in texts])
            none = np.isnan(p[:, 0])
            best = np.where(none, 0, np.nan_to_num(p).argmax(1))
            names = np.array(network.languages, dtype=object)[best]
            names[none] = UNKNOWN
            yield pd.DataFrame({"lang": names, "score": np.where(none, 0.0, np.nan_to_num(p).max(1).clip(0, 1))})

    guess = F.pandas_udf(predict, "lang string, score double")
    kept = docs.drop("lang_pred", "lang_score")
    return kept.withColumn("_guess", guess("text")).select(
        *kept.columns, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("lang_score")
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a fifth, chosen by hash, is kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = learn_languages(docs.where(~_held_out()))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )

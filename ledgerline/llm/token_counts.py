"""Numbers of tokens of whole texts, for budgets and length limits.

Texts are cut into short pieces at borders where the tokenizer always starts a
new word anyway, so the tokens of the pieces add up to those of the text.
However long a text is, the tokenizer only ever sees batches of pieces of about
the same number of bytes, and a piece that a part of the table repeats is
encoded once.  Only lengths leave the tasks.

The borders suit tokenizers that split texts at white space, and runs of
letters from digits and punctuation, before they join letters to tokens, and
whose special strings hold no white space, digits or inner punctuation but
``|``.  ``borders_are_safe`` checks a tokenizer on given texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.llm.words import parts_of, text_bytes

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Bytes of text looked at together, and bytes of pieces encoded together.
PART = 16_000_000
BATCH = 1_000_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r"))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & (_BYTES != ord("|"))


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where pieces begin in a text's UTF-8 bytes.

    A piece begins after white space, and where a digit or mark (not ``|``)
    follows an ASCII letter or digit, and where a Chinese comma or full stop
    follows a Chinese character.
    """
    start = np.zeros(len(data), bool)
    if len(data):
        start[0] = True
        start[1:] = (_SPACE[data[:-1]] & ~_SPACE[data[1:]]) | ((_LETTER | _DIGIT)[data[:-1]] & _MARK[data[1:]])
        stop = (data[3:-2] == 0xE3) & (data[4:-1] == 0x80) & ((data[5:] == 0x81) | (data[5:] == 0x82))
        start[3 : len(data) - 2] |= stop & (data[: len(data) - 5] >= 0xE5) & (data[: len(data) - 5] <= 0xE9)
    return np.flatnonzero(start)


def _batches(pieces: pa.Array) -> Iterator[list[str]]:
    """The pieces in lists of about ``BATCH`` bytes."""
    size = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
    batch = (np.cumsum(size) - size) // BATCH
    edges = [0, *(np.flatnonzero(np.diff(batch)) + 1), len(pieces)]
    for i, j in zip(edges, edges[1:], strict=False):
        yield pieces.slice(i, j - i).to_pylist()


def token_lengths(texts: pa.Array, lengths: Callable[[list[str]], Iterable[int]]) -> np.ndarray:
    """Tokens of every text, where ``lengths`` gives those of a list of pieces; NULL is empty."""
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(len(texts), np.int64)
    starts = np.union1d(piece_starts(data), ends[:-1][np.diff(ends) > 0])
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    each = np.fromiter((n for batch in _batches(pieces.dictionary) for n in lengths(batch)), np.int64, len(pieces.dictionary))
    upto = np.append(0, np.cumsum(each[pieces.indices.to_numpy()]))
    return np.diff(upto[np.searchsorted(starts, ends)])


@lru_cache(maxsize=4)
def _encoder(definition: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pieces: [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def borders_are_safe(definition: str, texts: list[str]) -> bool:
    """Whether a tokenizer gives these texts as many tokens in pieces as in one."""
    lengths = _encoder(definition)
    return token_lengths(pa.array(texts, pa.string()), lengths).tolist() == lengths(texts)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, definition: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text``.

    ``definition`` is the JSON text of a tokenizer; no begin, end or other
    special token is added, but special strings inside a text count as one.
    NULL and empty texts have 0 tokens.  Every row is kept and counted on its
    own, repeated ones and those without an id too.  An existing column of the
    name given by ``column`` is replaced, other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        lengths = _encoder(shared.value)
        parts = parts_of(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), PART)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(token_lengths(part.column("text"), lengths) for part in parts)]))

    return docs.withColumn(column, counted(F.col("text").cast("string")))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_definition()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )

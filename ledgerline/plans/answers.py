"""Answers that donors gave to a form's own questions.

They arrive as nested text: a JSON array of objects with a ``label``, the
question, and an ``answer``.  Forms are built by hand, so any element may be
broken; it is set aside with its order number and its neighbours still count.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import ensure_checkpoint_dir, publish_table
from ledgerline.sources.tables import Inputs

_ANSWERS = "array<struct<label: string, answer: string, unread: string>>"


def _not_json(name: str) -> None:
    raise ValueError(name)


def _as_text(value: object) -> str | None:
    """The text of a single value as it was written; None for a missing or nested one."""
    if isinstance(value, bool):
        return "true" if value else "false"
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def read_answers(text: str) -> list[dict[str, str | None]]:
    """The answers in a nested text; what cannot be read is given back as ``unread``.

    Numbers stay as they were written, with all their digits.
    """
    try:
        elements = json.loads(text, parse_int=str, parse_float=str, parse_constant=_not_json)
    except (ValueError, RecursionError):
        elements = None
    if not isinstance(elements, list):
        return [{"unread": text}]
    found = []
    for element in elements:
        label, answer = (_as_text(element.get(name)) for name in ("label", "answer")) if isinstance(element, dict) else (None, None)
        if label is None or answer is None:
            found.append({"unread": json.dumps(element)})
        else:
            found.append({"label": label, "answer": answer})
    return found


def _read_all(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("label", pa.string()), ("answer", pa.string()), ("unread", pa.string())]))
    return pa.array([None if text is None else read_answers(text) for text in texts.to_pylist()], kind)


def custom_field_answers(raw: DataFrame, set_aside: str = "custom_fields_set_aside") -> DataFrame:
    """Each distinct answer of an order: (order_number, label, answer).

    Repeated deliveries and the several gifts of one order add nothing, and
    different answers to one question all stay.  Texts and elements that cannot
    be read become the table ``set_aside`` (order_number, unread).
    """
    ensure_checkpoint_dir(raw.sparkSession)
    fields = F.col("contribution_custom_fields")
    texts = raw.where(fields.isNotNull() & (fields != "[]")).select(F.col("contribution_order_number").alias("order_number"), fields.alias("text"))
    opened = texts.distinct().select("order_number", F.inline(F.arrow_udf(_read_all, _ANSWERS)("text"))).distinct().checkpoint()
    publish_table(opened.where("unread is not null").select("order_number", "unread"), set_aside)
    return opened.where("unread is null").select("order_number", "label", "answer")


def custom_field_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    return custom_field_answers(Inputs(spark, folder).payloads)

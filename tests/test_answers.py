"""Answers to form questions in nested text; all texts are made up."""

from pyspark.sql import functions as F

from ledgerline.plans.answers import custom_field_answers, read_answers


def test_elements_are_read_one_by_one():
    text = (
        '[{"label":"Size","answer":1.50}, {"label":"Big","answer":1E+5,"other":[1]}, {"label":"","answer":" yes "}, {"label":"Join","answer":true},'
        ' {"label":"A"}, {"label":null,"answer":"x"}, {"label":"B","answer":["x"]}, {"label":"C","answer":{}}, 7, null, "t", {"label":"[1]","answer":"\\u00e9"}]'
    )
    got = read_answers(text)
    assert [(r["label"], r["answer"]) for r in got if "label" in r] == [
        ("Size", "1.50"), ("Big", "1E+5"), ("", " yes "), ("Join", "true"), ("[1]", "é"),
    ]
    assert sum("unread" in r for r in got) == 7


def test_texts_that_are_no_list_are_set_aside():
    for text in ("", "null", "{}", '{"label":"a","answer":"b"}', "[1,", "[] x", '[{"label":"a","answer":NaN}]', "[" * 100_000):
        assert read_answers(text) == [{"unread": text}]
    assert read_answers(" [ ] ") == []


def test_answers_of_an_order_are_distinct(spark):
    one, other = '[{"label":"Q","answer":"yes"},{"label":"Q"}]', '[{"label":"Q","answer":"no"},{"label":"Q","answer":"yes"}]'
    rows = [("A1", one), ("A1", one), ("A1", other), ("A2", one), ("A3", "broken"), ("A4", None), ("A5", "[]")]
    raw = spark.createDataFrame(rows, "contribution_order_number string, contribution_custom_fields string")
    got = sorted(map(tuple, custom_field_answers(raw, "answers_aside_test").collect()))
    assert got == [("A1", "Q", "no"), ("A1", "Q", "yes"), ("A2", "Q", "yes")]
    aside = spark.table("answers_aside_test").groupBy("order_number").agg(F.first("unread")).collect()
    assert {r[0]: r[1] for r in aside} == {"A1": '{"label": "Q"}', "A2": '{"label": "Q"}', "A3": "broken"}

"""Every step from raw documents to a mix treats odd ids, odd texts and clashing columns as its description says."""

import pytest

import corpus_pipeline
from ledgerline.llm import contamination, mixing, near_duplicates, privacy
from test_text_preparation import prose

#: Columns that the steps use for themselves, here the caller's own.
CLASHING = ["_id", "_key", "_row", "_names", "_shown", "_doc_id", "_source", "_copies", "_bad", "quality_score", "drawn", "value", "n"]
ROWS = [
    (1, prose(1), "a"), (1, prose(2), "a"), (None, prose(3), None), (None, prose(4), "b"), (2, None, "b"), (3, "", None), (4, "?", "a"),
    (5, "long " * 30_000, "b"), (6, prose(6), "b"), (7, prose(6), "b"), (None, "Mail anna@mail.example.com", "a"),  # the address is made up
]


@pytest.fixture(scope="module")
def docs(spark):
    columns = ", ".join(["doc_id long", "text string", "source string", *[f"{c} string" for c in CLASHING]])
    return spark.createDataFrame([(*row, *["own"] * len(CLASHING)) for row in ROWS], columns)


def plain(df, *columns):
    return sorted(map(repr, df.select("doc_id", "text", *columns).collect()))


def test_contaminated_rows_go_whatever_their_id(spark, docs):
    benchmark = spark.createDataFrame([(1, prose(2)), (2, prose(3))], "item_id long, text string")
    clean = contamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert plain(clean) == plain(docs.where(~docs.text.isin(prose(2), prose(3)) | docs.text.isNull()))


def test_hits_do_not_depend_on_the_size_of_the_benchmark(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(i)) for i in range(2, 8)], "item_id long, text string")
    whole = contamination.benchmark_hits(docs, benchmark).collect()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 700)
    assert sorted(map(repr, contamination.benchmark_hits(docs, benchmark).collect())) == sorted(map(repr, whole))


def test_one_row_of_each_group_stays(docs):
    left = near_duplicates.distinct_documents(docs)
    assert left.columns == docs.columns and left.where("_id != 'own' or _row != 'own'").count() == 0
    assert {r.doc_id for r in left.collect()} == {None, 1, 2, 3, 4, 5, 6} and left.count() == 9


def test_personal_data_leaves_other_columns(docs):
    shown = privacy.replace_personal_data(docs, "test key")
    assert shown.columns == docs.columns and shown.where("_key = 'own' and _names = 'own' and value = 'own'").count() == len(ROWS)
    assert sum("anna@" in (r.text or "") for r in shown.collect()) == 0


def test_rows_of_one_id_are_mixed_together(docs):
    mix = mixing.mixed_documents(docs).collect()
    assert {r["_copies"] for r in mix} == {"own"} and all(r.taken == r["size"] * r.copies <= 3 * r["size"] for r in mix)
    assert len({(r.copies, r["size"]) for r in mix if r.doc_id == 1}) <= 1
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_steps_run_in_order_on_an_empty_table(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.select("doc_id", "text", "source").limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0

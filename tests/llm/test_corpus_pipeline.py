"""Pipeline stages on rows whose ids repeat or are missing."""

import pytest

import corpus_pipeline

# Made-up texts; an id may stand for several rows or be missing.
SHORE = "The harbour lay quiet while the boats came home before the storm"
LONG = "The river rose in spring and the town moved its market uphill. " * 400
HILLS = "Nobody on the hill had seen the old shepherd since early autumn"


@pytest.mark.parametrize("stage", [corpus_pipeline.without_copies, corpus_pipeline.without_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    rows = [(1, SHORE, "a"), (1, SHORE, "a"), (None, HILLS, "b"), (None, HILLS, "b"), (1, "Snow", "c"), (None, SHORE, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [(None, HILLS, "b"), (1, "Snow", "c"), (1, SHORE, "a")]


def test_texts_without_id_keep_their_language(spark):
    rows = [(None, SHORE, "en"), (2, HILLS, "en"), (2, "123", "en"), (None, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.with_language(spark, docs, "").collect()} == {SHORE, HILLS}


def test_all_stages_from_files(spark, tmp_path):
    """Documents in several files, with copies, near copies, a text without letters and missing ids."""
    texts = [(1, LONG + "One."), (2, LONG + "One."), (None, LONG.replace("spring", "autumn") * 2), (3, "123"), (4, LONG + "One!"), (5, None)]
    rows = spark.createDataFrame([(i, x, "en", s, len(x or "")) for s in "ab" for i, x in texts], "doc_id long, text string, lang string, source string, n_chars int")
    rows.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns[-2:] == ["sequence_id", "offset"]
    assert {r.doc_id for r in packed.collect()} <= {1, 2, 4, None} and packed.count() > 0
    documents = kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for stage in (corpus_pipeline.with_language, corpus_pipeline.without_copies):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
    assert kept.count() == 3

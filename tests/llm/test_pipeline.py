"""The pipeline from raw documents to packed sequences, stage by stage."""

import pytest

import corpus_pipeline

# Made-up texts.
STORY = ("The river rose over night, and by noon the lower fields were under water, as they had been in the spring of the year "
         "before. Nobody was hurt. The bridge stayed open, but two roads to the mill were closed until the evening. ")
OTHER = ("A new school opened on the hill this week. Its first pupils planted a tree in the yard and sang for their parents, "
         "who had brought bread, cheese and apples for everybody. Write to head.teacher@school.example.com for a visit. ")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, STORY * 3, "a", 7), (2, STORY * 3 + "Later it rained.", "b", 8), (3, OTHER, "c", 9), (3, OTHER, "c", 9),
            (4, None, None, None), (5, "", "d", 1), (None, OTHER + "No id.", "e", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")


def test_quality_stage_keeps_columns_and_good_documents(spark, sf001, docs):
    kept = corpus_pipeline.keep_good_quality(spark, docs, sf001)
    assert kept.schema == docs.schema
    assert {(1, 7), (2, 8), (3, 9)} <= {(r.doc_id, r.score) for r in kept.collect()}


def test_copies_stage_keeps_the_first_of_each_group(spark, sf001, docs):
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]


def test_personal_data_stage_changes_nothing_else(spark, sf001, docs):
    kept = corpus_pipeline.replace_personal_data(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[1] == STORY * 3 and texts[4] is None and texts[5] == ""
    assert "head.teacher@" not in texts[3] and texts[3].endswith("@school.example.com for a visit. ")


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_take_empty_tables(spark, sf001, docs, stage):
    assert stage[1](spark, docs.limit(0), sf001).count() == 0


def test_whole_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, folder).collect()
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < len({r.doc_id for r in packed}) < total
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096

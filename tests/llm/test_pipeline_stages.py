"""The pipeline's filtering stages over a few documents made up for the test."""

import corpus_pipeline
import pytest

SENTENCE = "the boat left the harbour before noon and came back late with more fish than anyone on the quay had hoped to see that week"


def documents(spark):
    near = SENTENCE + " or ever after in that long cold year"
    rows = [(5, "Same text", 1), (3, "same TEXT", 2), (3, "same TEXT", 2), (None, "same text", 3), (8, SENTENCE * 3, 4), (None, SENTENCE * 3 + " x", 5),
            (9, near, 6), (9, "another text under the same id", 7), (10, None, 8), (11, "write to ann@example.org", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans int")


def test_one_of_each_group_of_copies_stays(spark):
    kept = corpus_pipeline.drop_copies(spark, documents(spark), "")
    assert kept.columns == ["doc_id", "text", "spans"]
    assert sorted(r.spans for r in kept.collect()) == [2, 4, 5, 6, 7, 8, 9]


def test_one_of_each_group_of_near_copies_stays(spark):
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark), "")
    assert sorted(r.spans for r in kept.collect()) == [2, 4, 6, 7, 8, 9]


def test_private_data_leaves_other_columns_alone(spark):
    found = {r.spans: r for r in corpus_pipeline.redact_private_data(spark, documents(spark), "").collect()}
    assert len(found) == 9 and "ann@example.org" not in found[9].text and found[4].text == SENTENCE * 3 and found[8].text is None


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_leaving_out_copies_does_not_shuffle_the_texts(spark, stage, capsys):
    stage(spark, documents(spark), "").explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Exchange hashpartitioning" not in plan

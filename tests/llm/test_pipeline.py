"""Stages of the corpus pipeline. All texts are made up for these tests."""

import corpus_pipeline


def test_one_copy_stays_whatever_the_ids(spark):
    one, other = "a b c d e f g h", "i j k l m n o p"
    rows = [(5, one), (5, one), (3, one), (None, one), (None, other), (None, other), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [
        (3, one), (None, other), (7, None), (7, "")]))

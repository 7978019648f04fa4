"""The corpus pipeline over a folder of small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.helpers import tables_folder
from tests.llm.samples import frame, odd_texts, prose


def test_stages_drop_copies_and_keep_clean_documents(spark):
    folder = tables_folder()
    clean = [(100 + i, prose(500 + i, 90, 3)) for i in range(20)]
    frame(spark, odd_texts() + clean + [(200 + i, t) for i, t in clean]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", prose(900, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    ids = [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()]
    assert {i for i, _ in clean} <= set(ids)
    assert not {200 + i for i, _ in clean} & set(ids)
    assert len(ids) == len(set(ids))


def test_nothing_is_left_of_copies_with_short_and_blank_lines(spark):
    text = f"Contents\n\n{prose(40, 30)}\n \t\nThe end\n"
    docs = frame(spark, [(1, text), (2, text), (3, "Contents\n" + prose(41, 30))])
    left = {row.doc_id: row.text for row in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: text, 3: prose(41, 30)}

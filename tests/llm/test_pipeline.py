"""The whole corpus pipeline on small tables. All texts are made up."""

import corpus_pipeline
import pytest
from llm.brute import sample_rows

COLUMNS = "doc_id long, text string, score string, n_words int, n_removed int"


def _tables(spark, folder, docs) -> str:
    labels = [(r[0], int(i % 4 != 0), 0) for i, r in enumerate(docs) if r[0] is not None]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = "Which of these seven rivers is the longest one in the whole of Europe?"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("empty", [False, True])
def test_columns_pass_through_and_odd_rows_do_no_harm(spark, tmp_path, empty):
    docs = [] if empty else [(i, text, "mine", 7, 8) for i, text, *_ in sample_rows()] + [(None, "a text without id", "mine", 7, 8), (4, "an id used twice", "mine", 7, 8)]
    found = corpus_pipeline.run(spark, _tables(spark, tmp_path, docs))
    assert found.columns[:5] == ["doc_id", "text", "score", "n_words", "n_removed"]
    rows = found.collect()
    assert bool(rows) != empty
    assert {(r.score, r.n_words, r.n_removed) for r in rows} <= {("mine", 7, 8)}
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert len(ids) == len(set(ids))

"""The corpus pipeline over the smallest tables."""

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_takes_effect_and_keeps_the_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where("n_tokens > 0").count() == before


def test_rows_without_an_id_of_their_own_are_cleaned_too(spark, scratch_dir):
    copy, other = ("one two three four five six seven eight", "red green blue white black brown grey pink")
    item = "which of these rivers flows past the old mill before it meets the sea"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, copy), (7, copy), (5, copy), (5, copy), (None, other), (None, other), (8, None), (9, ""), (None, item), (3, item), (3, "quite another text than the one before it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)
    texts = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    expected = [(5, copy), (None, other), (8, None), (9, ""), (3, item), (3, rows[-1][1])]
    assert texts(kept) == sorted(expected, key=str)
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir)
    assert texts(clean) == sorted([r for r in rows if r[1] != item], key=str)

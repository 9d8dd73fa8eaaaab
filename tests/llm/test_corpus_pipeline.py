"""Stages of the corpus pipeline on rows without an id or with a shared one."""

from corpus_pipeline import COLUMNS, mix_to_target_weights


def test_source_mix_takes_each_row_by_itself(spark):
    rows = [(i, f"text {n}", "en", "web", 6) for n, i in enumerate([None, None, 1, 1, 1, 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mix_to_target_weights(spark, docs, "")
    assert mixed.columns == list(COLUMNS)
    assert sorted(map(tuple, mixed.collect()), key=lambda r: r[1]) == rows

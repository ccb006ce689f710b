"""Stages of the corpus pipeline on rows without a doc_id of their own; the texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_documents_without_an_id_of_their_own_are_kept(spark):
    rows = [(None, _text(1)), (None, _text(2)), (None, _text(3)), (7, _text(4)), (7, _text(5)), (8, _text(6))]
    copies = [(None, _text(1)), (7, _text(4)), (9, _text(6)), (None, _text(6))]
    similar = corpus_pipeline.drop_similar(spark, _table(spark, rows + copies), "")
    assert sorted(similar.collect(), key=str) == sorted(rows, key=str)
    assert sorted(corpus_pipeline.cut_repeats(spark, similar, "").collect(), key=str) == sorted(rows, key=str)


def test_benchmark_passages_are_found_in_documents_without_an_id_of_their_own(spark, tmp_path):
    spark.createDataFrame([(1, _text(1, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{_text(2)} {_text(1, 20)}"
    clean = [(None, _text(3)), (5, _text(4)), (6, _text(5))]
    kept = corpus_pipeline.drop_contaminated(spark, _table(spark, [(None, leak), (5, leak), (7, leak), *clean]), str(tmp_path))
    assert sorted(kept.collect(), key=str) == sorted(clean, key=str)


def test_columns_named_like_those_of_the_operators_are_kept(spark, tmp_path):
    rows = [(i, _text(i % 40, 60), 0.125, f"k{i}", i, -1) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxicity double, kept string, n_removed int, n_chars long").repartition(3)
    spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, table, str(tmp_path))
    assert clean.columns == table.columns and {r.toxicity for r in clean.collect()} == {0.125}
    cut = corpus_pipeline.cut_repeats(spark, table, "")
    assert cut.columns == table.columns
    # The second half repeats the first, so nothing is left of it.
    assert sorted(tuple(r) for r in cut.collect()) == [(i, t, x, k, n, len(t)) for i, t, x, k, n, _ in rows[:40]]

"""The stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, drop_benchmark_leaks, keep_good_text, keep_one_of_each


def _prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ta", "ri", "mo", "ne", "shu"], k=3)) for _ in range(60))


def test_rows_are_judged_by_themselves_whatever_their_ids(spark, workdir):
    leaked = _prose(4)
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(7, _prose(1)), (7, _prose(1)), (None, _prose(1)), (8, _prose(2)), (8, "too short"), (None, "too short"), (9, _prose(3)), (9, leaked), (None, leaked), (None, _prose(5))]
    columns = "doc_id bigint, text string, lang string, source string, corpus_row bigint"
    docs = spark.createDataFrame([(*r, "en", "web", 1) for r in rows], columns)  # the last column clashes with the rows' key
    for stage in (keep_good_text, keep_one_of_each, drop_benchmark_leaks):
        docs = stage(spark, docs, workdir)
    found = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert found == [(0, _prose(5)), (7, _prose(1)), (8, _prose(2)), (9, _prose(3))]


def test_empty_tables_give_no_sequences(spark, workdir):
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{k}")
        docs = spark.read.parquet(f"{workdir}/{k}")
    assert docs.count() == 0

"""Pipeline tests on a small corpus with one case per stage. The toxic words are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, replace_words, random_text

ORIGINAL = random_text(1000, 200)
ITEM = random_text(1001, 30)
TOXIC = [
    (doc_id, f"{random_text(doc_id, 20)} blorvag snarkle", "forum")
    for doc_id in range(20)
]
CLEAN = [
    *((doc_id, random_text(doc_id, 20), "forum") for doc_id in range(20, 120)),
    (200, ORIGINAL, "news"),
    (210, None, "news"),
    (211, "", None),
    (212, random_text(1002, 20_000), None),
    (213, "twice", "news"),
    (None, "without an id", "news"),
]
DUPLICATES = [
    (201, ORIGINAL.upper(), "news"),
    (202, replace_words(ORIGINAL, 0), "forum"),
    (213, "twice", "news"),
]
CONTAMINATED_ROW = (203, f"{random_text(1003, 40)} {ITEM}", "news")


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.range(120).selectExpr(
        "id AS doc_id", "CAST(id < 20 AS int) AS toxic"
    )
    labels_df.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")
    documents(spark, [(0, ITEM)]).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input rows as the pipeline runs."""
    stage_inputs = {}

    def capture_input(name, stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs[name] = docs.toArrow()
            return stage(spark, docs, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_stages_filter_expected_rows_and_mixed_corpus_is_written(
    spark, tmp_path, inputs
):
    def count_ids(rows):
        return Counter(row[0] for row in rows)

    output_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [*TOXIC, *CLEAN, *DUPLICATES, CONTAMINATED_ROW]),
    )
    assert all(
        table.column_names == inputs["toxicity"].column_names
        for table in inputs.values()
    )
    input_id_counts = {
        name: count_ids(collect_sorted_rows(table, "doc_id"))
        for name, table in inputs.items()
    }
    assert input_id_counts["near_duplicates"] == count_ids(
        [*CLEAN, *DUPLICATES, CONTAMINATED_ROW]
    )
    assert input_id_counts["decontamination"] == count_ids([*CLEAN, CONTAMINATED_ROW])
    assert input_id_counts["mixing"] == count_ids(CLEAN)
    assert input_id_counts["tokens"] == count_ids(
        [*CLEAN, *(row for row in CLEAN if row[2] or row[0] == 211)]
    )
    assert (
        count_ids(collect_sorted_rows(output_df, "doc_id")) == input_id_counts["tokens"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()

"""Tests for the five pipeline stages, each validated against the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import to_multiset


def test_each_stage_processes_persisted_output_of_previous_stage(
    spark, awkward, token_ids, tmp_path
):
    awkward.write.parquet(str(tmp_path / "documents.parquet"))
    df, stage_outputs = awkward, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == awkward.columns
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(df.collect())
    filtered, cleaned, deduplicated, mixed, packed = stage_outputs

    assert 30 < len(filtered) < awkward.count()
    assert all(len(brute_force.split_words(row.text)) >= 50 for row in filtered)

    expected_cleaned = [
        (doc_id, text)
        for doc_id, _, _, text in brute_force.line_report(filtered, filtered)
    ]
    assert (
        to_multiset(row[:2] for row in cleaned)
        == to_multiset(expected_cleaned)
        != to_multiset(row[:2] for row in filtered)
    )

    clusters = brute_force.hamming_groups(
        {brute_force.simhash(row.text) for row in cleaned}, 2
    )
    assert to_multiset(deduplicated) < to_multiset(cleaned) and len(
        deduplicated
    ) == len(set(clusters.values()))

    assert (
        set(to_multiset(mixed)) <= set(to_multiset(deduplicated))
        and max(to_multiset(mixed).values()) == 2
    )

    token_count_diffs = Counter()
    for row in mixed:
        token_count_diffs[row.doc_id] += len(token_ids(row.text))
    for row in packed:
        token_count_diffs[row.doc_id] -= row.length
    assert not any(token_count_diffs.values())

    end_to_end_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(end_to_end_df.drop("sequence_id", "offset")) == to_multiset(
        df.drop("sequence_id", "offset")
    )


def test_line_dedup_updates_character_counts(spark, awkward):
    input_df = awkward.selectExpr("*", "BIGINT(length(text)) AS n_chars")
    cleaned_df = corpus_pipeline.remove_common_lines(spark, input_df, "")
    assert cleaned_df.dtypes == input_df.dtypes
    assert cleaned_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_corpus_passes_through_all_stages(spark, corpus, tmp_path):
    corpus([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

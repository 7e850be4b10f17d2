"""Tests for quantile sketches and quality thresholds fitted per language and source."""

import numpy as np
import pytest

from ordermill.llm import quality, quantile_sketch
from ordermill.llm.queries import quality_verdicts, read_table
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    Document,
    make_edge_case_documents,
    to_multiset,
    random_text,
)


def make_symbol_heavy_text(seed):
    return random_text(seed, 100).replace(" ", " && ", 30)


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 1600), np.zeros(400))
    rows = [(n % 7, float(value)) for n, value in enumerate(values)] + [(0, None)]
    df = spark.createDataFrame(rows, "day int, value double")
    sketches_df = quantile_sketch.build_sketches(df, ["day"], "value")
    assert to_multiset(quantile_sketch.merge(sketches_df, [])) == to_multiset(
        quantile_sketch.build_sketches(df, [], "value")
    )

    quantiles = {"tenth": 0.1, "median": 0.5, "top": 0.99}
    n, *estimates = quantile_sketch.estimate_quantiles(
        sketches_df, [], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()))
    assert n == 2000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR, abs=0
    )


def test_counts_and_base_rule_failures_match_brute_force(awkward):
    def build_expected_row(document):
        counts = quality_counts(document.text)
        return document.doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0]

    assessed_df = quality.assess_quality(awkward)
    assert to_multiset(assessed_df.drop("failed_rules", "kept")) == to_multiset(
        map(build_expected_row, make_edge_case_documents())
    )
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()

    filtered_df = quality.filter_by_quality(awkward)
    assert filtered_df.columns == awkward.columns and to_multiset(
        filtered_df
    ) <= to_multiset(awkward)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        assessed_df.filter("kept").select("doc_id")
    )


def test_rejects_outliers_relative_to_language_and_source(corpus):
    inliers = [
        *(Document(n, random_text(n, 100)) for n in range(900)),
        *(
            Document(n, random_text(n, 100, letters=(9, 13)), "de", None)
            for n in range(900, 1400)
        ),
        *(
            Document(n, make_symbol_heavy_text(n), "en", "code")
            for n in range(1400, 1650)
        ),
    ]
    outliers = [
        Document(-1, inliers[900].text),
        Document(-2, inliers[0].text, "de", None),
        Document(-3, inliers[1400].text),
        Document(-4, inliers[1400].text, "en", "a source of one document"),
    ]
    rejected = (
        quality.assess_quality(corpus(inliers + outliers)).filter("NOT kept").collect()
    )
    assert {row.doc_id: row.failed_rules for row in rejected} == {
        -1: ["word_length"],
        -2: ["word_length"],
        -3: ["symbols"],
        -4: ["symbols"],
    }


def test_thresholds_fitted_on_earlier_batches_filter_new_batch(corpus):
    batches = [
        corpus([Document(n, random_text(n, 80)) for n in range(k, k + 30)])
        for k in (0, 30)
    ]
    first_sketch_df, second_sketch_df = map(quality.sketch_signals, batches)
    thresholds = quality.fit_thresholds(first_sketch_df.union(second_sketch_df))
    new_batch_df = corpus(
        [
            Document(1, random_text("new", 80)),
            Document(2, make_symbol_heavy_text("new")),
        ]
    )
    filtered_df = quality.filter_by_quality(new_batch_df, thresholds=thresholds)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_verdicts_match_held_out_labels(spark, typical_dir):
    labels_df = read_table(spark, typical_dir, "labels")
    labelled_df = quality_verdicts(spark, typical_dir).join(labels_df, "doc_id")
    base_passed_rows = labelled_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in base_passed_rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in base_passed_rows if row.quality == 0]) < 0.05


def test_empty_input_returns_no_rows(corpus):
    assert quality.assess_quality(corpus([])).isEmpty()

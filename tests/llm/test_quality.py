"""Test the quality classifier on held-out data and the quality rules against a Python reference."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dealmill.llm import queries
from dealmill.llm.quality_model import FourierFeatures, fit_quality_model, isotonic_fit
from dealmill.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    add_text_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_duplicate_corpus,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows, create_df, collect_records, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_classifier_is_accurate_and_calibrated_on_held_out_samples(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_records(queries.quality_classifier(spark, data_dir))
    assert len(scored_rows) == len(read_sample_rows(data_dir, "documents", "doc_id"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.92
    )
    assert (
        abs(np.mean([row["score"] - labels[row["doc_id"]] for row in held_out_rows]))
        < 0.06
    )


def test_scores_are_independent_of_held_out_labels_and_doc_ids(spark):
    rng = random.Random(0)
    # Deliberately corrupt the text to create low-quality documents.
    texts = [
        generate_text(rng, 80).replace(" ", " ### " if doc_id % 3 else " ")
        for doc_id in range(90)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (0, texts[0])]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)]
    flipped_labels = [
        (doc, label ^ (zlib.crc32(str(doc).encode()) % 5 == 0)) for doc, label in labels
    ]
    flipped_labels += [(None, 1), (5, None), *flipped_labels]
    baseline_df, flipped_df = (
        queries.score_quality(
            documents(spark, rows), create_df(spark, LABEL_SCHEMA, label_rows)
        )
        for label_rows in (labels, flipped_labels)
    )
    scores = dict(collect_sorted_rows(baseline_df, "doc_id", "score"))
    assert dict(collect_sorted_rows(flipped_df, "doc_id", "score")) == pytest.approx(
        scores, abs=1e-6
    )
    assert scores[None] == scores[0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[doc_id] >= 0.3) == label for doc_id, label in labels)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (4, 1)], 1.0), ([(4, 0)], 0.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    model = fit_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert set(collect_sorted_rows(model.score(docs_df), "score")) == {(score,)}


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 5000)))(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.05)


def test_isotonic_fit_pools_violators_by_weight():
    fitted = isotonic_fit(
        np.arange(4.0), np.array([0, 0.8, 0.4, 1]), np.array([1, 1, 3, 1])
    )
    assert fitted == pytest.approx(np.array([[0, 1.75, 3], [0, 0.5, 1]]))


def expected_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    rows = make_duplicate_corpus() + list(
        enumerate(["a a a", "a a a a", "x\n \nx\n \nx \n<#>"], 600)
    )
    expected = [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows]
    assert_rows(add_text_metrics(documents(spark, rows)).drop("text"), expected)


def test_quality_rules_avoid_python_udfs_and_keep_valid_sample_documents(
    spark, data_dir
):
    result_df = queries.quality_rules(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_sorted_rows(result_df)
    assert [row[:7] for row in rows] == [
        (doc, *expected_quality_metrics(texts[doc])) for doc in sorted(texts)
    ]
    outcome_counts = Counter(row[6:8] for row in rows)
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < 0.01 * outcome_counts[False, True]
    )


def test_line_frequency_counts_distinct_documents_per_host(spark, either_plan):
    rng = random.Random(0)
    bodies = [generate_text(rng, 60) for _ in range(12)]
    footer = f"Page 1 of {generate_text(rng, 50)}"
    footer_variants = [
        footer,
        f" {footer.upper()}\r",
        footer.replace("1 ", "234\t "),
    ] * 2
    rows = [
        (doc_id, f"{bodies[doc_id]}\n\n{footer_variants[doc_id]}", None)
        for doc_id in range(6)
    ]
    rows += [(6, f"{footer}\nlittle else\n{footer}", None), rows[0], (None, None, None)]
    unchanged_rows = [
        (7, f"{bodies[7]}\n{footer}", "b"),
        *((n, bodies[8], "b") for n in range(8, 20)),
    ]
    docs_df = create_df(
        spark, "doc_id bigint, text string, site string", rows + unchanged_rows
    )
    result_df = apply_quality_rules(
        docs_df, "site", QualityThresholds(max_line_documents=5)
    )
    expected = [
        (doc_id, f"{bodies[doc_id]}\n", 1, False, True) for doc_id in (0, *range(6))
    ]
    expected += [(6, "little else", 2, True, False), (None, None, 0, False, False)]
    expected += [(doc_id, text, 0, False, True) for doc_id, text, _ in unchanged_rows]
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines", "depleted", "kept"),
        expected,
    )

    lenient_thresholds = QualityThresholds(max_line_documents=5, max_line_share=1.0)
    assert (
        apply_quality_rules(docs_df, "site", lenient_thresholds)
        .where("n_removed_lines > 0")
        .isEmpty()
    )

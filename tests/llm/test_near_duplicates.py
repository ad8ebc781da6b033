"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dealmill.llm import near_duplicates, queries
from dealmill.llm.chosen_paths import ChosenPathForest, children
from dealmill.llm.near_duplicates import group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(
    rows: list[tuple], length: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + length]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if shingles[left] and 100 * len(shingles[left]) >= threshold_pct * len(
            shingles[right]
        ):
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= threshold_pct * (
                len(shingles[left]) + len(shingles[right]) - overlap
            ):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc, len(shingles[doc]), min(components[doc]), doc == min(components[doc]))
        for doc in shingles
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build ``(doc_id, text)`` rows for near-duplicate tests.

    Includes exact duplicates, star- and chain-shaped components, pairs near the similarity
    threshold, and documents that share only a passage.
    """
    rng = random.Random(0)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 100),
    ]
    texts += [base] * 20 + [
        replace_random_words(rng, base, 1 + i % 6) for i in range(60)
    ]
    texts += [f"{passage} {generate_text(rng, 5 + size)}" for size in range(30)]
    texts.append(generate_text(rng, 120))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    for size in (86, 87):
        words = [f"w{size}n{i}" for i in range(102)]
        texts += [" ".join(words), " ".join(words[:size])]
    return list(zip(rng.sample(range(-20, 900), len(texts)), texts))


def test_near_dedup_matches_brute_force_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_rows(
        queries.near_dedup(spark, data_dir), brute_force_near_duplicates(rows, 3, 85)
    )


def test_defaults_to_five_word_shingles_and_80_percent_similarity(spark):
    rows = make_near_duplicate_corpus()
    assert_rows(
        group_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS),
        brute_force_near_duplicates(rows, 5, 80),
    )


def test_small_leaf_and_block_sizes_preserve_components(spark, either_plan):
    rows = make_near_duplicate_corpus()
    grouped_df = group_near_duplicates(
        documents(spark, rows), 3, 0.85, depth=2, leaf_sets=2, block_shingles=8000
    )
    assert_rows(
        grouped_df.select(*RESULT_COLUMNS), brute_force_near_duplicates(rows, 3, 85)
    )


def test_large_component_avoids_exhaustive_comparison(spark, monkeypatch):
    rng = random.Random(1)
    base = generate_text(rng, 200)
    rows = [
        *((doc_id, replace_random_words(rng, base, 3)) for doc_id in range(500)),
        (500, base),
    ]
    monkeypatch.setattr(near_duplicates, "similar_pairs", None)
    grouped_df = group_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(grouped_df.groupBy("component_id").count()) == [(0, 501)]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (None, "A b"),
        (None, "alone"),
        (4, "a  b"),
        (4, "other"),
    ]
    expected = [(3, 1, 3, True)] * 2 + [(4, 1, 3, False), (4, 1, 4, True)]
    expected += [(None, 1, 3, False), (None, 1, None, True)]
    assert_rows(
        group_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS), expected
    )


def test_branch_collision_rate_matches_expected_probability():
    forest = ChosenPathForest(Fraction(85, 100), 0.9999, 3)
    rng = np.random.default_rng(0)
    seeds = forest.hash_functions(forest.roots())
    unions = rng.integers(-(2**63), 2**63, (400, 200))
    collisions = [
        children(union[:185], seeds) == children(union[15:], seeds) for union in unions
    ]
    assert np.mean(collisions) == pytest.approx(0.85**forest.selected, abs=0.015)
    assert np.any(collisions, axis=1).all()
    assert (1 - forest.survival(0.85)) ** len(forest.roots()) <= 1e-4

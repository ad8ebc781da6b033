"""Test word- and byte-level substring deduplication against a brute-force sliding window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm import queries
from dealmill.llm.arrays import rebatch_by_key
from dealmill.llm.frames import stored
from dealmill.llm.repeated_bytes import remove_repeated_bytes
from dealmill.llm.repeated_words import (
    _word_symbols,
    partition_by_prefix,
    remove_repeated_words,
)
from dealmill.llm.stretches import RUN_SCHEMA, WindowConfig
from dealmill.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.corpora import (
    documents,
    generate_text,
    make_duplicate_corpus,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows, create_df, collect_records, collect_sorted_rows


def bytes_of(text):
    return (text or "").encode()


def brute_force_remove_repeats(rows, tokenize, window):
    """Map each document id to its original tokens, kept tokens and removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        tokens = tokenize(text)
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            content = tokens[start : start + window]
            content = hash(content if isinstance(content, bytes) else tuple(content))
            if content in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(content)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        results[doc_id] = (
            tokens,
            kept_tokens,
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
        )
    return results


@pytest.mark.parametrize("window, subtree_leaves", [(20, 50_000), (20, 3), (3, 40)])
def test_word_dedup_matches_brute_force_across_subtree_sizes(
    spark, window, subtree_leaves
):
    rows = make_duplicate_corpus()
    expected = brute_force_remove_repeats(rows, words_of, window)
    result = collect_records(
        remove_repeated_words(documents(spark, rows), window, subtree_leaves)
    )
    assert len(result) == len(rows)
    for row in result:
        words, kept_words, spans = expected[row["doc_id"]]
        assert (words_of(row["text"]), row["removed_spans"]) == (kept_words, spans)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(kept_words),
        )
        assert spans or row["text"] == (dict(rows)[row["doc_id"]] or "")


@pytest.mark.parametrize("length, shard_stretches", [(100, 2000), (100, 1), (7, 30)])
def test_byte_dedup_matches_brute_force_across_shard_sizes(
    spark, length, shard_stretches
):
    rows = make_duplicate_corpus(seed=1)
    expected = brute_force_remove_repeats(rows, bytes_of, length)
    result = collect_records(
        remove_repeated_bytes(documents(spark, rows), length, shard_stretches)
    )
    assert len(result) == len(rows)
    for row in result:
        all_bytes, kept_bytes, spans = expected[row["doc_id"]]
        assert (row["kept_bytes"], row["removed_spans"]) == (bytes(kept_bytes), spans)
        assert (row["n_bytes"], row["n_removed"]) == (
            len(all_bytes),
            len(all_bytes) - len(kept_bytes),
        )


def test_substring_dedup_matches_brute_force_on_sample_data(spark, data_dir):
    reference = brute_force_remove_repeats(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), words_of, 20
    )
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (words, kept_words, _) in reference.items()
    ]
    assert_rows(queries.substring_dedup(spark, data_dir), expected)


def test_suffix_array_dedup_matches_brute_force_on_sample_data(spark, data_dir):
    reference = brute_force_remove_repeats(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), bytes_of, 100
    )
    expected = [
        (
            doc_id,
            len(all_bytes),
            len(all_bytes) - len(kept_bytes),
            len(spans),
            sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, (all_bytes, kept_bytes, spans) in reference.items()
    ]
    assert_rows(queries.suffix_array_dedup(spark, data_dir), expected)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "x\na b c\ny"),
        (None, "z  a b c "),
        (5, "d e f"),
    ]
    deduped_df = remove_repeated_words(documents(spark, rows), window=3)
    expected = [(5, "a b c"), (5, "a b c"), (5, "d e f"), (None, "x\ny"), (None, "z")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
    deduped_df = remove_repeated_bytes(documents(spark, rows), min_length=5)
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (5, 0),
        (5, 0),
        (5, 0),
        (None, 5),
        (None, 5),
    ]


def test_builds_suffixes_only_for_distinct_spans_sharing_an_anchor(
    spark, either_plan, monkeypatch
):
    indexed_docs = set()

    def spy_partition_by_prefix(candidates_df, *args):
        indexed_docs.update(doc for (doc,) in collect_sorted_rows(candidates_df, "doc"))
        return partition_by_prefix(candidates_df, *args)

    monkeypatch.setattr(
        "dealmill.llm.repeated_words.partition_by_prefix", spy_partition_by_prefix
    )
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 300)
    shared_passage = generate_text(rng, 40)
    rows = [(doc, duplicate_text) for doc in range(5)]
    rows += [
        (doc, f"{generate_text(rng, 30)} {shared_passage} {generate_text(rng, 30)}")
        for doc in (5, 6)
    ]
    deduped_df = remove_repeated_words(documents(spark, rows))
    expected = [
        (doc, spans)
        for doc, (_, _, spans) in brute_force_remove_repeats(rows, words_of, 20).items()
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "removed_spans") == expected
    assert indexed_docs == {5, 6}


def test_duplicate_and_edge_case_rows_do_not_mask_repeated_spans(spark, either_plan):
    cases = [
        *[((1, "p a b c d q"), "p a b c d q")] * 4,
        *[((2, "r a b c d s"), "r s")] * 2,
        *[((3, "z z z z z"), "z")] * 2,
        *[((None, "k l m n o"), "")] * 2,
        ((4, "k l m n o"), "k l m n o"),
        ((4, "a b c"), "a b c"),
        ((5, ""), ""),
        ((6, None), ""),
        ((None, None), ""),
    ]
    deduped_df = remove_repeated_words(
        documents(spark, [row for row, _ in cases]), window=4
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(doc, expected_text) for (doc, _), expected_text in cases],
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=30), min_size=1, max_size=3), st.integers(1, 12)
)
def test_span_with_unique_anchor_has_no_duplicate_windows(texts, length):
    config = WindowConfig(
        length, (length + 1) // 2, _word_symbols, bytes.split, b" ".join
    )
    ids = list(range(len(texts)))
    batch = pa.record_batch(
        {"text": list(map(" ".join, texts)), "doc": ids, "variant": ids}
    )
    docs, _, starts, counts, anchors = config.find_stretches(batch)
    anchor_by_content = {
        tuple(
            texts[doc][pos : pos + length] for pos in range(start, start + count)
        ): anchor
        for doc, start, count, anchor in zip(docs.to_pylist(), starts, counts, anchors)
    }
    anchor_counts = Counter(anchor_by_content.values())
    window_counts = Counter(sum(anchor_by_content, ()))
    for content, anchor in anchor_by_content.items():
        assert anchor_counts[anchor] > 1 or all(
            window_counts[window] == 1 for window in content
        )


@pytest.mark.parametrize("listed", [0, 1000])
def test_extends_prefixes_until_subtrees_fit_size_limit(
    spark, either_plan, monkeypatch, listed
):
    monkeypatch.setattr("dealmill.llm.repeated_words._MAX_LISTED_PREFIXES", listed)
    contents = [f"the w{i % 7} x{i} end" for i in range(60)]
    contents += [f"same old words n{i}" for i in range(60)]
    rows = [(doc, 0, 0, 2, content.encode()) for doc, content in enumerate(contents)]
    candidates_df = create_df(spark, f"{RUN_SCHEMA}, content binary", rows)
    suffixes_df = partition_by_prefix(candidates_df, 3, 10, stored)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(suffixes_df.groupBy("prefix").count())
        )
        <= 10
    )
    assert collect_sorted_rows(
        suffixes_df.filter("content = 'same old words'"), "doc"
    ) == [(60,)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 40))
def test_suffix_array_and_capped_lcp_array_match_brute_force(symbols, limit):
    text = [*symbols * 2, 0]
    suffix_array = build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefix_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    lcp_array = compute_lcp_array(np.array(text, np.uint16)[suffix_array - 1], limit)
    assert lcp_array.tolist() == [0, *(min(length, limit) for length in prefix_lengths)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 12), max_size=40), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_splits_only_at_key_boundaries(keys, input_size, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_size
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(batch.index(batch[-1]) < target_size for batch in rebatched)

"""Test sequence packing: each token packed once, no gaps, low padding and near-optimal plans."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dealmill.llm import queries
from dealmill.llm.cutting_stock import plan_bins, solve_relaxation
from dealmill.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    vocabulary_path,
)
from tests.support import collect_records


def check_packing(pieces: list[dict], rows: list[tuple], capacity: int) -> float:
    """Assert that the pieces cover the documents and sequences without gaps or overlaps.

    Return the fraction of total sequence capacity taken up by padding.
    """
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids_by_doc = {
        row[0]: np.array([*encoding.ids, 1], "<u4")
        for row, encoding in zip(rows, encodings)
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sequence_lengths.total() / (len(sequence_lengths) * capacity)


def test_packing_sample_data_has_low_padding_and_rarely_splits_short_documents(
    spark, data_dir
):
    pieces = collect_records(queries.sequence_packing(spark, data_dir))
    assert (
        check_packing(
            pieces, read_sample_rows(data_dir, "documents", "doc_id", "text"), 2048
        )
        < 0.01
    )
    short_doc_pieces = [piece for piece in pieces if piece["doc_tokens"] <= 2048]
    assert sum(piece["start"] > 0 for piece in short_doc_pieces) < 0.05 * len(
        short_doc_pieces
    )


def test_packs_edge_case_texts_and_skewed_lengths(spark, either_plan):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 20_000), *["the " * 99] * 150]
    rows = list(
        enumerate(texts + [generate_text(rng, rng.randrange(400)) for _ in range(60)])
    )
    pieces = collect_records(queries.pack_for_training(documents(spark, rows)))
    assert check_packing(pieces, rows, 2048) < 0.04


def test_concatenates_documents_that_fit_no_pattern(spark):
    rows = [(doc_id, "the " * 1100) for doc_id in range(80)]
    pieces = collect_records(queries.pack_for_training(documents(spark, rows)))
    assert check_packing(pieces, rows, 2048) < 0.03


def test_sequences_include_all_rows_and_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (None, "f g"),
        (2, None),
        (3, "h " * 19),
    ]
    pieces_df = pack_documents(
        documents(spark, rows), queries.PACKING_VOCABULARY, 1, 12, 1, 0.5
    )
    token_counts = defaultdict(int)
    for sequence in collect_records(
        assemble_sequences(pieces_df, pad_id=7, capacity=12)
    ):
        ids = np.frombuffer(sequence["token_ids"], "<u4")
        n_tokens = sequence["n_tokens"]
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 12)
        assert 7 not in ids[:n_tokens] and set(ids[n_tokens:]) <= {7}
        for doc_id, length in zip(
            sequence["doc_ids"], np.diff([*sequence["offsets"], n_tokens])
        ):
            token_counts[doc_id] += length
    assert token_counts == {1: 12, None: 3, 2: 1, 3: 20}


def test_lp_relaxation_matches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452.25, abs=0.01)
    assert (
        pattern_counts @ patterns == pytest.approx(demand, abs=0.01)
        and (patterns @ sizes <= 100).all()
    )


@pytest.mark.parametrize("scale", [1, 10**7])
def test_rounded_plan_places_nearly_all_items_in_nearly_full_bins(scale):
    lengths = np.random.default_rng(0).lognormal(3.5, 1, 5000).astype(int) % 128 + 1
    histogram = {
        size: count * scale for size, count in Counter(lengths.tolist()).items()
    }
    plan = plan_bins(histogram, 128, min_fill=0.9)
    packed_counts = Counter()
    for pattern, n_bins in plan.items():
        assert sum(size * copies for size, copies in pattern) <= 128
        packed_counts.update({size: copies * n_bins for size, copies in pattern})
    packed_size = sum(size * count for size, count in packed_counts.items())
    assert (
        packed_counts <= Counter(histogram)
        and packed_size > 0.99 * scale * lengths.sum()
    )
    assert packed_size > 0.99 * 128 * sum(plan.values())

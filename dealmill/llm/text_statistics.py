"""Language-independent document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from dealmill.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)
from dealmill.llm.words import Words, sequence_hashes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
STATISTIC_NAMES = (
    "log_words",
    "shortness",
    "log_word_length",
    "word_length_spread",
    "short_words",
    "log_line_words",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    *_BYTE_CLASSES,
)


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    offsets = counts_to_offsets(counts)
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes[start:end].sort()
    is_run_start = run_start_mask(sorted_hashes)
    is_run_start[offsets[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, offsets)
    max_frequency = np.zeros(len(counts))
    run_lengths = np.diff(run_starts, append=len(sorted_hashes))
    max_frequency[counts > 0] = np.maximum.reduceat(
        run_lengths, run_offsets[:-1][counts > 0]
    )
    denominator = np.maximum(counts, 1)
    return (counts - np.diff(run_offsets)) / denominator, max_frequency / denominator


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite values per text, in ``STATISTIC_NAMES`` order. Nulls count as empty."""
    data, offsets = flatten_bytes(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    features = {
        name: np.sqrt(
            histograms[:, list(byte_values)].sum(axis=1)
            / np.maximum(np.diff(offsets), 1)
        )
        for name, byte_values in _BYTE_CLASSES.items()
    }

    words = Words.of(texts)
    hashes, word_counts = words.hashes(), words.counts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / np.maximum(word_counts, 1)

    equals_previous = ~run_start_mask(hashes)
    equals_previous[words.offsets[:-1][word_counts > 0]] = False
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigram_hashes = sequence_hashes(hashes, 3)[
        concat_ranges(words.offsets[:-1], trigram_counts)
    ]
    line_offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(data == 0x0A)), words.offsets
    )
    line_counts = np.diff(np.searchsorted(line_offsets, words.offsets))
    mean_length = mean_over_words(words.lengths)
    variance = np.maximum(mean_over_words(words.lengths**2) - mean_length**2, 0)

    features["repeated_words"], features["commonest_word"] = _repetition_ratios(
        hashes, word_counts
    )
    features |= {
        "log_words": np.log1p(word_counts),
        "shortness": 1 / np.sqrt(1 + word_counts),
        "log_word_length": np.log1p(mean_length),
        "word_length_spread": np.sqrt(variance) / np.maximum(mean_length, 1),
        "short_words": mean_over_words((words.lengths >= 2) & (words.lengths <= 3)),
        "log_line_words": np.log1p(word_counts / np.maximum(line_counts, 1)),
        "doubled_words": mean_over_words(equals_previous),
        "repeated_triples": _repetition_ratios(trigram_hashes, trigram_counts)[0],
        "repeated_lines": _repetition_ratios(
            segment_sums(hashes, line_offsets), line_counts
        )[0],
    }
    return np.column_stack([features[name] for name in STATISTIC_NAMES])

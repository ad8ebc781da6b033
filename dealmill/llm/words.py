"""Word splitting for batches of texts, and 64-bit hashing of words and word sequences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dealmill.llm.arrays import flatten_bytes, concat_ranges, segment_sums

# Only these six ASCII whitespace characters separate words.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{SPACE_CLASS}]+"

# The odd constants of the SplitMix64 generator.
_HASH_STEP = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(_HASH_STEP)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def sequence_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` 64-bit symbols by repeatedly doubling the window."""
    hashes, window_size = symbols, 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes[:-step] * np.uint64(_HASH_STEP)
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes * np.uint64(_MIX_MULTIPLIERS[0])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """Word byte ranges in ``data``. Text ``i`` has words ``offsets[i] .. offsets[i + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split strings or UTF-8 binaries into words. Null values have no words."""
        data, text_offsets = flatten_bytes(texts)
        in_word = ~is_space(data)
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each full word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = uint64_view[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + byte_offsets.view(np.uint64))
        )
        return hashes + self.lengths.view(np.uint64)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles and the shingle count of each text.

        A text with fewer words has one shingle covering all of them; a text with no words has none.
        """
        hashes, counts = self.hashes(), self.counts
        shingles = sequence_hashes(
            np.concatenate([hashes, np.zeros(length, np.uint64)]), length
        )
        short_texts = np.flatnonzero((counts > 0) & (counts < length))
        positions = concat_ranges(0, counts[short_texts]).view(np.uint64)
        positional_hashes = mix64(
            hashes[concat_ranges(self.offsets[short_texts], counts[short_texts])]
            + mix64(positions)
        )
        shingles[self.offsets[short_texts]] = segment_sums(
            positional_hashes, np.append(0, np.cumsum(counts[short_texts]))
        )
        shingle_counts = np.maximum(counts - length + 1, counts > 0)
        return (
            shingles[concat_ranges(self.offsets[:-1], shingle_counts)],
            shingle_counts,
        )

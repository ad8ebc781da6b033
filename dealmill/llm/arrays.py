"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs of ``counts`` items begins, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + count - 1``, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first of each run of equal values."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    borders = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return borders[::2], borders[1::2]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets; 0 for an empty run."""
    totals = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, totals.dtype), totals])[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some strings or binaries, nulls as empty, and the offset of each."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each two item offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Divide items into consecutive portions that exceed ``budget`` by at most one item."""
    firsts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // budget))
    return [slice(*ends) for ends in pairwise([*firsts.tolist(), len(sizes)])]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by an integer ``key`` at the first change of key after ``rows`` rows."""
    held, held_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        borders = np.flatnonzero(run_start_mask(keys))[int(keys[0] == last_key) :]
        last_key, taken = keys[-1], 0
        while (following := np.searchsorted(borders, taken + rows - held_rows)) < len(
            borders
        ):
            yield pa.concat_batches([*held, batch[taken : borders[following]]])
            held, held_rows, taken = [], 0, borders[following]
        held.append(batch[taken:])
        held_rows += len(batch) - taken
    if held:
        yield pa.concat_batches(held)

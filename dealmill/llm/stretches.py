"""Candidate generation for substring deduplication: select the parts of a corpus to index.

A *window* is a fixed number of consecutive words or bytes. Its *anchor* (minimizer) is the smallest
hash among the shorter n-grams inside it, so equal windows have equal anchors (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Consecutive windows with the same anchor form a *stretch*. A stretch
with a unique anchor cannot contain a duplicate. All others are *candidates* (the ``suspects``
column), which are deduplicated by content and indexed. The index returns the first occurrence of
every window; all other candidate windows are duplicates.

Hashes only select what to compare. A collision adds candidates but never changes the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    struct,
    transform,
)

from dealmill.llm import frames
from dealmill.llm.arrays import run_start_mask, counts_to_offsets, concat_ranges
from dealmill.llm.words import sequence_hashes

# A window's start position in the corpus. Sorting by these columns puts earlier windows first.
POSITION_COLUMNS = ("doc", "variant", "start")
RUN_SCHEMA = "doc bigint, variant bigint, start int, windows int"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Larger than any text length, so a (document index, offset) pair can be encoded as one integer.
_DOCUMENT_STRIDE = 2**32

Spans = list[tuple[int, int]]


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for windows of ``length`` units, with anchors of ``anchor_length`` units.

    ``symbols`` returns a 64-bit value for each unit in a batch of texts, and each text's offset.
    ``split`` splits one text into units, and ``join`` serialises a sequence of units unambiguously.
    """

    length: int
    anchor_length: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]

    def __post_init__(self):
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "A window needs at least one unit and must hold its anchor"
            )

    def find_stretches(self, batch: pa.RecordBatch) -> frames.Columns:
        """Group all windows in a batch of documents into stretches."""
        symbols, offsets = self.symbols(batch["text"])
        ngrams_per_window = self.length - self.anchor_length + 1
        padded = np.concatenate([symbols, np.zeros(self.length, np.uint64)])
        hashes = sequence_hashes(padded, self.anchor_length)
        anchors = _sliding_minimum(hashes, ngrams_per_window)

        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = run_start_mask(anchors)
        is_boundary[offsets] = is_boundary[window_ends] = True
        # Periodic text can repeat within one stretch. Splitting where its anchor first recurs
        # produces two stretches with that anchor, so both become candidates.
        recurrences = np.flatnonzero(
            (hashes[ngrams_per_window - 1 :] == anchors) & ~is_boundary
        )
        is_boundary[
            recurrences[
                run_start_mask(
                    np.searchsorted(np.flatnonzero(is_boundary), recurrences)
                )
            ]
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        chunk_counts = -(-np.diff(boundaries) // ngrams_per_window)
        starts = np.repeat(
            boundaries[:-1], chunk_counts
        ) + ngrams_per_window * concat_ranges(0, chunk_counts)
        counts = np.diff(starts, append=offsets[-1])
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[doc_indices]
        doc_indices, starts, counts = (
            doc_indices[in_bounds],
            starts[in_bounds],
            counts[in_bounds],
        )
        keys = [batch[name].take(doc_indices) for name in POSITION_COLUMNS[:2]]
        return [
            *keys,
            starts - offsets[doc_indices],
            counts,
            anchors[starts].view(np.int64),
        ]

    def spell_suspects(self, batch: pa.RecordBatch) -> frames.Columns:
        """Explode ``suspects`` into one row per candidate stretch and extract its content."""
        starts, counts, offsets = _unpack_runs(batch["suspects"])
        bounds = list(
            zip(starts.tolist(), (starts + counts + self.length - 1).tolist())
        )
        contents = []
        for text, lo, hi in zip(batch["text"].to_pylist(), offsets, offsets[1:]):
            units = self.split(text)
            contents += [self.join(units[start:end]) for start, end in bounds[lo:hi]]
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        keys = [batch[name].take(doc_indices) for name in POSITION_COLUMNS[:2]]
        candidates = pa.RecordBatch.from_struct_array(batch["suspects"].flatten())
        return [*keys, *candidates.columns, contents]

    def repeated_spans(
        self, candidates: pa.Array, first_occurrences: pa.Array
    ) -> list[Spans]:
        """Return the maximal ranges of units covered by duplicate windows in each document."""
        boundaries = []
        for starts, counts, offsets in map(
            _unpack_runs, (candidates, first_occurrences)
        ):
            base = (
                np.repeat(np.arange(len(candidates)), np.diff(offsets))
                * _DOCUMENT_STRIDE
            )
            boundaries += [base + starts, base + starts + counts]
        # First occurrences are a subset of the candidates, so unpaired boundaries delimit the rest.
        positions, boundary_counts = np.unique(
            np.concatenate(boundaries), return_counts=True
        )
        starts, ends = positions[boundary_counts % 2 == 1].reshape(-1, 2).T + [
            [0],
            [self.length - 1],
        ]
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)
        offsets = np.searchsorted(
            starts, np.arange(len(candidates) + 1) * _DOCUMENT_STRIDE
        )
        spans = list(
            zip(
                (starts % _DOCUMENT_STRIDE).tolist(), (ends % _DOCUMENT_STRIDE).tolist()
            )
        )
        return [spans[lo:hi] for lo, hi in pairwise(offsets)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _unpack_runs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    runs = lists.flatten()
    offsets = counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return runs.field("start").to_numpy(), runs.field("windows").to_numpy(), offsets


def without(text: bytes, spans: Spans) -> bytes:
    """Remove the given byte ranges from ``text``. The ranges must be in ascending order."""
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def sort_by_corpus_position(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort stretches or windows by corpus position, earliest first."""
    return batch.sort_by([(name, "ascending") for name in POSITION_COLUMNS])


def deduplicate_by_content(stretches: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the earliest row for each ``content``, with partial aggregation before the shuffle.

    ``aggregates`` are additional aggregate expressions computed over each group of duplicates.
    """
    other_cols = [
        name for name in stretches.columns if name not in (*POSITION_COLUMNS, "content")
    ]
    earliest = F.min(struct(*POSITION_COLUMNS, *other_cols)).alias("first")
    return (
        stretches.groupBy("content")
        .agg(earliest, *aggregates)
        .select("first.*", "*")
        .drop("first")
    )


def remove_repeats(
    documents: DataFrame,
    window_config: WindowConfig,
    find_first_occurrences: Callable[[DataFrame, frames.Materialiser], DataFrame],
    remove_spans: Callable[[pa.Array, list[Spans]], frames.Columns],
    schema: str,
    details: Sequence[str] = ("anchor",),
) -> DataFrame:
    """Find the duplicate spans in each document and add the columns returned by ``remove_spans``.

    ``find_first_occurrences`` implements the index. It takes the distinct candidates
    (``RUN_SCHEMA``, ``details`` and ``content``) and returns the runs of windows with no earlier
    occurrence among them. Optional columns are shuffled only if listed in ``details``: ``anchor``,
    ``sharers`` (the stretch count for that anchor) and ``copies`` (the count for that content).
    """
    detail_cols = [name for name in ("anchor", "sharers") if name in details]
    key = frames.document_key()
    text = frames.text_or_empty().cast("binary")
    texts = documents.select(text.alias("text"), *frames.alias_columns(key))
    spark = documents.sparkSession
    with frames.interim_tables(spark) as materialise:
        with frames.interim_tables(spark) as materialise_scratch:
            stretch_schema = f"{RUN_SCHEMA}, anchor bigint"
            stretches = materialise_scratch(
                frames.map_batches(
                    texts,
                    window_config.find_stretches,
                    stretch_schema,
                    frames.CACHE_SIZED_BYTES,
                )
            )
            anchor_counts = stretches.groupBy("anchor").agg(count("*").alias("sharers"))
            candidates = materialise(
                frames.salted_join(
                    stretches,
                    anchor_counts.filter("sharers > 1"),
                    ["anchor"],
                    POSITION_COLUMNS,
                )
                .groupBy(*key)
                .agg(
                    collect_set(struct("start", "windows", *detail_cols)).alias(
                        "suspects"
                    )
                )
            )
        with_content = frames.map_batches(
            texts.join(candidates, list(key)),
            window_config.spell_suspects,
            ", ".join(
                [
                    RUN_SCHEMA,
                    *(f"{name} bigint" for name in detail_cols),
                    "content binary",
                ]
            ),
        )
        distinct = deduplicate_by_content(with_content, count("*").alias("copies"))
        first_occurrences = (
            find_first_occurrences(
                materialise(
                    distinct.select(*POSITION_COLUMNS, "windows", *details, "content")
                ),
                materialise,
            )
            .groupBy(*key)
            .agg(collect_list(struct("start", "windows")).alias("firsts"))
        )
        without_details = transform(
            "suspects", lambda stretch: stretch.dropFields(*detail_cols)
        )
        document_runs = candidates.withColumn("suspects", without_details).join(
            first_occurrences, list(key), "left"
        )
        joined, struct_col = frames.left_join_as_struct(
            documents, key, frames.stored(document_runs)
        )

    def deduplicate_batch(
        texts: pa.Array, candidates: pa.Array, first_occurrences: pa.Array
    ) -> frames.Columns:
        return remove_spans(
            texts, window_config.repeated_spans(candidates, first_occurrences)
        )

    inputs = [text, col(struct_col)["suspects"], col(struct_col)["firsts"]]
    return frames.extend(joined, deduplicate_batch, inputs, schema).drop(struct_col)

"""Byte-level substring deduplication using suffix arrays and the Burrows-Wheeler transform (BWT).

Equal windows have equal anchors, so partitioning the candidate stretches by anchor gives shards
that can be indexed independently. Within a shard, backward extension on the BWT computes the
longest common prefix (LCP) of adjacent suffixes, capped at the minimum length. Adjacent suffixes
whose LCP reaches that cap start with the same window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, substring, xxhash64

from dealmill.llm import frames, stretches
from dealmill.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    find_true_runs,
)
from dealmill.llm.stretches import (
    POSITION_COLUMNS,
    RUN_SCHEMA,
    SPANS_TYPE,
    sort_by_corpus_position,
    without,
)
from dealmill.llm.suffix_array import compute_lcp_array, build_suffix_array
from dealmill.operators.groups import join_lookup_table


def _byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return data.astype(np.uint64), offsets


def _split_skewed_anchors(
    candidates: DataFrame,
    length: int,
    max_stretches: int,
    materialise: frames.Materialiser,
) -> DataFrame:
    """Split anchors with over ``max_stretches`` stretches, re-keying each window by its own hash."""
    anchor_counts = candidates.groupBy("anchor").count()
    skewed_anchors = materialise(
        anchor_counts.filter(f"count > {max_stretches}").selectExpr(
            "anchor", "true crowded"
        )
    )
    if skewed_anchors.isEmpty():
        return candidates
    flagged = join_lookup_table(
        candidates, skewed_anchors, ["anchor"], POSITION_COLUMNS
    )
    window = substring("content", col("skipped") + 1, length)
    single_windows = (
        flagged.filter("crowded")
        .withColumn("skipped", explode(sequence(lit(0), col("windows") - 1)))
        .select(
            "doc", "variant", expr("start + skipped as start"), window.alias("content")
        )
    )
    rekeyed = stretches.deduplicate_by_content(single_windows).withColumns(
        {"windows": lit(1), "anchor": xxhash64("content")}
    )
    return flagged.filter("crowded is null").drop("crowded").unionByName(rekeyed)


def _search_index(shard: pa.RecordBatch, length: int) -> frames.Columns:
    """Build a suffix array over a shard and return its runs of first-occurrence windows."""
    shard = sort_by_corpus_position(shard)
    data, offsets = flatten_bytes(shard["content"])
    # Insert a separator after each stretch so runs of windows cannot merge across stretches.
    text = np.append(
        np.insert(data.astype(np.uint16) + 1, offsets[1:], 1), np.uint16(0)
    )
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        compute_lcp_array(text[suffix_array - 1], length) < length
    )

    sentinel = len(text)
    window_at = np.full(len(text), sentinel, np.int32)
    window_starts = concat_ranges(offsets[:-1], shard["windows"].to_numpy())
    window_at[window_starts] = window_starts
    is_first = np.zeros(len(text) + 1, bool)
    is_first[np.minimum.reduceat(window_at[suffix_array], group_starts)] = True

    starts, ends = find_true_runs(is_first[:sentinel])
    stretch_indices = np.searchsorted(offsets, starts, "right") - 1
    doc, variant, stretch_starts = (
        shard[name].to_numpy()[stretch_indices] for name in POSITION_COLUMNS
    )
    return [
        doc,
        variant,
        stretch_starts + starts - offsets[stretch_indices],
        ends - starts,
    ]


def _find_first_occurrences(shard: pa.RecordBatch, length: int) -> frames.Columns:
    """Find first occurrences in a shard. Stretches with a unique anchor need no comparison."""
    is_new_anchor = run_start_mask(shard["anchor"].to_numpy())
    is_singleton = is_new_anchor & np.roll(is_new_anchor, -1)
    singleton_runs = (
        shard.filter(is_singleton).select([*POSITION_COLUMNS, "windows"]).columns
    )
    return list(
        map(
            np.concatenate,
            zip(singleton_runs, _search_index(shard.filter(~is_singleton), length)),
        )
    )


def _remove_byte_spans(texts: pa.Array, spans: list[stretches.Spans]) -> frames.Columns:
    original_texts = texts.to_pylist()
    cleaned_texts = list(map(without, original_texts, spans))
    removed_counts = [
        len(text) - len(cleaned) for text, cleaned in zip(original_texts, cleaned_texts)
    ]
    return [cleaned_texts, list(map(len, original_texts)), removed_counts, spans]


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 100, shard_stretches: int = 2000
) -> DataFrame:
    """Deduplicate ``text`` by dropping each ``min_length``-byte substring that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Substrings are
    matched against the original input, may overlap and never cross documents. Adds ``kept_bytes``
    (binary, because a span may split a multi-byte character), ``n_bytes``, ``n_removed`` and
    ``removed_spans`` (maximal UTF-8 byte ranges, end exclusive).

    A null text is treated as empty, and a text shorter than ``min_length`` is unchanged. Rows with
    the same id and text count as one document and get the same result; null ids sort last.

    Each index holds about ``shard_stretches`` stretches, and at most nine times that number.
    """

    def find_first_occurrences(
        candidates: DataFrame, materialise: frames.Materialiser
    ) -> DataFrame:
        rebalanced = _split_skewed_anchors(
            candidates, min_length, 8 * shard_stretches, materialise
        )
        search = partial(_find_first_occurrences, length=min_length)
        return frames.map_groups(
            rebalanced, "anchor", search, RUN_SCHEMA, shard_stretches
        )

    anchor_length = min(32, (min_length + 1) // 2)
    window_config = stretches.WindowConfig(
        min_length, anchor_length, _byte_symbols, bytes, bytes
    )
    schema = f"kept_bytes binary, n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    return stretches.remove_repeats(
        documents, window_config, find_first_occurrences, _remove_byte_spans, schema
    )

"""Word-level substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus is far too large for one machine, but the subtree under any prefix can
be built independently (Mansour, Allam, Skiadopoulos and Kalnis, "ERA", 2011). Prefixes start at one
word, and those shared by too many suffixes are extended until every subtree fits in a task. An
internal node whose depth equals the window length marks a duplicate, and its earliest leaf is the
occurrence to keep. Overlapping duplicates in a document are merged into maximal spans and removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from dealmill.llm import frames, stretches
from dealmill.llm.arrays import flatten_bytes
from dealmill.llm.stretches import (
    POSITION_COLUMNS,
    RUN_SCHEMA,
    SPANS_TYPE,
    sort_by_corpus_position,
    without,
)
from dealmill.llm.words import Words
from dealmill.operators.stacking import union_by_name

_MAX_LISTED_PREFIXES = 50_000


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return words.hashes(), words.offsets


def _leading_words(n_words: int) -> Column:
    return F.slice("words", col("skipped") + 1, n_words)


def _flag_skewed_prefixes(
    suffixes: DataFrame, max_suffixes: int, materialise: frames.Materialiser
) -> DataFrame | None:
    """Flag rows whose ``prefix`` has over ``max_suffixes`` suffixes. Return None if none do."""
    skewed_prefixes = materialise(
        suffixes.groupBy("prefix").count().filter(col("count") > max_suffixes)
    )
    prefix_literals = [
        f"{prefix}L" for prefix, _ in skewed_prefixes.take(_MAX_LISTED_PREFIXES + 1)
    ]
    if not prefix_literals:
        return None
    if len(prefix_literals) <= _MAX_LISTED_PREFIXES:
        return suffixes.withColumn(
            "crowded", expr(f"prefix in ({', '.join(prefix_literals)})")
        )
    with_counts = frames.salted_join(
        suffixes, skewed_prefixes, ["prefix"], POSITION_COLUMNS, "left"
    )
    return materialise(
        with_counts.withColumn("crowded", isnotnull("count")).drop("count")
    )


def partition_by_prefix(
    candidates: DataFrame,
    depth: int,
    subtree_leaves: int,
    materialise: frames.Materialiser,
) -> DataFrame:
    """Return each suffix, truncated to ``depth`` words, with a ``prefix`` hash as partition key.

    The key hashes the shortest prefix of 1, 2, 4, ... words shared by at most ``subtree_leaves``
    suffixes. If more suffixes than that match on all ``depth`` words, their subtree is a single
    node, and only its earliest leaf is returned.
    """
    pending = (
        candidates.select(
            *POSITION_COLUMNS,
            "windows",
            split(expr("string(content)"), " ").alias("words"),
        )
        .withColumn("skipped", explode(sequence(lit(0), col("windows") - 1)))
        .withColumn("start", expr("start + skipped"))
    )
    leaf_cols = [
        *POSITION_COLUMNS,
        "prefix",
        concat_ws(" ", _leading_words(depth)).alias("content"),
    ]
    assigned, prefix_length = [], 0
    while prefix_length < depth:
        prefix_length = min(max(1, 2 * prefix_length), depth)
        pending = pending.withColumn("prefix", xxhash64(_leading_words(prefix_length)))
        flagged = _flag_skewed_prefixes(pending, subtree_leaves, materialise)
        if flagged is None:
            return union_by_name([*assigned, pending.select(leaf_cols)])
        assigned.append(flagged.filter("not crowded").select(leaf_cols))
        pending = flagged.filter("crowded")
    return union_by_name(
        [
            *assigned,
            materialise(stretches.deduplicate_by_content(pending.select(leaf_cols))),
        ]
    )


def find_nodes_at_depth(
    suffixes: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and node ids of suffixes under internal nodes ``depth`` words deep.

    The tree is built from the root, one level at a time. Each node's suffixes are grouped by their
    next word. A child with a single suffix is a leaf and is not expanded further.
    """
    words = pc.split_pattern(suffixes.cast(pa.binary()), " ").flatten()
    suffix_indices = np.arange(len(suffixes))
    node_ids = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        labels = words.take(suffix_indices * depth + level).dictionary_encode()
        edges = pa.array(node_ids * len(labels.dictionary) + labels.indices.to_numpy())
        child_ids = edges.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_internal = np.bincount(child_ids)[child_ids] > 1
        suffix_indices = suffix_indices[is_internal]
        node_ids = child_ids[is_internal]
    return suffix_indices, node_ids


def _find_first_occurrences(subtrees: pa.RecordBatch, depth: int) -> frames.Columns:
    """Return the earliest occurrence of each distinct ``depth``-word window in the subtrees."""
    leaves = sort_by_corpus_position(subtrees)
    suffix_indices, node_ids = find_nodes_at_depth(leaves["content"], depth)
    is_first = np.ones(len(leaves), bool)
    is_first[suffix_indices] = False
    is_first[suffix_indices[np.unique(node_ids, return_index=True)[1]]] = True
    positions = leaves.select(POSITION_COLUMNS).filter(is_first)
    return [*positions.columns, np.ones(len(positions), np.int32)]


def _remove_word_spans(texts: pa.Array, spans: list[stretches.Spans]) -> frames.Columns:
    """Remove each span and its trailing whitespace, or its leading whitespace if it ends the text."""
    words, (_, text_offsets) = Words.of(texts), flatten_bytes(texts)

    def to_byte_range(doc_index: int, start: int, end: int) -> tuple[int, int]:
        word_slice = slice(*words.offsets[doc_index : doc_index + 2])
        starts = words.starts[word_slice]
        lengths = words.lengths[word_slice]
        text_start, text_end = text_offsets[doc_index : doc_index + 2]
        if end < len(starts):
            return starts[start] - text_start, starts[end] - text_start
        prev_word_end = starts[start - 1] + lengths[start - 1] if start else text_start
        return prev_word_end - text_start, text_end - text_start

    cleaned_texts = [
        without(text, [to_byte_range(doc_index, *span) for span in spans[doc_index]])
        for doc_index, text in enumerate(texts.to_pylist())
    ]
    removed_counts = [
        sum(end - start for start, end in doc_spans) for doc_spans in spans
    ]
    return [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        removed_counts,
        spans,
    ]


def remove_repeated_words(
    documents: DataFrame,
    window: int = 20,
    subtree_leaves: int = 50_000,
    passes: int = 2,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Sequences are
    matched word by word against the original input, ignoring whitespace. The rest of the text is
    unchanged. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (word positions, end exclusive).

    A null text becomes empty, and a text shorter than the window is unchanged. Rows with the same
    id and text count as one document and get the same result; null ids sort last.

    ``subtree_leaves`` bounds memory per task. The subtrees are built in ``passes`` sequential
    batches, which limits peak shuffle disk usage. Neither setting affects the result.
    """

    def find_first_occurrences(
        candidates: DataFrame, materialise: frames.Materialiser
    ) -> DataFrame:
        # Equal windows have equal anchors. If all stretches with an anchor are identical, the
        # earliest one cannot share a window with any other candidate and can skip the suffix tree.
        is_singleton = col("copies") == col("sharers")
        suffixes = partition_by_prefix(
            candidates.filter(~is_singleton), window, subtree_leaves, materialise
        )
        buckets = (
            suffixes.filter(pmod("prefix", passes) == bucket_id)
            for bucket_id in range(passes)
        )
        search = partial(_find_first_occurrences, depth=window)
        bucket_results = [
            materialise(
                frames.map_groups(bucket, "prefix", search, RUN_SCHEMA, subtree_leaves)
            )
            for bucket in buckets
        ]
        return union_by_name(
            [
                *bucket_results,
                candidates.filter(is_singleton).select(*POSITION_COLUMNS, "windows"),
            ]
        )

    window_config = stretches.WindowConfig(
        window, (window + 1) // 2, _word_symbols, bytes.split, b" ".join
    )
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    return stretches.remove_repeats(
        documents,
        window_config,
        find_first_occurrences,
        _remove_word_spans,
        schema,
        details=("sharers", "copies"),
    )

"""Pack documents into training sequences with little padding and few document splits.

The planner receives only the length histogram and returns packing patterns with their repeat
counts. Pieces (document chunks) of the same length are ranked, then assigned to sequences by rank.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from dealmill.llm import frames
from dealmill.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from dealmill.llm.cutting_stock import Pattern, plan_bins
from dealmill.llm.vocabularies import (
    ID_TYPE,
    Vocabulary,
    encodable_text,
    load_vocabulary,
)
from dealmill.operators.groups import Groups, join_lookup_table

_ID_BYTES = ID_TYPE.itemsize
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_OUTPUT_COLUMNS = (
    "doc_id start length ids_crc32 doc_tokens sequence_id offset token_ids".split()
)
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "per_sequence")
# Pieces not assigned to a pattern are concatenated in groups of this size, each within one task.
_CHAIN_PIECES = 8192


def _tokenise(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document into pieces of ``capacity`` tokens; the last may be shorter."""
    vocabulary_broadcast = frames.broadcast_to_workers(
        documents.sparkSession, vocabulary
    )

    def encode_and_chunk(batch: pa.RecordBatch) -> frames.Columns:
        ids, offsets = vocabulary_broadcast.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = capacity * concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        token_ids = to_binary_array(ids, counts_to_offsets(lengths))
        return [
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            token_ids,
        ]

    texts = documents.select(
        encodable_text().alias("text"), col("doc_id").cast("bigint")
    )
    return frames.map_batches(
        texts.toDF("text", "doc_id"), encode_and_chunk, _PIECE_SCHEMA
    )


def _build_slot_table(plan: dict[Pattern, int], histogram: dict[int, int]) -> pa.Table:
    """Map each size's rank ranges to sequences, with one row per size in each pattern.

    Unassigned ranks have a null ``per_sequence`` and are numbered starting at ``first_sequence``.
    """
    rows = []
    assigned = Counter()
    num_sequences = 0
    num_unassigned = 0
    for pattern, num_bins in plan.items():
        for size, per_bin in pattern:
            rows.append(
                (
                    size,
                    assigned[size],
                    assigned[size] + num_bins * per_bin,
                    num_sequences,
                    per_bin,
                )
            )
            assigned[size] += num_bins * per_bin
        num_sequences += num_bins
    for size, count in sorted(histogram.items(), reverse=True):
        rows.append((size, assigned[size], count, num_unassigned, None))
        num_unassigned += count - assigned[size]
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist([dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema)


def _concat_and_chunk(
    unassigned: DataFrame, first_sequence: int, capacity: int
) -> DataFrame:
    """Concatenate pieces in ``number`` order, splitting any that cross a sequence boundary."""
    grouped = unassigned.withColumn("chain", expr(f"number div {_CHAIN_PIECES}"))
    with_offsets = grouped.withColumn(
        "end", F.sum("length").over(Window.partitionBy("chain").orderBy("number"))
    ).withColumn("begin", expr("end - length"))
    spanned_sequences = expr(
        f"sequence(begin div {capacity}, (end - 1) div {capacity})"
    )
    return with_offsets.withColumn("nth", explode(spanned_sequences)).selectExpr(
        "piece",
        f"{first_sequence} + chain * {_CHAIN_PIECES} + nth as sequence_id",
        f"greatest(nth * {capacity} - begin, 0) as skipped",
        f"least(end, (nth + 1) * {capacity}) - greatest(begin, nth * {capacity}) as length",
        f"greatest(begin - nth * {capacity}, 0) as offset",
    )


def _assign_slot_numbers(
    pieces: DataFrame, capacity: int, length_step: int, min_fill: float
) -> tuple[DataFrame, int]:
    """Add ``number`` from :func:`_build_slot_table`; also return the planned sequence count."""
    size = expr(f"(length + {length_step - 1}) div {length_step}").alias("size")
    with_sizes = pieces.select("piece", "doc_id", "start", "length", size)
    # The collect is bounded by the number of distinct sizes, and the broadcast by its square.
    histogram = dict(with_sizes.groupBy("size").count().collect())
    plan = plan_bins(histogram, capacity // length_step, min_fill)

    ranked = Groups.measure(with_sizes, "size").number(
        with_sizes, ["doc_id", "start", "piece"], "rank"
    )
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan, histogram))
    in_rank_range = "rank > first_rank and rank <= end_rank"
    with_slots = ranked.join(broadcast(slots), "size").filter(in_rank_range)
    slot_number = expr(
        "first_sequence + (rank - 1 - first_rank) div coalesce(per_sequence, 1)"
    )
    return frames.stored(with_slots.withColumn("number", slot_number)), sum(
        plan.values()
    )


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 2048,
    length_step: int = 8,
    min_fill: float = 0.97,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into ``capacity``-token sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence (pieces are contiguous), ``token_ids``
    (little-endian 32-bit) and their checksum ``ids_crc32``. Each token belongs to exactly one
    piece. A null or empty text yields only ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Other input columns are ignored.

    The planner rounds lengths up to multiples of ``length_step``, so its cost grows with
    ``capacity / length_step``. Documents longer than a sequence are split. A document may be split
    once more if rounding leaves it unassigned or no pattern containing it reaches ``min_fill``.
    """
    if capacity < 1 or length_step < 1 or capacity % length_step:
        raise ValueError("The capacity must be a positive multiple of the length step")
    vocabulary = load_vocabulary(documents.sparkSession, vocabulary_path)
    pieces = _tokenise(documents, vocabulary, end_id, capacity)
    pieces = frames.stored(pieces.withColumn("piece", monotonically_increasing_id()))
    numbered, num_planned = _assign_slot_numbers(
        pieces, capacity, length_step, min_fill
    )
    checksum = {"ids_crc32": crc32("token_ids")}

    sequence_window = Window.partitionBy("number").orderBy(desc("size"), "rank")
    assignments = numbered.filter("per_sequence is not null").select(
        "piece",
        col("number").alias("sequence_id"),
        (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
    )
    # Build the hash table on the narrow assignments so token ids stream without a sort or spill.
    whole_pieces = pieces.withColumns(checksum).join(
        assignments.hint("shuffle_hash"), "piece"
    )

    slices = _concat_and_chunk(
        numbered.filter("per_sequence is null"), num_planned, capacity
    )
    byte_offset, byte_length = (
        col(name).cast("int") * _ID_BYTES for name in ("skipped", "length")
    )
    split_pieces = join_lookup_table(
        pieces.drop("length"), slices, ["piece"], ["piece"], "inner"
    ).withColumns(
        {
            "start": expr("start + skipped"),
            "token_ids": substring("token_ids", byte_offset + 1, byte_length),
        }
    )
    return whole_pieces.select(_OUTPUT_COLUMNS).union(
        split_pieces.withColumns(checksum).select(_OUTPUT_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, ready for a training data loader.

    ``token_ids`` is padded to ``capacity`` unless ``n_tokens`` is already a power of two.
    ``doc_ids`` and ``offsets`` give each document's start position, for building attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, (padded_length * _ID_BYTES).cast("int"), padding).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )

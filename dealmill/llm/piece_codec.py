"""SentencePiece encoding via suffix-array matching, and decoding.

Each task concatenates the uncached words in its batch and builds a suffix array. Two binary
searches per piece find all its occurrences, which are the edges of the segmentation lattice. The
lattice splits into independent segments at every *boundary*, a position that no edge spans. Edges
are sorted by their offset from the previous boundary and relaxed left to right, vectorised across
segments. Text without spaces, such as Chinese or encoded data, therefore takes about as few steps
as prose.

* For a unigram model, the edge with the highest cumulative score is selected at each position.
* For a BPE model, a sequence of pieces is the correct encoding if and only if every adjacent pair
  re-encodes to itself in isolation. Only one edge into each position passes this check, and it is
  selected. User-defined pieces are matched first, leftmost-longest, and are never merged.

The SentencePiece library is used only to normalise the text, and the token ids match its output.
"""

import struct
from collections.abc import Collection, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from dealmill.llm import frames
from dealmill.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)
from dealmill.llm.suffix_array import find_patterns, build_suffix_array
from dealmill.llm.vocabularies import (
    BPE,
    ID_TYPE,
    NORMALIZER_FIELD,
    PIECES_FIELD,
    SPACE_MARK,
    UNIGRAM,
    TokenIds,
    PieceVocabulary,
    encodable_text,
    iter_protobuf_fields,
    read_vocabulary_file,
)

# Piece types, and piece and normalizer field numbers, from the SentencePiece protobuf schema.
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_TEXT_FIELD, _SCORE_FIELD, _TYPE_FIELD = 1, 2, 3
_DUMMY_PREFIX_FIELD = 3
# Unigram scoring: an unknown character gets the minimum piece score minus the penalty, and a
# user-defined piece gets the bonus for each byte after its first.
_UNKNOWN_PENALTY, _USER_DEFINED_BONUS = 10.0, 0.1

# Reserved symbols in the indexed text. The model's characters start at _FIRST_CHARACTER.
_WORD_END, _FOREIGN, _FIRST_CHARACTER = 1, 2, 3
_NO_PIECE = -1
_VERDICT_SLOTS = 2_097_143

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _boundary_mask(edges: Edges, size: int) -> np.ndarray:
    """Return a mask of the text positions that are not strictly inside any edge."""
    starts, ends, _ = edges
    opened, closed = (
        np.bincount(positions, minlength=size) for positions in (starts + 1, ends)
    )
    return np.cumsum(opened - closed) == 0


def _by_position(edges: Edges, border: np.ndarray) -> Iterator[Edges]:
    """Group edges by the offset of their end from the previous boundary.

    Edges that start at a boundary are remapped to start at position 0. No edge ends there, so a
    segment does not depend on the preceding one.
    """
    starts, ends, pieces = edges
    end_offsets = ends - np.maximum.accumulate(np.arange(len(border)) * border)[starts]
    end_offsets = end_offsets.astype(np.min_scalar_type(end_offsets.max(initial=0)))
    order = np.argsort(end_offsets, kind="stable")
    starts = np.where(border[starts], 0, starts)[order]
    ends = ends[order]
    pieces = pieces[order]
    for low, high in pairwise(
        [*np.flatnonzero(run_start_mask(end_offsets[order])), len(ends)]
    ):
        yield starts[low:high], ends[low:high], pieces[low:high]


class Lattice:
    """Segments words into the scored pieces of a model.

    Pieces are indexed in the order of ``scores``. Higher indices represent single characters that
    have no piece. ``frozen`` pieces are selected wherever they occur, regardless of score.
    """

    def __init__(
        self, scores: dict[str, float], by_merges: bool, frozen: Collection[str] = ()
    ):
        alphabet = sorted(set("".join(scores)))
        self._score_of = scores
        self._by_merges = by_merges
        self._pieces = [*scores, *(char for char in alphabet if char not in scores)]
        self._symbol_of = np.full(0x110000, _FOREIGN, np.int32)
        code_points = _code_points("".join(alphabet))
        self._symbol_of[code_points] = _FIRST_CHARACTER + np.arange(len(code_points))

        self._lengths = np.array([*map(len, self._pieces), 1])
        symbols = np.append(
            self._symbol_of[_code_points("".join(self._pieces))], _FOREIGN
        )
        self._patterns = np.zeros((len(self._lengths), self._lengths.max()), np.int32)
        self._patterns[np.arange(self._lengths.max()) < self._lengths[:, None]] = (
            symbols
        )
        self._scores = np.full(
            len(self._lengths), min(scores.values()) - _UNKNOWN_PENALTY
        )
        self._scores[: len(scores)] = list(scores.values())
        self._frozen = np.array([*(piece in frozen for piece in self._pieces), False])
        self._tested = np.full(_VERDICT_SLOTS, -1)
        self._verdicts = np.zeros(_VERDICT_SLOTS, bool)

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pieces of all words, each piece's first code point, and each word's offset."""
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_starts = counts_to_offsets(word_lengths + 1)
        code_points = _code_points(" ".join(words) + "  ")
        text = self._symbol_of[code_points]
        text[word_starts[1:] - 1], text[-1] = _WORD_END, 0

        edges = self._without_rivals_of_frozen(self._occurrences(text), len(text))
        is_boundary = _boundary_mask(edges, len(text))
        relax = self._relax_by_merges if self._by_merges else self._relax_by_scores
        last_piece = relax(_by_position(edges, is_boundary), len(text))
        on_path = is_boundary & (last_piece != _NO_PIECE)
        ends = np.flatnonzero(on_path)
        while len(ends):
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~is_boundary[ends]]
            on_path[ends] = True
        ends = np.flatnonzero(on_path)
        pieces = last_piece[ends]
        return (
            pieces,
            code_points[ends - self._lengths[pieces]],
            np.searchsorted(ends, word_starts),
        )

    def _occurrences(self, text: np.ndarray) -> Edges:
        """Return the start, end and piece index of every piece occurrence in the text."""
        suffix_array = build_suffix_array(text, self._patterns.shape[1])
        low, high = find_patterns(text, suffix_array, self._patterns, self._lengths)
        pieces = np.repeat(np.arange(len(low)), high - low)
        starts = suffix_array[concat_ranges(low, high - low)]
        return starts, starts + self._lengths[pieces], pieces

    def _without_rivals_of_frozen(self, edges: Edges, size: int) -> Edges:
        """Select frozen pieces by leftmost-longest match and drop all edges that overlap them."""
        starts, ends, pieces = edges
        if not len(frozen := np.flatnonzero(self._frozen[pieces])):
            return edges
        selected = []
        for edge in frozen[np.lexsort((-ends[frozen], starts[frozen]))].tolist():
            if not selected or starts[edge] >= ends[selected[-1]]:
                selected.append(edge)
        covered = np.zeros(size, bool)
        covered[concat_ranges(starts[selected], ends[selected] - starts[selected])] = (
            True
        )
        covered_prefix_sum = counts_to_offsets(covered)
        keep_mask = covered_prefix_sum[starts] == covered_prefix_sum[ends]
        keep_mask[selected] = True
        return starts[keep_mask], ends[keep_mask], pieces[keep_mask]

    def _relax_by_scores(self, edges: Iterator[Edges], size: int) -> np.ndarray:
        best_scores = np.zeros(size)
        last_piece = np.full(size, _NO_PIECE)
        for starts, ends, pieces in edges:
            path_scores = best_scores[starts] + self._scores[pieces]
            order = np.lexsort((starts, -path_scores, ends))
            selected = order[run_start_mask(ends[order])]
            best_scores[ends[selected]], last_piece[ends[selected]] = (
                path_scores[selected],
                pieces[selected],
            )
        return last_piece

    def _relax_by_merges(self, edges: Iterator[Edges], size: int) -> np.ndarray:
        last_piece = np.full(size, _NO_PIECE)
        for starts, ends, pieces in edges:
            selected = self._may_follow(last_piece[starts], pieces).nonzero()
            last_piece[ends[selected]] = pieces[selected]
        return last_piece

    def _may_follow(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Evaluate :meth:`_stay_apart` for each pair, memoising results in a fixed-size cache."""
        pair_keys = (left_pieces + 1) * len(self._lengths) + right_pieces
        slots = pair_keys % _VERDICT_SLOTS
        is_valid = self._verdicts[slots]
        if len(misses := (self._tested[slots] != pair_keys).nonzero()[0]):
            new_keys, first_indices, inverse = np.unique(pair_keys[misses], True, True)
            pair_args = (
                left_pieces[misses[first_indices]].tolist(),
                right_pieces[misses[first_indices]].tolist(),
            )
            new_results = np.fromiter(map(self._stay_apart, *pair_args), bool)
            is_valid[misses] = new_results[inverse]
            write_slots, key_indices = np.unique(
                new_keys % _VERDICT_SLOTS, return_index=True
            )
            self._tested[write_slots], self._verdicts[write_slots] = (
                new_keys[key_indices],
                new_results[key_indices],
            )
        return is_valid

    def _stay_apart(self, left_piece: int, right_piece: int) -> bool:
        """Check whether BPE merges, highest score first, rebuild the pair from its characters."""
        if self._frozen[right_piece]:
            return True
        pair = [
            self._pieces[piece]
            for piece in (left_piece, right_piece)
            if 0 <= piece < len(self._pieces)
        ]
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pair


class PieceCodec(PieceVocabulary):
    """A :class:`Lattice`-based codec for unigram or BPE models that have no unused pieces."""

    def __init__(self, model_proto: bytes):
        super().__init__(model_proto)
        fields = iter_protobuf_fields(model_proto)
        pieces = [
            dict(iter_protobuf_fields(value))
            for field, value in fields
            if field == PIECES_FIELD
        ]
        self._texts = [piece[_TEXT_FIELD].decode() for piece in pieces]
        self._scores = [
            struct.unpack("<f", piece.get(_SCORE_FIELD, bytes(4)))[0]
            for piece in pieces
        ]
        self._types = np.array([piece.get(_TYPE_FIELD, _NORMAL) for piece in pieces])
        if _UNUSED in self._types or self.model_type not in (UNIGRAM, BPE):
            raise ValueError(
                "Only unigram and BPE models without unused pieces are supported"
            )
        self._text_ids = np.flatnonzero(np.isin(self._types, [_NORMAL, _USER_DEFINED]))
        self._byte_ids = sorted(
            np.flatnonzero(self._types == _BYTE), key=self._texts.__getitem__
        )
        self._dummy_prefix = self.section(NORMALIZER_FIELD).get(_DUMMY_PREFIX_FIELD, 1)

    @cached_property
    def _lattice(self) -> Lattice:
        scores = {self._texts[piece]: self._scores[piece] for piece in self._text_ids}
        user_defined = {
            self._texts[piece] for piece in np.flatnonzero(self._types == _USER_DEFINED)
        }
        if self.model_type == BPE:
            return Lattice(scores, by_merges=True, frozen=user_defined)
        bonuses = {
            text: _USER_DEFINED_BONUS * (len(text.encode()) - 1)
            for text in user_defined
        }
        return Lattice(scores | bonuses, by_merges=False)

    def encode_words(self, words: list[str]) -> TokenIds:
        pieces, code_points, offsets = self._lattice.segment(words)
        is_unknown = pieces >= len(self._text_ids)
        ids = np.where(
            is_unknown,
            self.processor.unk_id(),
            self._text_ids.take(pieces, mode="clip"),
        )
        counts = np.ones(len(pieces), np.int64)
        if self._byte_ids:
            fallback_bytes = [
                chr(code_point).encode() for code_point in code_points[is_unknown]
            ]
            counts[is_unknown] = list(map(len, fallback_bytes))
            ids = np.repeat(ids, counts)
            ids[np.repeat(is_unknown, counts)] = [
                self._byte_ids[byte] for byte in b"".join(fallback_bytes)
            ]
        else:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            counts[offsets[offsets < len(counts)]] = 1
            ids = np.repeat(ids, counts)
        return ids.astype(ID_TYPE), counts_to_offsets(counts)[offsets]

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table of decoded bytes by token id, followed by the start-of-text variants."""
        overrides = {piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids)}
        for piece in np.flatnonzero(
            np.isin(self._types, [_UNKNOWN, _CONTROL])
        ).tolist():
            overrides[piece] = self.processor.decode([piece]).encode()
        surfaces = [
            overrides.get(
                piece, text.removeprefix(prefix).replace(SPACE_MARK, " ").encode()
            )
            for prefix in ("", SPACE_MARK * self._dummy_prefix)
            for piece, text in enumerate(self._texts)
        ]
        return pa.array(surfaces, pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to the bytes of each text. Out-of-range ids map to the unknown piece."""
        vocab_size = len(self._texts)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.processor.unk_id())
        non_control = np.append(
            np.flatnonzero((self._types != _CONTROL)[ids]), len(ids)
        )
        text_starts = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[text_starts[text_starts < offsets[1:]]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        return to_binary_array(data, byte_offsets[offsets])


def _broadcast_codec(df: DataFrame, model_path: str) -> Broadcast:
    spark = df.sparkSession
    return frames.broadcast_to_workers(
        spark, PieceCodec(read_vocabulary_file(spark, model_path))
    )


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add token ``ids`` for each full ``text``, and ``round_trip``, true if they decode back to it.

    No BOS or EOS token is added. A null or empty text yields no ids. Out-of-vocabulary characters
    use byte fallback if the model has byte pieces, and the unknown piece otherwise. There is no
    shuffle, and every row is encoded independently, including duplicates.
    """
    codec = _broadcast_codec(documents, model_path)

    def encode(texts: pa.Array) -> frames.Columns:
        ids, offsets = codec.value.encode(texts)
        round_trip = pc.equal(codec.value.decode(ids, offsets), texts.cast(pa.binary()))
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view("<i4")),
            round_trip,
        ]

    inputs = [encodable_text()]
    return frames.extend(
        documents, encode, inputs, "ids array<int>, round_trip boolean"
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null or empty list yields an empty string. Control ids are skipped, null and out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _broadcast_codec(df, model_path)

    def decode(id_lists: pa.Array) -> frames.Columns:
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return [
            codec.value.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        ]

    decoded = frames.extend(df, decode, [col("ids")], "text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))

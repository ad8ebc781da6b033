"""Batch encoding of full texts with public tokenizers.

If no token can span a word boundary, a text's token ids are the concatenated ids of its words. Each
Python worker then encodes a word once and caches the result, which is several times faster than
encoding full texts. Other vocabularies fall back to full texts. The ids are the same either way.
"""

import hashlib
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from dealmill.llm import frames
from dealmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    chunk_by_size,
)
from dealmill.llm.words import is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_REMEMBERED_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**18
# Words are batched into lines of this size, delimited by a standalone control character.
_WORDS_PER_LINE, _DIVIDER = 200, "\x01"
# Protobuf field numbers of the SentencePiece model format.
PIECES_FIELD, TRAINER_FIELD, NORMALIZER_FIELD = 1, 2, 3
_MODEL_TYPE_FIELD = 3
UNIGRAM, BPE = 1, 2
# Appending this to a model disables its character map, dummy prefix and whitespace collapsing.
_WITHOUT_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

TokenIds = tuple[np.ndarray, np.ndarray]


def encodable_text() -> Column:
    """Return ``text`` sanitized for tokenizers: null becomes empty, and invalid UTF-8 U+FFFD."""
    return make_valid_utf8(frames.text_or_empty())


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from the local filesystem, or through Spark if ``path`` is a URI.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift, has_more = 0, 0, True
        while has_more:
            value, has_more = (
                value | (message[pos] & 0x7F) << shift,
                message[pos] & 0x80,
            )
            pos, shift = pos + 1, shift + 7
        return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[pos : pos + size]
            pos += size


def _flatten(id_lists: Sequence[list[int]]) -> TokenIds:
    offsets = counts_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets


def _split_at_word_starts(
    data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at ``starts``; return the words and the index of each text's first word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Vocabulary(ABC):
    """A tokenizer that encodes without special tokens, truncation or padding.

    Only its definition is pickled. Broadcast it so that workers reuse it across tasks.
    """

    library: str

    def __init__(self, definition: bytes):
        self.definition = definition
        self._words = self._word_ids = pa.array([], pa.binary())

    def __reduce__(self):
        return type(self), (self.definition,)

    @property
    def version(self) -> str:
        """A digest of the vocabulary file and the tokenizer library's name and version."""
        return hashlib.sha256(
            self.library.encode() + b"\0" + self.definition
        ).hexdigest()

    @abstractmethod
    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the independently encodable segments and each text's offset into them."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> TokenIds:
        """Encode segments from :meth:`split` into flattened token ids and per-segment offsets."""

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode non-null texts into flattened token ids and per-text offsets."""
        words, offsets = self.split(texts)
        dict_array = words.cast(pa.binary()).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(dict_array.dictionary).take(dict_array.indices)
        )
        return ids.view(ID_TYPE), id_offsets[offsets] // ID_TYPE.itemsize

    def _recall(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only the cache misses."""
        positions = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = unique_words.take(cache_misses)
        encoded = [
            to_binary_array(
                *self.encode_words(new_words[chunk].cast(pa.string()).to_pylist())
            )
            for chunk in chunk_by_size(
                np.diff(flatten_bytes(new_words)[1]), _BYTES_PER_CALL
            )
        ]
        words = pa.concat_arrays([self._words, new_words])
        word_ids = pa.concat_arrays([self._word_ids, *encoded])
        # Frequent words tend to be cached early, so evict the newest entries.
        n_retained = len(words)
        if words.nbytes + word_ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._words) * 3 // 4
        self._words, self._word_ids = words[:n_retained], word_ids[:n_retained]
        return word_ids.take(cache_indices)


class JsonVocabulary(Vocabulary):
    """A vocabulary loaded from a ``.json`` file with the ``tokenizers`` library."""

    library = f"tokenizers {tokenizers.__version__}"

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        # Disable the library's parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def drops_spaces(self) -> bool:
        """Whether words end at ASCII whitespace (dropped) and at ``.`` or ``,`` after a letter."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalizer = self.tokenizer.normalizer
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or re.search(r"[\s.,]", "".join(added_tokens)):
            return False
        probe = " a b\tc\nd\ve\ff\rg  h,i.j "
        parts = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(probe) if normalizer else probe
        )
        return [part for part, _ in parts] == list("".join(probe.split()))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.drops_spaces:
            return texts, np.arange(len(texts) + 1)
        data, offsets = flatten_bytes(texts)
        space_mask = is_space(data)
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        after_letter = (data[punctuation - 1] >= ord("a")) & (
            data[punctuation - 1] <= ord("z")
        )
        starts = np.concatenate([np.flatnonzero(space_mask), punctuation[after_letter]])
        return _split_at_word_starts(
            np.where(space_mask, np.uint8(ord(" ")), data), starts, offsets
        )

    def encode_words(self, words: list[str]) -> TokenIds:
        delimiter_ids, _ = self._encode_each([_DIVIDER])
        if self.drops_spaces and len(delimiter_ids) == 1:
            # The per-text overhead exceeds the cost of encoding a word, so batch words into lines.
            starts = range(0, len(words), _WORDS_PER_LINE)
            sep = f" {_DIVIDER} "
            lines = [
                sep.join(words[start : start + _WORDS_PER_LINE]) + sep
                for start in starts
            ]
            ids, _ = self._encode_each(lines)
            if len(ends := np.flatnonzero(ids == delimiter_ids)) == len(words):
                return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> TokenIds:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _flatten([encoding.ids for encoding in encodings])


class PieceVocabulary(Vocabulary):
    """A vocabulary loaded from a ``.model`` file with the ``sentencepiece`` library."""

    library = f"sentencepiece {sentencepiece.__version__}"

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """The underlying SentencePiece processor."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _bare_processor(self) -> sentencepiece.SentencePieceProcessor:
        model = self.definition + _WITHOUT_NORMALIZER
        return sentencepiece.SentencePieceProcessor(model_proto=model)

    def section(self, field_number: int) -> dict[int, int | bytes]:
        """Return the settings in one section of the model, keyed by field number."""
        parts = (
            value
            for field, value in iter_protobuf_fields(self.definition)
            if field == field_number
        )
        return dict(iter_protobuf_fields(b"".join(parts)))

    @cached_property
    def model_type(self) -> int:
        """``UNIGRAM``, ``BPE``, or the enum value of another model type."""
        return self.section(TRAINER_FIELD).get(_MODEL_TYPE_FIELD, UNIGRAM)

    @cached_property
    def spaces_begin_words(self) -> bool:
        """Whether spaces occur only at the start of pieces, so that no piece spans two words."""
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        return (
            self.model_type in (UNIGRAM, BPE)
            and SPACE_MARK in pieces
            and not spans_words
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [self.processor.normalize(text) for text in raw_texts], pa.binary()
        )
        if not self.spaces_begin_words:
            return normalized, np.arange(len(texts) + 1)
        data, offsets = flatten_bytes(normalized)
        lead, middle, last = SPACE_MARK.encode()
        markers = np.flatnonzero(
            (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
        )
        return _split_at_word_starts(
            data, markers[np.diff(markers, prepend=-4) > 3], offsets
        )

    def encode_words(self, words: list[str]) -> TokenIds:
        return _flatten(self._bare_processor.encode(words, num_threads=1))


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a ``.json`` or ``.model`` vocabulary; see :func:`read_vocabulary_file` for the path."""
    classes = {".json": JsonVocabulary, ".model": PieceVocabulary}
    extension = os.path.splitext(path)[1]
    if extension not in classes:
        raise ValueError(
            f"A vocabulary file ends in {' or '.join(classes)}, unlike {path}"
        )
    return classes[extension](read_vocabulary_file(spark, path))

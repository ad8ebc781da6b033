"""Test vocabularies, the SentencePiece codec and cached counts against the reference libraries."""

import base64
import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dealmill.llm import piece_codec, queries
from dealmill.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from dealmill.llm.token_counts import count_tokens
from dealmill.llm.vocabularies import BPE, UNIGRAM, JsonVocabulary, PieceVocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    vocabulary_path,
)
from tests.support import assert_rows, create_df, collect_sorted_rows

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(random.Random(0), 5000)
]
TRICKY_TEXTS = st.lists(
    st.text() | st.text(" \n\taeinst'.,-=1\x01\u2581\u0301"), min_size=1, max_size=8
)


@cache
def loaded(kind, name):
    return kind(Path(vocabulary_path(name)).read_bytes())


@cache
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_MODEL))


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("kind", [PieceVocabulary, PieceCodec])
@settings(deadline=None, database=None, max_examples=40)
@given(texts=TRICKY_TEXTS)
def test_piece_ids_match_sentencepiece(kind, texts):
    texts = texts + TEXTS
    assert encode_texts(loaded(kind, queries.PIECE_MODEL), texts) == library().encode(
        texts
    )


def test_encoding_matches_sentencepiece_for_every_vocabulary_piece():
    texts = [library().decode([piece_id]) for piece_id in range(library().vocab_size())]
    assert encode_texts(
        loaded(PieceCodec, queries.PIECE_MODEL), texts
    ) == library().encode(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=25)
@given(texts=TRICKY_TEXTS)
def test_json_vocabulary_ids_match_huggingface_tokenizer(name, texts):
    vocabulary = loaded(JsonVocabulary, name)
    texts = texts + TEXTS
    expected = vocabulary.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert vocabulary.drops_spaces == name.startswith("word")
    assert encode_texts(vocabulary, texts) == [encoding.ids for encoding in expected]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("dealmill.llm.vocabularies._REMEMBERED_BYTES", 20_000)
    vocabulary = PieceVocabulary(
        Path(vocabulary_path(queries.PIECE_MODEL)).read_bytes()
    )
    for seed in range(12):
        texts = [generate_text(random.Random(seed), 200)]
        assert encode_texts(vocabulary, texts) == library().encode(texts)


def build_test_model(
    scores: dict[str, float], user_defined=(), model_type=UNIGRAM
) -> bytes:
    """Serialize a synthetic SentencePiece model with the given piece scores."""
    entries = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    entries += [(piece, 0, 4) for piece in user_defined]
    pieces = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in entries
    ]
    trainer_spec = b"\x12\x02\x18%c" % model_type
    return (
        b"".join(b"\x0a%c%s" % (len(piece), piece) for piece in pieces) + trainer_spec
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text("abc xy", max_size=30), min_size=1, max_size=20))
def test_unigram_segmentation_matches_sentencepiece(texts):
    char_scores = {"▁": -3, "a": -2, "b": -2.5, "c": -4}
    model = build_test_model(
        char_scores | {"ab": -4.5, "▁a": -3.25, "bc": -3, "aaa": -5, "cy": -9}
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert encode_texts(PieceCodec(model), texts) == expected


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@settings(deadline=None, database=None, max_examples=60, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from([*"abc <>x\n", "<a>"])).map("".join), min_size=1)
)
def test_user_defined_pieces_match_sentencepiece(model_type, texts):
    scores = {
        "▁": -3,
        "a": -2,
        "b": -2.5,
        "c": -4,
        "ab": -4.25,
        "▁a": -3.25,
        "bc": -3,
        "a>": -1,
    }
    model = build_test_model(scores, ["<a>", "<a>b", "ca", "\n"], model_type)
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    assert encode_texts(codec, texts) == reference.encode(texts)
    decoded = codec.decode(*codec.encode(pa.array(texts))).cast(pa.string()).to_pylist()
    assert decoded == [reference.decode(ids) for ids in reference.encode(texts)]


def test_encodes_long_texts_without_spaces_in_few_steps(monkeypatch):
    rng = random.Random(0)
    step_counts = []
    original_by_position = piece_codec._by_position

    def spy_by_position(*args):
        groups = list(original_by_position(*args))
        step_counts.append(len(groups))
        return groups

    monkeypatch.setattr(piece_codec, "_by_position", spy_by_position)
    # Synthetic input: random CJK characters and base64-encoded random bytes.
    ideographs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(100_000))
    texts = [ideographs, base64.b64encode(rng.randbytes(100_000)).decode()]
    assert encode_texts(
        loaded(PieceCodec, queries.PIECE_MODEL), texts
    ) == library().encode(texts)
    assert 0 < sum(step_counts) < 100


def test_spark_round_trip_matches_sentencepiece(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, TEXTS[-1] * 30)]
    encoded_df = encode_pieces(documents(spark, rows), queries.PIECE_MODEL)
    decoded_df = decode_pieces(encoded_df.drop("text"), queries.PIECE_MODEL)
    expected = [
        (doc_id, ids, library().decode(ids) == (text or ""), library().decode(ids))
        for doc_id, text in rows
        for ids in [library().encode(text or "")]
    ]
    assert_rows(decoded_df, expected)


def test_decodes_edge_case_token_ids(spark):
    hello_ids = library().encode("hello")
    partial_utf8_id = library().piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**6],
        [partial_utf8_id, *hello_ids],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "n int, ids array<int>", enumerate(id_lists)),
        queries.PIECE_MODEL,
    )
    expected_texts = [
        "",
        "",
        "hello",
        library().decode([*hello_ids, 0, 0]),
        "\ufffd hello",
    ]
    assert collect_sorted_rows(decoded_df, "n", "text") == list(
        enumerate(expected_texts)
    )


def test_codec_query_matches_sentencepiece_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    id_lists = library().encode([text for _, text in rows])
    expected = [(row[0], ids, len(ids), True) for row, ids in zip(rows, id_lists)]
    assert_rows(queries.sentencepiece_codec(spark, data_dir), expected)


def test_token_counts_match_sentencepiece_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    counts = map(len, library().encode([text for _, text in rows]))
    expected = [
        (doc, len(text.encode()), n, n > 4096) for (doc, text), n in zip(rows, counts)
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected)


def test_only_distinct_misses_are_added_to_the_cache(spark, tmp_path, either_plan):
    def get_counts_and_cache_size(rows, vocabulary_name=queries.PIECE_MODEL):
        counts_df = count_tokens(documents(spark, rows), vocabulary_name, str(tmp_path))
        return (
            collect_sorted_rows(counts_df, "doc_id", "n_tokens"),
            spark.read.parquet(str(tmp_path)).count(),
        )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "again")] * 9,
        (21, "again"),
        (None, TEXTS[-1]),
    ]
    expected = [(doc_id, len(library().encode(text or ""))) for doc_id, text in rows]
    n_distinct = len({text or "" for _, text in rows})
    assert (
        get_counts_and_cache_size(rows)
        == get_counts_and_cache_size(rows)
        == (expected, n_distinct)
    )
    assert get_counts_and_cache_size([(1, "again"), (2, "new")]) == (
        [(1, 1), (2, 1)],
        n_distinct + 1,
    )

    bpe_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected = [(1, len(bpe_tokenizer.encode(TEXTS[-1], add_special_tokens=False)))]
    assert get_counts_and_cache_size([(1, TEXTS[-1])], "byte_bpe_50k.json") == (
        expected,
        n_distinct + 2,
    )

"""Tests for tokenizer round trips and parity with exhaustive search and the SentencePiece library."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from serieslake.llm import piece_model
from serieslake.llm.double_array import DoubleArrayTrie
from serieslake.llm.piece_model import Piece, PieceModel, read_model
from serieslake.llm.tokenizer import Tokenizer, decode, encode
from tests.llm.samples import documents, generate_text
from tests.rows import collect_sorted_tuples

UNKNOWN = Piece("<unk>", 0, piece_model.UNKNOWN)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return read_model()


@pytest.fixture(scope="module")
def tokenizer(model) -> Tokenizer:
    return Tokenizer(model)


@given(st.sets(st.binary(min_size=1, max_size=4)), st.binary(max_size=20))
def test_trie_search_matches_brute_force(keys, noise):
    entries = {key: value for value, key in enumerate(keys)}
    data = b"".join(keys) + noise
    starts = np.arange(len(data))
    limits = np.full(len(data), len(data))
    groups = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), starts, limits
    )
    assert {match for group in groups for match in zip(*group)} == {
        (start, start + len(key), value)
        for key, value in entries.items()
        for start in starts
        if data.startswith(key, start)
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.text("aé▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("aé ", max_size=9), max_size=4),
)
def test_viterbi_finds_optimal_segmentation(scores, texts):
    scores |= dict.fromkeys("aé▁", -4)
    pieces = [UNKNOWN, *(Piece(text, score) for text, score in scores.items())]

    def compute_best_score(suffix: str) -> float:
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[prefix] + compute_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    encoded = Tokenizer(PieceModel(pieces, dummy_prefix=False)).encode(
        pa.array(texts, pa.string())
    )
    for text, token_ids in zip(texts, encoded.to_pylist(), strict=True):
        escaped_text = text.replace(" ", "▁")
        assert "".join(pieces[token_id].text for token_id in token_ids) == escaped_text
        assert sum(
            pieces[token_id].score for token_id in token_ids
        ) == compute_best_score(escaped_text)


def test_token_ids_match_sentencepiece_for_same_unigram_model(model, tmp_path):
    proto = ModelProto()
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece in model.pieces:
        proto.pieces.add(piece=piece.text, score=piece.score, type=piece.kind)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    words = (
        "The inflation rate rose 4.25% größer año ação 通货膨胀 𓀀 \n \t naïveté".split(
            " "
        )
    )
    texts = [" ".join(random.Random(n).choices(words, k=n)) for n in range(40)]
    tokenizer_under_test = Tokenizer(read_model(str(tmp_path / "unigram.model")))
    assert tokenizer_under_test.encode(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)


def test_ranks_are_converted_to_log_probabilities(model):
    assert sum(math.exp(piece.score) for piece in model.pieces) == pytest.approx(1)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n<s>"), max_size=5))
def test_arbitrary_text_round_trips(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_ties_are_broken_by_longest_final_piece():
    pieces = [UNKNOWN, *(Piece(text, -1) for text in ("a", "aa"))]
    assert Tokenizer(PieceModel(pieces, False)).encode(
        pa.array(["aaa"])
    ).to_pylist() == [[1, 2]]


def test_out_of_vocabulary_character_maps_to_unk_without_byte_fallback(spark):
    model = PieceModel([UNKNOWN, Piece("▁", -1), Piece("a", -1)])
    assert collect_sorted_tuples(
        encode(documents(spark, {1: "a€", 2: "a"}), model)
    ) == [
        (1, [1, 2, 0], 3, False),
        (2, [1, 2], 2, True),
    ]


def test_edge_cases_round_trip_through_spark(spark, model):
    rows = [
        (None, " x "),
        (1, None),
        (2, ""),
        (3, generate_text(3, 200_000)),
        (4, "a" * 5000),
        (4, "a" * 5000),
    ]
    encoded_df = encode(documents(spark, rows), model)
    assert collect_sorted_tuples(encoded_df, "round_trip") == [(True,)] * len(rows)
    assert collect_sorted_tuples(decode(encoded_df, model)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert encode(documents(spark, []), model).isEmpty()


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    lead_byte_id = [piece.text for piece in model.pieces].index("<0xC3>")
    token_ids = [None, [1, 2], [None], [-1, 10**12], [lead_byte_id]]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(token_ids)), "token_ids": token_ids})
    )
    assert [text for _, text in collect_sorted_tuples(decode(encoded_df, model))] == [
        "",
        "",
        "⁇ ",
        "⁇  ⁇ ",
        "�",
    ]

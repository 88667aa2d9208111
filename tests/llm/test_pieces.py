"""Test chunked encoding against unchunked SentencePiece output, and lossless round trips."""

import random
from collections import Counter

import numpy as np
import pytest

from cabcarbon.llm import queries
from cabcarbon.llm.piece_lattice import Lattice, find_best_states, max_plus_product
from cabcarbon.llm.pieces import PieceCodec
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
)

# Appending this protobuf field to a model file makes it a unigram model with the same vocabulary.
TYPE_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return Lattice.load().model


def make_boundary_case_texts():
    """Return texts where chunk boundaries split tokens or one token shifts all later ones."""
    rng = random.Random(0)
    alphabets = ["ab", "etaoin", "the ", "-=", " \n", "漢字😀é", "01a "]
    texts = [
        "".join(rng.choices(alphabet, k=300 + n))
        for alphabet in alphabets
        for n in range(4)
    ]
    return [
        *texts,
        "a" * 333,
        "-" * 199,
        " " * 131,
        "internationalization" * 20,
        generate_random_text(200, 0),
    ]


def test_chunked_bpe_encoding_matches_unchunked(spark, model):
    texts = make_boundary_case_texts()
    encoded_df = PieceCodec(spark, chunk_characters=37).encode(
        make_documents_df(spark, texts)
    )
    assert [row.ids for row in encoded_df.orderBy("doc_id").collect()] == model.encode(
        texts
    )


def test_chunked_unigram_encoding_has_optimal_score(spark, model, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(model.serialized_model_proto() + TYPE_UNIGRAM)
    unigram = Lattice.load(str(path))
    assert not unigram.is_bpe
    texts = [text for text in make_boundary_case_texts() if text.isalpha()]
    encoded_df = (
        PieceCodec(spark, str(path), 37)
        .encode(make_documents_df(spark, texts))
        .orderBy("doc_id")
    )
    for row, text in zip(encoded_df.collect(), texts, strict=True):
        assert unigram.model.decode(row.ids) == text
        best_score = sum(map(model.get_score, unigram.model.encode(text)))
        assert sum(map(model.get_score, row.ids)) == best_score


@pytest.mark.parametrize("chunks", [1, 2, 3, 6, 11])
def test_tree_scan_finds_optimal_path(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 5, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    sequential_product = np.zeros((1, 1))
    for matrix in matrices:
        sequential_product = max_plus_product(sequential_product, matrix)
    states = find_best_states(matrices)
    path_score = sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))
    assert path_score == pytest.approx(sequential_product.item())


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        make_edge_case_rows()[3],
        (None, make_edge_case_rows()[3][1], None, None),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    codec = PieceCodec(spark)
    decoded_df = codec.decode(codec.encode(docs, keep=["lang", "source"]))
    assert Counter(
        decoded_df.select("doc_id", "text", "lang", "source").collect()
    ) == Counter(rows)
    assert codec.encode_and_verify(docs.limit(0)).isEmpty()


def test_decodes_edge_case_ids_like_sentencepiece_and_flags_lossy_text(spark, model):
    codec = PieceCodec(spark)
    token_ids = [[1, 272, 2], [258, 272], [272, 99_999, None, -1]]
    decoded_df = codec.decode(
        table(spark, enumerate(token_ids), "doc_id long, ids array<int>")
    )
    expected = model.decode([*token_ids[:2], [272, 0, 0, 0]])
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == expected
    assert (
        not codec.encode_and_verify(make_documents_df(spark, ["a▁b"]))
        .first()
        .round_trip
    )


def test_sample_encoding_matches_sentencepiece(spark, sample_folder, model):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    rows = queries.piece_encoding(spark, sample_folder).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(row.round_trip and row.ids == model.encode(row.text) for row in rows)

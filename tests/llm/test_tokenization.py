"""Tests for unigram segmentation against exhaustive search and the SentencePiece library."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import collect_by_doc_id, documents, prose, read_sample_rows
from tradestream.llm import queries, tokenization
from tradestream.llm.double_array import ROOT, DoubleArrayTrie
from tradestream.llm.resources import load_tokenizer
from tradestream.llm.unigram import UnigramModel, to_log_probabilities

PIECES = st.dictionaries(
    st.text("abé▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
)


@pytest.fixture(scope="module")
def model(spark):
    return load_tokenizer(spark)


@pytest.fixture
def proto():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    )


@settings(deadline=None)
@given(st.sets(st.binary(max_size=4), max_size=60), st.lists(st.binary(max_size=4)))
def test_trie_contains_exactly_the_inserted_keys(keys, probe_keys):
    entries = {key: index for index, key in enumerate(keys)}
    trie = DoubleArrayTrie(entries)
    for key in [*keys, *probe_keys, *(key[:-1] for key in keys)]:
        nodes = np.array([ROOT])
        for byte in key:
            _, nodes = trie.step(nodes, np.full(len(nodes), byte))
        assert max(trie.value[nodes], default=-1) == entries.get(key, -1)


@settings(deadline=None)
@given(
    PIECES, st.lists(st.text("abé z", min_size=1, max_size=14), min_size=1, max_size=4)
)
def test_encode_finds_highest_scoring_segmentation(scores, texts):
    fallback_score = min(scores.values()) - 10

    @cache
    def best_score(suffix):
        candidates = [
            score + best_score(suffix[len(p) :])
            for p, score in scores.items()
            if suffix.startswith(p)
        ]
        return (
            max([fallback_score + best_score(suffix[1:]), *candidates]) if suffix else 0
        )

    pieces = dict(enumerate(scores.items(), 256))
    model = UnigramModel(pieces, range(256))
    tokens = model.encode(pa.array(texts))
    assert model.decode(tokens) == texts
    for row, text in enumerate(texts):
        total = sum(
            pieces[t][1] if t > 255 else fallback_score * (t >> 6 != 2)
            for t in tokens[row]
        )
        assert total == best_score(f" {text}".replace(" ", "▁"))


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\n\0a<s>"), max_size=5))
def test_encode_decode_round_trip(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))) == texts


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, tmp_path, proto):
    # Use synthetic log scores that sum exactly in float32, the precision SentencePiece uses.
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for index, piece in enumerate(proto.pieces):
        piece.score = -round(4 * np.log(index + 2)) / 4
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    texts = [
        text for _, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    tokens_df = queries.document_tokens(spark, sample_dir, f"{tmp_path}/unigram.model")
    assert collect_by_doc_id(tokens_df, "token_ids") == reference.encode(
        texts, num_threads=1
    )


def test_sentencepiece_decodes_sample_token_ids(spark, sample_dir, proto):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    for row in queries.document_tokens(spark, sample_dir).collect():
        assert reference.decode(row.token_ids) == texts.pop(row.doc_id)
        assert row.round_trip and row.n_tokens == len(row.token_ids)
    assert not texts


def test_to_log_probabilities_converts_ranks_and_preserves_log_scores():
    assert np.exp(to_log_probabilities(np.array([-1e9, -2, -7]))) == pytest.approx(
        [2 / 11, 6 / 11, 3 / 11]
    )
    assert to_log_probabilities(np.array([-3, -0.5])).tolist() == [-3, -0.5]


def test_ranked_vocabulary_token_count_is_close_to_bpe(model, sample_dir, proto):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    words = "the market closed higher after the announcement".split()
    ids = model.encode(pa.array([" ".join(words)])).values.tolist()
    assert reference.id_to_piece(ids) == [f"▁{word}" for word in words]

    texts = [
        text for _, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    bpe_token_count = sum(map(len, reference.encode(texts, num_threads=1)))
    assert len(model.encode(pa.array(texts)).values) == pytest.approx(
        bpe_token_count, rel=0.03
    )


def test_rejects_model_that_normalizes_input(spark, tmp_path, proto):
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "tidy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        load_tokenizer(spark, f"{tmp_path}/tidy.model")


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", " ", "twice 🦜", "twice 🦜", prose(0, 300_000), "e" * 20_000]
    docs = documents(spark, texts, [0, 1, 2, 3, 3, 4, None]).withColumn(
        "token_ids", F.lit("mine")
    )
    encoded_df = tokenization.encode(docs, model)
    assert collect_by_doc_id(encoded_df.filter("doc_id < 2"), "token_ids") == [[], []]
    assert collect_by_doc_id(tokenization.decode(encoded_df, model), "text") == [
        "",
        *texts[1:],
    ]
    assert tokenization.encode(documents(spark, []), model).collect() == []


def test_decode_handles_edge_case_token_ids(spark, model):
    rows = list(
        enumerate([None, [], [1, 261, 2], [261, 0, None, -1, 10**12], [3 + 0xC3]])
    )
    decoded_df = tokenization.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<long>"), model
    )
    assert collect_by_doc_id(decoded_df, "text") == [
        "",
        "",
        "t",
        "t" + " ⁇ " * 4,
        "\ufffd",
    ]

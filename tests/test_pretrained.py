"""Tests for ONNX scoring, using a tiny synthetic model that averages per-token logits."""

import numpy as np
import pytest

from tests.awkward_data import write_tables
from tests.compare import to_sorted_tuples
from tradestream.models.pretrained import pretrained_scorer
from tradestream.plans.sentiment import sentiment_backfill

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Per-token logits, ordered as [positive, negative, neutral].
LOGITS = {"[UNK]": [0, 0, 1], "beats": [6, 0, 0], "misses": [0, 6, 0]}
MAX_TOKENS = 4


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def message(*fields):
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
            )
    return encoded


def build_tiny_model():
    def encode_tensor_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    weight_bytes = np.array(list(LOGITS.values()), "<f4").tobytes()
    weights = message(
        (1, len(LOGITS)), (1, 3), (2, 1), (8, b"weights"), (9, weight_bytes)
    )
    gather_node = message(
        (1, b"weights"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    axes = message((1, b"axes"), (8, 1), (20, 7))
    keepdims = message((1, b"keepdims"), (3, 0), (20, 2))
    mean_node = message(
        (1, b"tokens"), (2, b"logits"), (4, b"ReduceMean"), (5, axes), (5, keepdims)
    )
    io_fields = (11, encode_tensor_info(b"input_ids", 7)), (
        12,
        encode_tensor_info(b"logits", 1),
    )
    graph = message(
        (1, gather_node), (1, mean_node), (2, b"tiny"), (5, weights), *io_fields
    )
    return message((1, 7), (7, graph), (8, message((2, 13))))


def expected_score(headline):
    words = [*(headline or "").split(), "."]
    logits = np.array([LOGITS.get(word, LOGITS["[UNK]"]) for word in words])
    chunks = np.split(logits, range(MAX_TOKENS, len(words), MAX_TOKENS))
    exp_logits = np.exp([chunk.mean(axis=0) for chunk in chunks])
    return np.average(
        (exp_logits[:, 0] - exp_logits[:, 1]) / exp_logits.sum(axis=1),
        weights=list(map(len, chunks)),
    )


def test_scores_full_text_in_chunks(spark, tmp_path):
    vocabulary = {token: token_id for token_id, token in enumerate(LOGITS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "model.onnx").write_bytes(build_tiny_model())
    scorer = pretrained_scorer(
        spark,
        f"{tmp_path}/model.onnx",
        f"{tmp_path}/tokenizer.json",
        max_tokens=MAX_TOKENS,
    )

    headlines = ["firm beats", "firm misses", None, "word " * 201 + "beats beats"]
    articles = [{"news_id": i, "headline": text} for i, text in enumerate(headlines)]
    data_dir = write_tables(tmp_path, {"news_articles": articles})
    scored_df = sentiment_backfill(spark, data_dir, scorer=scorer)
    scores = [
        score for _, score in to_sorted_tuples(scored_df, "news_id", "sentiment_score")
    ]
    assert scores == pytest.approx(list(map(expected_score, headlines)), abs=1e-6)

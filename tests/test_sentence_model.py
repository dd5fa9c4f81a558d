"""End-to-end test of dense search with a user-supplied ONNX model."""

import numpy as np
import pytest

from shelfrank.plans import dense
from tests.odd_catalogue import write_tables

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

VOCABULARY = ["?", "red", "black", "boots", "dress"]
# Synthetic weights. Row 0 is the padding embedding; it is far from zero so unmasked padding changes the scores.
WEIGHTS = (
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 6)).astype("<f4")
    + np.eye(len(VOCABULARY), 1, dtype="<f4") * 50
)
# ONNX tensor element type codes.
FLOAT, INT64 = 1, 7


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 0x80
            else bytes([number & 0x7F | 0x80]) + encode_varint(number >> 7)
        )

    def encode_field(number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return (
            encode_varint(number << 3 | 2)
            + encode_varint(len(value))
            + (value.encode() if isinstance(value, str) else value)
        )

    return b"".join(encode_field(*field) for field in fields)


def build_attention_model() -> bytes:
    """Build a minimal serialized ONNX model that uses the attention mask.

    Each token's hidden state is its embedding times the sum of all unmasked embeddings, plus its token type embedding.
    """
    nodes = [
        ("Gather", "weights", "input_ids", "own"),
        ("Gather", "flags", "attention_mask", "visible"),
        ("Gather", "flags", "token_type_ids", "types"),
        ("Mul", "own", "visible", "seen"),
        ("ReduceSum", "seen", "token_axis", "context"),
        ("Mul", "own", "context", "attended"),
        ("Add", "attended", "types", "states"),
    ]
    initializers = {
        "weights": WEIGHTS,
        "flags": np.array([[0], [1]], "<f4"),
        "token_axis": np.array([1], "<i8"),
    }
    io_specs = [
        (11, "input_ids", INT64),
        (11, "attention_mask", INT64),
        (11, "token_type_ids", INT64),
        (12, "states", FLOAT),
    ]
    graph = [
        (1, encode_protobuf_message((1, left), (1, right), (2, output), (4, op_type)))
        for op_type, left, right, output in nodes
    ]
    for name, value in initializers.items():
        elem_type = FLOAT if value.dtype.kind == "f" else INT64
        graph.append(
            (
                5,
                encode_protobuf_message(
                    *((1, size) for size in value.shape),
                    (2, elem_type),
                    (8, name),
                    (9, value.tobytes())
                ),
            )
        )
    graph += [
        (
            field_number,
            encode_protobuf_message(
                (1, name),
                (
                    2,
                    encode_protobuf_message(
                        (1, encode_protobuf_message((1, elem_type)))
                    ),
                ),
            ),
        )
        for field_number, name, elem_type in io_specs
    ]
    return encode_protobuf_message(
        (1, 8),
        (7, encode_protobuf_message((2, "attending"), *graph)),
        (8, encode_protobuf_message((2, 13))),
    )


def test_ranks_products_with_configured_sentence_model(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({word: i for i, word in enumerate(VOCABULARY)}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_attention_model())
    names = ["red", "black boots", "red dress red boots black", "dress", None]
    products = [
        (product_id, name, 1.0, None, None, 1, None, None)
        for product_id, name in enumerate(names)
    ]
    write_tables(
        tmp_path,
        {"products": products, "search_queries": [(0, "red boots", None, None)]},
    )

    spark.conf.set(dense.SENTENCE_MODEL_SETTING, str(tmp_path))
    try:
        hits = sorted(dense.pretrained_sentence_search(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset(dense.SENTENCE_MODEL_SETTING)

    def embed_text(text: str) -> np.ndarray:
        vector = (
            WEIGHTS[[VOCABULARY.index(word) for word in text.split()]].sum(axis=0) ** 2
        )
        return vector / np.linalg.norm(vector)

    expected = sorted(
        ((embed_text(name) @ embed_text("red boots"), name) for name in names if name),
        reverse=True,
    )
    assert [(hit.score, hit.name) for hit in hits] == [
        (pytest.approx(score, abs=1e-5), name) for score, name in expected[1:]
    ]

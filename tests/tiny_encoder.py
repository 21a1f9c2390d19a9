"""Minimal ONNX encoder for tests. The first token's hidden state is the sum of all token embeddings."""

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

from moodtide.functions.text import TOKEN_PATTERN

FLOAT, INT64 = 1, 7


def write_encoder(output_dir, weight_rows):
    """Write a tokenizer and ONNX model from token weights, using the first row (the bias) as the start token."""
    vocab = {
        token: i for i, token in enumerate([*(row[0] for row in weight_rows), "[UNK]"])
    }
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(TOKEN_PATTERN), "removed", invert=True
    )
    tokenizer.post_processor = processors.TemplateProcessing(
        "<bias> $A", special_tokens=[("<bias>", 0)]
    )
    tokenizer.save(str(output_dir / "tokenizer.json"))
    embeddings = np.array(
        [*(row[1:] for row in weight_rows), [0] * 8], dtype=np.float32
    )
    (output_dir / "model.onnx").write_bytes(_build_onnx_model(embeddings))
    return str(output_dir)


def _build_onnx_model(embeddings):
    """Return the serialized ONNX model. Protobuf field numbers follow ``onnx.proto``."""

    def make_node(op_type, inputs, output, **attributes):
        attribute_fields = [
            (5, _encode_message((1, name), (3, value), (20, 2)))
            for name, value in attributes.items()
        ]
        return 1, _encode_message(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *attribute_fields
        )

    def make_initializer(name, data_type, values):
        return 5, _encode_message(
            *((1, size) for size in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes())
        )

    def make_value_info(name, data_type, *dim_names):
        shape = _encode_message(
            *((1, _encode_message((2, dim_name))) for dim_name in dim_names)
        )
        return _encode_message(
            (1, name),
            (2, _encode_message((1, _encode_message((1, data_type), (2, shape))))),
        )

    graph = _encode_message(
        make_node("Gather", ["embeddings", "input_ids"], "vectors"),
        make_node("Cast", ["attention_mask"], "mask", to=FLOAT),
        make_node("Unsqueeze", ["mask", "last_axis"], "masks"),
        make_node("Mul", ["vectors", "masks"], "masked"),
        make_node("CumSum", ["masked", "token_axis"], "hidden", reverse=1),
        (2, "encoder"),
        make_initializer("embeddings", FLOAT, embeddings),
        make_initializer("last_axis", INT64, np.array([2], dtype=np.int64)),
        make_initializer("token_axis", INT64, np.array(1, dtype=np.int64)),
        (11, make_value_info("input_ids", INT64, "batch", "length")),
        (11, make_value_info("attention_mask", INT64, "batch", "length")),
        (12, make_value_info("hidden", FLOAT, "batch", "length", "features")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )

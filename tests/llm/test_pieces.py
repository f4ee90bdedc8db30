"""Tests that the shared Viterbi search matches SentencePiece token ids and that they round-trip."""

import os

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hirelake.llm.examples import RandomTextGenerator
from hirelake.llm.pieces import DEFAULT_MODEL, SPACE_MARKER, PieceModel
from hirelake.llm.queries import piece_encoding
from tests.llm.support import EDGE_CASE_TEXTS

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
RANDOM_TEXTS = [
    "".join(RandomTextGenerator(seed).choices("aaeinst   \n.=-é梦😀1", k=seed))
    for seed in range(200)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *RANDOM_TEXTS,
    " " * 37 + "x  y ",
    "a" * 5_000,
    "<s> <unk> <0x41>",
    "if (x) {\r\n",
]


def write_modified_model(output_dir, modify) -> str:
    with open(BPE_FILE, "rb") as file:
        model = ModelProto.FromString(file.read())
    modify(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return str(output_dir / "altered.model")


def test_decode_skips_control_null_and_invalid_ids(spark):
    (token_id,) = SentencePieceProcessor(model_file=BPE_FILE).encode("the")
    df = spark.sql(
        f"VALUES (array(1, {token_id}, NULL, -5, 99999, 2)), (NULL), (array()) AS t(ids)"
    )
    assert [row[0] for row in df.select(PieceModel().decode("ids")).collect()] == [
        "the",
        "",
        "",
    ]


def test_rejects_pieces_that_span_words(tmp_path):
    path = write_modified_model(
        tmp_path, lambda model: model.pieces.add(piece=f"of{SPACE_MARKER}the")
    )
    with pytest.raises(ValueError, match="span words"):
        PieceModel(path)

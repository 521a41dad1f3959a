import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fixledger.llm.queries import PIECE_MODEL_FILE
from fixledger.llm.tokenizer import (
    PieceModel,
    decode_ids,
    encode_texts,
    load_piece_model,
)
from tests.llm.corpus import make_documents_df, prose
from tests.support import collect_rows, table

FRAGMENTS = [
    "a",
    "b",
    "in",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    "=",
    "-",
    "0",
    "é",
    "ß",
    "я",
    "梦",
    "🦊",
    "\0",
    "<s>",
]
TEXTS = [
    "",
    "Hello, world!",
    Path(__file__).read_text().replace("▁", ""),
    prose(1, 50_000),
    "a" * 100_001,
    *(" " * count + "x" + " " * count for count in range(40)),
    *("".join(random.Random(seed).choices(FRAGMENTS, k=60)) for seed in range(300)),
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def encoded(spark, path: str, texts: list[str]) -> list[list[int]]:
    encoded_df = encode_texts(
        make_documents_df(spark, enumerate(texts)), load_piece_model(path)
    )
    return [ids for _, ids in collect_rows(encoded_df, "doc_id", "token_ids")]


def test_token_ids_match_sentencepiece(spark, model_path):
    assert encoded(spark, model_path, TEXTS) == SentencePieceProcessor(
        model_file=model_path
    ).encode(TEXTS)


def test_tie_break_prefers_longer_last_piece(spark):
    pieces = ["a", "b", "c", "ab", "bc"]
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    surfaces = [piece.encode() for piece in pieces]
    model = PieceModel(
        ids, dict.fromkeys(pieces, -1.0), {}, 0, surfaces, False, "", None
    )
    assert collect_rows(
        encode_texts(make_documents_df(spark, [(1, "abc")]), model), "token_ids"
    ) == [([ids["a"], ids["bc"]],)]


def test_unigram_model_finds_highest_scoring_segmentation(spark, model_path, tmp_path):
    # Reuse the vocabulary with synthetic log-probabilities, no byte fallback and collapsed whitespace.
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    del proto.pieces[3:259]
    for piece in proto.pieces[3:]:
        piece.score = -rng.randrange(32, 256) / 16
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())

    processor = SentencePieceProcessor(model_file=str(path))
    texts = [text for text in TEXTS if len(text) < 10_000]
    for actual_ids, expected_ids in zip(
        encoded(spark, str(path), texts), processor.encode(texts), strict=True
    ):
        assert processor.decode(actual_ids) == processor.decode(expected_ids)
        assert sum(map(processor.get_score, actual_ids)) == sum(
            map(processor.get_score, expected_ids)
        )


def test_encode_decode_round_trip(spark, model_path):
    rows = [*enumerate(TEXTS), (1000, None), *[(1001, "a▁b ▁")] * 2, (None, "no id")]
    model = load_piece_model(model_path)
    result = (
        encode_texts(make_documents_df(spark, rows), model)
        .withColumn("decoded", decode_ids(model))
        .collect()
    )
    assert len(result) == len(rows)
    for row in result:
        assert row.decoded == (row.text or "") and row.round_trip
        assert (row.n_tokens, row.key) == (len(row.token_ids), "extra")


def test_decodes_null_special_and_invalid_ids(spark, model_path):
    model = load_piece_model(model_path)
    rows = enumerate(
        [
            None,
            [],
            [1, model.ids[" the"], 2],
            [model.byte_ids[0xFF]],
            [model.ids["a"], None, -5, 10**6],
        ]
    )
    decoded = collect_rows(
        table(spark, "id int, token_ids array<int>", rows).select(
            "id", decode_ids(model)
        )
    )
    assert [text for _, text in decoded] == [None, "", "the", "�", "a" + " ⁇ " * 3]


def test_encodes_empty_table_and_empty_text(spark, model_path):
    assert encoded(spark, model_path, []) == []
    assert encoded(spark, model_path, [""]) == [[]]

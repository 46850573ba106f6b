"""Compare token IDs, offsets and decoded text with sentencepiece run on unsplit texts."""

import os
import random
from hashlib import sha256
from importlib import resources
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.pieces import DEFAULT_MODEL, PieceModel, decode, encode
from spoorwatch.llm.queries import sentencepiece_round_trip
from tests.llm.corpora import load_sample_rows

# Fragments for synthetic text: ligatures, full-width and combining forms, control codes and markup.
FRAGMENTS = [*"ab  \t\n\r\0▁é😀ﬁ①Ａ㍿ｶﾞ̣́ 　​﻿�¨𠜎"]
FRAGMENTS += ["é", "각", "the", "ing", "<s>", "<0x41>", "2025", " " * 20]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def encode_protobuf_field(field_number, payload):
    size = len(payload)
    header = [field_number << 3 | 2]
    while size > 0x7F:
        header.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*header, size]) + payload


def with_normalizer_settings(model, character_map, leading_space, remove_spaces):
    """Return the model with its normalizer settings overridden and its vocabulary unchanged."""
    package_dir = resources.files("sentencepiece") / "package_data"
    compiled_map = (
        (package_dir / f"{character_map}.bin").read_bytes() if character_map else b""
    )
    flags = bytes([3 << 3, leading_space, 4 << 3, remove_spaces])
    return model + encode_protobuf_field(
        3, encode_protobuf_field(2, compiled_map) + flags
    )


@pytest.mark.parametrize("remove_spaces", [False, True])
@pytest.mark.parametrize("leading_space", [False, True])
@pytest.mark.parametrize("character_map", [None, "nmt_nfkc_cf"])
def test_model_matches_sentencepiece(
    model, character_map, leading_space, remove_spaces
):
    model = with_normalizer_settings(model, character_map, leading_space, remove_spaces)
    rng = random.Random(0)
    tokenizer = PieceModel(model)
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    encoded = tokenizer.encode(StringArray.of(pa.array(texts)))
    for text, ids, starts, ends in zip(
        texts, *[column.to_pylist() for column in encoded]
    ):
        expected = reference.encode(text.encode(), return_type="offset_mapping")
        assert (ids, list(zip(starts, ends))) == (
            expected["ids"],
            expected["offsets"],
        ), text

    id_pool = [0, 1, 2, *range(3, 259, 8), *reference.encode("a  b   the é")] + [
        28705
    ] * 5
    id_lists = encoded[0].to_pylist() + [
        rng.choices(id_pool, k=n % 5) for n in range(2000)
    ]
    decoded = tokenizer.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


def test_offsets_refer_to_original_text(spark, model, tmp_path):
    (path := tmp_path / "folding.model").write_bytes(
        with_normalizer_settings(model, "nmt_nfkc_cf", True, True)
    )
    text = "  ＴＨＥ   ﬁrst "
    row = encode(
        spark.createDataFrame([(text,)], "text string"), str(path), True
    ).first()
    substrings = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert (substrings, row.decoded) == (["ＴＨＥ", "   ﬁrst"], "the first")


def test_round_trip_handles_edge_cases(spark):
    texts = [None, "", " ", "twice", "twice", "a" * 100_000, "é😀\n word" * 300_000]
    rows = [(text, None, 1) for text in texts]
    docs = spark.createDataFrame(rows, "text string, row int, ids int")
    decoded = decode(encode(docs).drop("starts", "ends"))
    assert decoded.collect() == [(None, text or "") for text in texts]
    assert decode(encode(docs.limit(0))).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([None, 272],), ([-1],), ([10**6],)], "ids array<int>"
    )
    assert [row.text for row in decode(df).collect()] == ["", "the", " ⁇ ", " ⁇ "]


def test_round_trip_matches_sentencepiece_on_sample_documents(spark, data_root, model):
    reference = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in load_sample_rows(data_root, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        digests = [
            sha256(x.encode()) for x in (",".join(map(str, ids)), reference.decode(ids))
        ]
        expected.append(
            (doc_id, len(ids), *[x.hexdigest() for x in digests], len(text.encode()))
        )
    actual = sentencepiece_round_trip(spark, str(data_root / "sf0.001"))
    assert sorted(actual.collect()) == sorted(expected)

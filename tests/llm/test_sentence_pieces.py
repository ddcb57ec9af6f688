"""Token ids, byte spans and decoded text match the sentencepiece library."""

from itertools import pairwise, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from flatledger.llm.normaliser import SPACE_MARK, Normaliser
from flatledger.llm.segments import resolve_model_path
from flatledger.llm.sentence_pieces import decode_ids, encode_with_offsets
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_edge_case_documents

MODEL = resolve_model_path("piece_bpe_32k.model")


def build_model_with_normalizer(rule, squeezes):
    """Return the stock model with a precompiled sentencepiece character map appended."""
    spec = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes,
    ).serialized_normalizer_spec()
    length_varint = [
        len(spec) & 0x7F | 0x80,
        len(spec) >> 7 & 0x7F | 0x80,
        len(spec) >> 14,
    ]
    return Path(MODEL).read_bytes() + bytes([3 << 3 | 2, *length_varint]) + spec


def encode_user_symbols(*symbols):
    """Encode symbols as protobuf fields that add user-defined pieces when appended to a model."""
    encoded_symbols = [symbol.encode() for symbol in symbols]
    pieces = [
        bytes([1 << 3 | 2, len(encoded), *encoded, 3 << 3, 4])
        for encoded in encoded_symbols
    ]
    return b"".join(bytes([1 << 3 | 2, len(piece), *piece]) for piece in pieces)


SYMBOLS = ("<MASK>", "<MASK>Ａ", "ﬁX", "ﾞQ")
MODELS = {
    "stock": Path(MODEL).read_bytes(),
    "nfkc": build_model_with_normalizer("nmt_nfkc", squeezes=True),
    "folded": build_model_with_normalizer("nfkc_cf", squeezes=False),
    "symbols": build_model_with_normalizer("nmt_nfkc_cf", squeezes=True)
    + encode_user_symbols(*SYMBOLS),
}


@pytest.mark.parametrize("name", MODELS)
def test_normalisation_matches_sentencepiece(name):
    normaliser = Normaliser(MODELS[name])
    reference = SentencePieceProcessor(model_proto=MODELS[name])

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(st.text("".join(EDGE_CASE_TEXTS[1:-1]) + "̣̈¨ﾊﾞﷺ") | st.text())
    def assert_matches_reference(text):
        normalised, source_offsets = normaliser.normalise(text.encode())
        assert normalised.decode().replace(" ", SPACE_MARK) == reference.normalize(text)
        assert len(source_offsets) == len(normalised) + 1 and list(
            source_offsets
        ) == sorted(source_offsets)

    assert_matches_reference()


@pytest.mark.parametrize("name", MODELS)
def test_ids_spans_and_decoding_match_sentencepiece(spark, tmp_path, name):
    path = tmp_path / "pieces.model"
    path.write_bytes(MODELS[name])
    reference = SentencePieceProcessor(model_proto=MODELS[name])
    docs = spark.createDataFrame(make_edge_case_documents(), DOCUMENTS_SCHEMA).coalesce(
        1
    )
    rows = decode_ids(encode_with_offsets(docs, str(path)), str(path)).collect()

    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    for row in rows:
        text = row.text or ""
        assert row.ids == reference.encode(text, add_eos=True)
        assert row.decoded == reference.decode(row.ids)
        *spans, (eos_start, eos_end) = pairwise(row.byte_offsets)
        assert spans == reference.encode_as_offset_mapping(text.encode())["offsets"]
        assert eos_start == eos_end


def test_user_defined_symbols_are_not_normalised(spark, tmp_path):
    path = tmp_path / "pieces.model"
    path.write_bytes(MODELS["symbols"])
    reference = SentencePieceProcessor(model_proto=MODELS["symbols"])
    texts = list(
        map("".join, product([*SYMBOLS, "<MASK", "ﬁ", "ﾊ", "Ａ", " "], repeat=3))
    )
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(1)
    rows = encode_with_offsets(docs, str(path), add_end=False).collect()

    assert rows[0].ids.count(reference.piece_to_id("<MASK>")) == 3
    assert [row.ids for row in rows] == reference.encode(texts)
    for row in rows:
        spans = reference.encode_as_offset_mapping(row.text.encode())["offsets"]
        assert list(pairwise(row.byte_offsets)) == spans


def test_ligature_maps_to_source_byte_offsets():
    normalised, source_offsets = Normaliser(MODELS["nfkc"]).normalise(
        "  ﬁn  é ".encode()
    )
    assert normalised.decode() == " fin é"
    assert list(source_offsets) == [2, 2, 2, 5, 6, 8, 8, 10]


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    schema = "text string, IDS string, `a.b` int, column_0 map<int, int>"
    docs = spark.createDataFrame([("Hello", "old", None, {1: 2})], schema).coalesce(1)
    row = encode_with_offsets(docs, MODEL, add_end=False).first()
    assert row.asDict() == {
        "text": "Hello",
        "a.b": None,
        "column_0": {1: 2},
        "ids": SentencePieceProcessor(model_file=MODEL).encode("Hello"),
        "byte_offsets": [0, 5],
    }


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, 2],)], "ids array<long>"
    ).coalesce(1)
    assert [row.decoded for row in decode_ids(df, MODEL).collect()] == ["", "", ""]

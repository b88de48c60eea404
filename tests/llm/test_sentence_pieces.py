import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emberline.llm import queries, sentence_pieces
from tests.billing import values
from tests.llm import corpus

MODEL_PATH = queries.vocabulary_file(queries.PIECE_MODEL)
MODEL_PROTO = MODEL_PATH.read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_PROTO)
ENCODER = sentence_pieces.PrefixTableModel(MODEL_PROTO)
DECODER = sentence_pieces.Decoder(MODEL_PROTO)

concatenated_pieces = st.lists(
    st.integers(259, 6000).map(REFERENCE_TOKENIZER.id_to_piece)
).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("ab -=\r\n▁") | concatenated_pieces, min_size=1, max_size=4
    )
)
def test_encoding_matches_reference_tokenizer(texts):
    ids = ENCODER.encode(pa.array(texts), end_id=False)
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 28705])), min_size=1)
)
def test_decoding_matches_reference_tokenizer(rows):
    texts = DECODER.decode(pa.array(rows, pa.list_(pa.int32())))
    assert texts.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in rows
    ]


def test_control_token_splits_multibyte_character():
    ids = [3 + 0xC3, 2, 3 + 0xA9, 3 + 0xC3, 3 + 0xA9]
    decoded = DECODER.decode(pa.array([ids]))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids)]


def test_edge_case_rows_round_trip(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(0, 100_000), "ab" * 100_000]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    encoded_df = sentence_pieces.encode(
        docs_df.selectExpr("*", "text AS source", "1 AS ids"), MODEL_PATH
    )
    decoded = corpus.collect_records(
        sentence_pieces.decode(encoded_df.selectExpr("*", "ids AS kept"), MODEL_PATH)
    )
    assert len(decoded) == len(rows) and corpus.preserves_conflicting_columns(decoded)
    for row in decoded:
        assert row["kept"] == REFERENCE_TOKENIZER.encode(
            row["source"] or "", add_eos=True
        )
        assert row["text"] == REFERENCE_TOKENIZER.decode(row["kept"])


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = corpus.create_df(
        spark, "n int, ids array<int>", [(1, None), (2, [None, -1, 10**6])]
    )
    assert values(sentence_pieces.decode(ids_df, MODEL_PATH)) == [
        (1, ""),
        (2, REFERENCE_TOKENIZER.decode([0] * 3)),
    ]


def test_empty_input_returns_no_rows(spark):
    encoded_df = sentence_pieces.encode(
        corpus.create_documents_df(spark, []), MODEL_PATH
    )
    assert sentence_pieces.decode(encoded_df, MODEL_PATH).collect() == []


def test_rejects_model_incompatible_with_prefix_table(monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "encode", lambda *_: [0])
    with pytest.raises(ValueError, match="merge-type"):
        ENCODER.check_against_library()


def test_query_digests_match_reference_tokenizer(spark, sample):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode(row["text"] or "", add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (
                row["doc_id"],
                len(ids),
                digest(serialized_ids),
                digest(REFERENCE_TOKENIZER.decode(ids)),
            )
        )
    assert values(queries.piece_round_trip(spark, sample)) == sorted(expected)

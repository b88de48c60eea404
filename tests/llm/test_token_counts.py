import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberline.llm import queries
from emberline.llm.batches import to_list_array
from emberline.llm.token_counts import count_tokens
from emberline.llm.tokenization import build_text_encoder
from tests.billing import values
from tests.llm import corpus

BYTE_LEVEL_TOKENIZER_PATH = queries.vocabulary_file(queries.COUNTING_TOKENIZER)
WORD_LEVEL_TOKENIZER_PATH = queries.vocabulary_file(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(BYTE_LEVEL_TOKENIZER_PATH))

FRAGMENTS = [
    *" \n\t.,'aS1é中Σ́  \u0085\x1c",
    "<|endoftext|>",
    "'ll",
    " The",
    "  ",
    *"<|%-",
]


def count_reference_tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("file", [BYTE_LEVEL_TOKENIZER_PATH, WORD_LEVEL_TOKENIZER_PATH])
def test_per_word_encoding_matches_full_text_encoding(file):
    encoder = build_text_encoder(file.read_bytes())
    reference = Tokenizer.from_file(str(file))

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=3
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            to_list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
            == expected
        )

    assert_matches_reference()
    unicode_text = "".join(f"a{chr(code)}  b{chr(code)}\n" for code in range(0x3100))
    assert_matches_reference.hypothesis.inner_test([unicode_text])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(BYTE_LEVEL_TOKENIZER_PATH.read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "One, two.\nThree"
    ids, _ = build_text_encoder(config_json.encode()).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(config_json).encode(text).ids


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, output):
    def run(texts, tokenizer_path=BYTE_LEVEL_TOKENIZER_PATH, **options):
        counts_df = count_tokens(
            corpus.create_documents_df(spark, enumerate(texts)),
            tokenizer_path,
            output,
            **options,
        )
        return [n for _, _, n in values(counts_df)], spark.read.parquet(output).count()

    assert run(["a b", "a b", None, ""]) == ([2, 2, 0, 0], 2)
    assert run(["a b", "a b c"]) == ([2, 3], 3)
    assert run(["  a b c "], normalise=F.trim) == ([3], 3)
    assert run(["a b"], WORD_LEVEL_TOKENIZER_PATH) == ([2], 4)


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, output):
    docs_df = corpus.create_documents_df(spark, [(1, "a b")])
    count_tokens(docs_df, BYTE_LEVEL_TOKENIZER_PATH, output)
    spark.read.parquet(output).write.mode("append").partitionBy("tokenizer").parquet(
        output
    )
    assert values(count_tokens(docs_df, BYTE_LEVEL_TOKENIZER_PATH, output)) == [
        (1, 3, 2)
    ]


def test_empty_input_returns_no_rows(spark, output):
    assert (
        count_tokens(
            corpus.create_documents_df(spark, []), BYTE_LEVEL_TOKENIZER_PATH, output
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, sample):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := count_reference_tokens(row["text"]),
            n > 1024,
        )
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    assert values(queries.document_token_counts(spark, sample)) == sorted(expected)

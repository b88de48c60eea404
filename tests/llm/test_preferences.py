"""Tests for preference pair formatting. All chat turns are synthetic."""

from itertools import compress

from tokenizers import Tokenizer

from emberline.llm import queries
from emberline.llm.preferences import format_preferences, collect_turns
from tests.billing import values
from tests.llm import corpus

TOKENIZER_PATH = queries.vocabulary_file(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
EOS_TOKEN = "<|endoftext|>"
TURNS_TYPE = "array<struct<role string, text string>>"
PAIRS_SCHEMA = f"pair long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"

ASK = ("user", "Ready?")
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")


def collect_formatted_pairs(spark, pairs):
    pairs_df = corpus.create_df(
        spark, PAIRS_SCHEMA, [(n, *pair) for n, pair in enumerate(pairs)]
    )
    result_df = format_preferences(
        corpus.with_conflicting_columns(pairs_df), TOKENIZER_PATH
    )
    return sorted(corpus.collect_records(result_df), key=lambda row: row["pair"])


def decode_token_ids(ids):
    return REFERENCE_TOKENIZER.decode(list(ids), skip_special_tokens=False)


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    (row,) = collect_formatted_pairs(
        spark, [([ASK, NO, ASK, YES, ASK, YES], [ASK, NO, ASK, NO, ASK])]
    )
    assert (row["shared_turns"], row["status"]) == (3, "ok")
    assert (
        row["prompt"]
        == f"<|user|>\nReady?{EOS_TOKEN}<|assistant|>\nNo.{EOS_TOKEN}<|user|>\nReady?{EOS_TOKEN}"
    )
    assert (
        row["rejected"] == f"<|assistant|>\nNo.{EOS_TOKEN}<|user|>\nReady?{EOS_TOKEN}"
    )
    assert (
        decode_token_ids(compress(row["chosen_ids"], row["chosen_mask"]))
        == f"Yes.{EOS_TOKEN}Yes.{EOS_TOKEN}"
    )
    assert (
        decode_token_ids(compress(row["rejected_ids"], row["rejected_mask"]))
        == f"No.{EOS_TOKEN}"
    )


def test_literal_eos_in_text_does_not_end_turn(spark):
    (row,) = collect_formatted_pairs(spark, [([("assistant", f"a{EOS_TOKEN}b")], [NO])])
    assert row["chosen_ids"].count(REFERENCE_TOKENIZER.token_to_id(EOS_TOKEN)) == 1


def test_formats_edge_case_pairs(spark):
    long_answer = ("assistant", corpus.generate_text(0, 50_000))
    cases = [
        (None, None, 0, "identical"),
        ([], [YES], 0, "no_answer"),
        ([ASK, YES], [ASK, YES], 2, "identical"),
        ([ASK, YES], [ASK], 1, "no_answer"),
        ([None, ("user", None), YES], [(None, ""), ("user", ""), NO], 2, "ok"),
        ([("system", "Ready?"), YES], [ASK, YES], 0, "ok"),
        *[([ASK, long_answer], [ASK, ("assistant", None)], 1, "ok")] * 2,
    ]
    rows = collect_formatted_pairs(spark, [case[:2] for case in cases])
    assert [(row["shared_turns"], row["status"]) for row in rows] == [
        case[2:] for case in cases
    ]
    assert corpus.preserves_conflicting_columns(rows)
    for row in rows:
        assert all(
            decode_token_ids(row[f"{part}_ids"]) == row[part]
            for part in ("prompt", "chosen", "rejected")
        )
        assert len(row["chosen_ids"]) == len(row["chosen_mask"])


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_pairs(spark, []) == []


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [(1, 1, *YES), (1, 0, *ASK), (1, 1, *YES), (1, 1, *NO)]
    rows += [(None, 0, *ASK), (1, None, None, None)]
    turns_df = corpus.create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    ((_, conversation),) = values(collect_turns(turns_df))
    assert [tuple(turn.values()) for turn in conversation] == [
        (None, None),
        ASK,
        NO,
        YES,
    ]

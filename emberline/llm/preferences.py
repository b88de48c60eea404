"""Format chosen and rejected conversations as examples for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remainder of each is
a completion, with a loss mask marking the assistant's tokens. Formatting requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import (
    columns_except,
    derive_columns,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
)
from emberline.llm.tokenization import BroadcastVocabulary, build_text_encoder, token_id
from emberline.llm.words import WordEncoder

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``header`` (with ``%s`` replaced by the role), the text, then the ``end`` token."""

    header: str = "<|%s|>\n"
    end: str = "<|endoftext|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into an ordered ``turns`` array per ``conv_id``.

    Duplicate rows are removed. Ties on turn number are broken by role and text, with nulls first.
    Rows with a null ``conv_id`` are dropped.
    """
    distinct_turns = F.collect_set(
        F.struct("turn", F.struct("role", "text").alias("said"))
    )
    return (
        turns.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(distinct_turns)["said"].alias("turns"))
    )


def format_preferences(
    pairs: DataFrame,
    tokenizer_file: str | Path,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render and tokenize pairs whose ``chosen`` and ``rejected`` are arrays of ``role`` and ``text``.

    Returns one row per input row, with the other input columns passed through, plus:

    - ``shared_turns``: the length of the longest common prefix of turns
    - ``prompt``, ``chosen``, ``rejected``: rendered text; the prompt followed by a completion is
      the full conversation
    - ``prompt_ids``, and ``_ids`` and ``_mask`` for each completion. The mask is true for the text
      and end token of the trained role's turns. Headers and texts are encoded separately, so no
      token spans a mask boundary, and a literal end token in a text cannot terminate its turn.
    - ``status``: ``identical``, ``no_answer`` if a completion has no turn to train on, or ``ok``

    Null conversations and null texts are treated as empty, and null roles as the unknown role.
    Nothing is truncated or deduplicated, empty input yields empty output, and input columns with
    the names above are overwritten.
    """
    build_encoder = partial(build_text_encoder, special_as_text=True)
    tokenizer = BroadcastVocabulary(pairs.sparkSession, tokenizer_file, build_encoder)
    end_id = token_id(tokenizer.content, template.end)
    output_cols = [
        "shared_turns",
        "status",
        *_PARTS,
        *(field.split()[0] for field in _TOKENS_SCHEMA.split(", ")),
    ]
    passthrough = F.struct(
        *columns_except(pairs, *output_cols), F.lit(0).alias("shared_turns")
    ).alias("row")
    cleaned_df = pairs.select(
        passthrough,
        *(_clean_conversation(side, template).alias(side) for side in _SIDES)
    )

    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    shared_turns = F.col("shared_turns")
    split_df = cleaned_df.withColumn(
        "shared_turns",
        (F.array_position(F.array_append(turn_matches, False), False) - 1).cast("int"),
    ).withColumns(
        {"prompt": F.slice("chosen", 1, shared_turns)}
        | {side: F.slice(side, shared_turns + 1, F.size(side)) for side in _SIDES}
    )
    has_answer = [
        F.array_contains(F.col(side)["role"], template.trained_role) for side in _SIDES
    ]
    status = (
        F.when(F.size("chosen") + F.size("rejected") == 0, "identical")
        .when(has_answer[0] & has_answer[1], "ok")
        .otherwise("no_answer")
    )

    def encode_batch(parts: pa.Array) -> list[pa.Array]:
        encoder = tokenizer.built
        prompt, chosen, rejected = (
            _encode(part, encoder, end_id) for part in parts.flatten()
        )
        return [prompt[0], *chosen, *rejected]

    segments = F.struct(
        *(_build_segments(part, template).alias(part) for part in _PARTS)
    )
    encoded_df = derive_columns(
        split_df, segments, _TOKENS_SCHEMA, encode_batch
    ).withColumns(
        {"row": F.col("row").withField("shared_turns", shared_turns), "status": status}
        | {part: _render_turns(part, template) for part in _PARTS}
    )
    return encoded_df.select("row.*", *output_cols[1:])


def _clean_conversation(conversation_col: str, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(template.unknown_role))
        return F.struct(
            role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(conversation_col, fill_nulls), F.array())


def _format_header(turn: Column, template: ChatTemplate) -> Column:
    return F.format_string(template.header, turn["role"])


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            _format_header(turn, template), turn["text"], F.lit(template.end)
        )

    return F.concat_ws("", F.transform(turns_col, render_turn))


def _build_segments(turns_col: str, template: ChatTemplate) -> Column:
    """Split turns into segments to encode separately; ``closes`` means the end token follows."""

    def make_segment(text: Column, is_trained: Column, closes_turn: bool) -> Column:
        return F.struct(
            text.alias("text"),
            is_trained.alias("trained"),
            F.lit(closes_turn).alias("closes"),
        )

    def split_turn(turn: Column) -> Column:
        header = make_segment(
            _format_header(turn, template), F.lit(False), closes_turn=False
        )
        return F.array(
            header,
            make_segment(turn["text"], turn["role"] == template.trained_role, True),
        )

    return F.flatten(F.transform(turns_col, split_turn))


def _encode(
    rows: pa.Array, encoder: WordEncoder, end_id: int
) -> tuple[pa.Array, pa.Array]:
    segments, row_offsets = flatten_lists(rows)
    texts, *flags = segments.flatten()
    is_trained, closes_turn = (flag.to_numpy(zero_copy_only=False) for flag in flags)
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:][closes_turn], end_id)
    offsets = offsets + sizes_to_offsets(closes_turn)
    mask = is_trained.repeat(np.diff(offsets))
    return to_list_array(ids, offsets[row_offsets]), to_list_array(
        mask, offsets[row_offsets]
    )

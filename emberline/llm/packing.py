"""Pack examples into training sequences under three simultaneous capacity limits.

Each sequence has a maximum number of tokens, segments and loss tokens (tokens that contribute to
the loss). The last limit balances the weight of sequences in instruction data, where loss is only
computed on responses. This is vector bin packing, solved with the dot-product heuristic (Panigrahy
et al., 2011): among the pieces that fit, repeatedly add the one with the largest weighted dot
product with the remaining capacity.

Examples are first split into pieces that fit. Each piece has its example's other columns, plus:

- ``doc_tokens``: the length of the example
- ``start``, ``length``, ``loss_tokens``: its offset in the example, length and loss token count
- ``ids``: its token ids as little-endian 32-bit integers, ready for a memory-mapped training file
- ``loss_mask``: one byte per token, 1 if it contributes to the loss
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.llm.batches import (
    to_binary_array,
    columns_except,
    derive_columns,
    flatten_lists,
    coalesce_batches,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)
from emberline.llm.tokenization import BroadcastVocabulary, build_text_encoder
from emberline.llm.words import TOKEN_DTYPE, append_token
from emberline.session import materialize, ship_library

# Pieces are hash-partitioned into groups of about this size, and each is packed independently.
PIECES_PER_GROUP = 4096

_PIECE_SCHEMA = "start long, length long, loss_tokens long, ids binary, loss_mask binary, doc_tokens long"
_PIECE_COLUMNS = [field.split()[0] for field in _PIECE_SCHEMA.split(", ")]


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"All limits must be positive: {self}")


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split and pack examples with ``ids`` and ``loss_mask`` arrays, returning one row per piece.

    An example with null or empty ``ids`` produces no pieces, and null token ids are dropped. Where
    the mask is null or too short, tokens are excluded from the loss. Duplicate rows are all packed.
    """
    mask = F.coalesce(F.col("loss_mask").cast("array<boolean>"), F.array())
    tokens = F.arrays_zip(
        F.col("ids").cast("array<int>").alias("id"), mask.alias("loss")
    )

    def split_batch(rows: pa.Array) -> list[pa.Array]:
        flat_tokens, offsets = flatten_lists(rows)
        ids, loss_mask = flat_tokens.flatten()
        loss_mask = loss_mask.fill_null(False).to_numpy(zero_copy_only=False)
        return [_split_examples(ids.to_numpy(), loss_mask, offsets, limits)]

    valid_tokens = F.filter(tokens, lambda token: token["id"].isNotNull())
    split_df = derive_columns(
        examples,
        valid_tokens,
        f"ids array<struct<{_PIECE_SCHEMA}>>",
        split_batch,
        _PIECE_COLUMNS,
    )
    pieces = materialize(
        split_df.select(*columns_except(split_df, "ids"), F.inline("ids")), "pieces"
    )
    return pack_pieces(pieces, pieces.count(), limits)


def split_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it into pieces. All tokens are loss tokens.

    A null or empty text produces one piece containing only the EOS token. Every row is processed
    regardless of its id. Long texts produce multiple pieces, empty input returns no rows, and input
    columns that share a name with a piece column are overwritten.
    """
    tokenizer = BroadcastVocabulary(
        documents.sparkSession, tokenizer_file, build_text_encoder
    )

    def encode_and_split(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = append_token(eos_id, *tokenizer.built.encode(texts))
        return [_split_examples(ids, np.ones(len(ids), bool), offsets, limits)]

    schema = f"ids array<struct<{_PIECE_SCHEMA}>>"
    split_df = derive_columns(
        documents, "text", schema, encode_and_split, ["text", *_PIECE_COLUMNS]
    )
    return split_df.select(*columns_except(split_df, "ids"), F.inline("ids"))


def estimate_max_pieces(
    documents: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> int:
    """Estimate the piece count assuming one token per byte; far cheaper than an exact count."""
    n_rows, n_bytes = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return n_rows + (n_bytes or 0) // min(limits.tokens, limits.loss_tokens)


def pack_pieces(
    pieces: DataFrame, estimated_count: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Only ``length`` and ``loss_tokens`` are required, so packing can be planned without shuffling
    token ids. ``estimated_count`` is the approximate number of pieces and determines the number of
    groups. Group assignment and tie-breaking use a hash of the whole row, so the result does not
    depend on partitioning or retries.
    """
    n_groups = max(1, math.ceil(estimated_count / PIECES_PER_GROUP))
    passthrough_columns = columns_except(pieces, "sequence_id", "offset")
    bucketed = pieces.select(
        F.struct(*passthrough_columns).alias("piece"),
        "length",
        "loss_tokens",
        F.xxhash64(*passthrough_columns).alias("lot"),
    ).withColumn("group", F.pmod("lot", F.lit(n_groups)))

    def pack_group(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_id = key[0].as_py() << 32
        # Only exact duplicate rows can make a group oversized; it is then packed in chunks.
        for chunk in coalesce_batches(batches, 2 * PIECES_PER_GROUP):
            chunk = chunk.sort_by("lot")
            lengths = chunk["length"].to_numpy()
            demands = np.stack(
                [lengths, np.ones_like(lengths), chunk["loss_tokens"].to_numpy()]
            )
            bins, offsets = pack_bins(demands, np.array(astuple(limits)))
            packed = {
                "piece": chunk["piece"],
                "sequence_id": base_id + bins,
                "offset": offsets,
            }
            yield from pa.table(packed).to_batches()
            base_id += bins.max() + 1

    ship_library(pieces.sparkSession)
    schema = (
        StructType([bucketed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = bucketed.groupBy("group").applyInArrow(pack_group, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``loss_mask`` and ``segments`` (lengths, in order).

    A sequence is padded to the token limit, unless its length is a power of two.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        limits.tokens - F.col("length")
    )
    pad_values = {"ids": TOKEN_DTYPE.type(pad_id).tobytes(), "loss_mask": b"\0"}
    padded = [
        F.concat(
            F.aggregate(
                f"parts.{name}", F.lit(b""), lambda acc, part: F.concat(acc, part)
            ),
            F.unhex(F.repeat(F.lit(pad_value.hex()), pad_length.cast("int"))),
        ).alias(name)
        for name, pad_value in pad_values.items()
    ]
    return sequences.select(
        "sequence_id", *padded, F.col("parts.length").alias("segments")
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin along the first resource.

    ``demands`` has one row per resource and one column per item. Resources are weighted by their
    mean demand relative to capacity.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "A piece exceeds the limits. Cut and place under the same limits."
        )
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    bins, offsets = np.full((2, demands.shape[1]), -1)
    current_bin = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity
        sizes = demands.take(candidates, axis=1)
        while len(candidates):
            best = ((weights * remaining) @ sizes).argmax()
            bins[candidates[best]], offsets[candidates[best]] = (
                current_bin,
                capacity[0] - remaining[0],
            )
            remaining = remaining - sizes[:, best]
            fits = (sizes <= remaining[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            sizes = sizes.compress(fits, axis=1)
        current_bin += 1
    return bins, offsets


def _split_examples(
    ids: np.ndarray, loss_mask: np.ndarray, offsets: np.ndarray, limits: SequenceLimits
) -> pa.Array:
    """Greedily split each example into the longest pieces that the limits allow."""
    loss_cumsum = sizes_to_offsets(loss_mask)
    splits = [0]
    for end in offsets[1:].tolist():
        while (start := splits[-1]) < end:
            loss_bound = loss_cumsum.searchsorted(
                loss_cumsum[start] + limits.loss_tokens, "right"
            )
            splits.append(min(end, start + limits.tokens, int(loss_bound) - 1))
    splits = np.array(splits)
    piece_offsets = np.searchsorted(splits, offsets)
    pieces = to_struct_array(
        start=splits[:-1] - np.repeat(offsets[:-1], np.diff(piece_offsets)),
        length=np.diff(splits),
        loss_tokens=np.diff(loss_cumsum[splits]),
        ids=to_binary_array(ids, splits),
        loss_mask=to_binary_array(loss_mask, splits),
        doc_tokens=np.repeat(np.diff(offsets), np.diff(piece_offsets)),
    )
    return to_list_array(pieces, piece_offsets)

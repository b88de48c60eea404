"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair encodes to the same
two pieces in isolation. Each prefix of a word therefore has one possible last piece: the candidate
ending there that is compatible with the last piece of the preceding prefix. An Aho-Corasick
automaton finds the candidates, the table is filled left to right, and backtracking yields the ids.
Runtime is linear in the text length, even for text without spaces.
"""

import math
from contextlib import suppress
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from emberline.llm.batches import (
    to_binary_array,
    derive_columns,
    flatten_bytes,
    flatten_lists,
    to_list_array,
)
from emberline.llm.tokenization import BroadcastVocabulary
from emberline.llm.words import (
    TOKEN_DTYPE,
    WordEncoder,
    build_split_table,
    append_token,
)

PAIR_CACHE_SIZE = 2**18

SPACE_MARK = "▁"
_NO_MERGE_SCORE = -math.inf


def encode(
    documents: DataFrame, model_file: str | Path, end_id: bool = True
) -> DataFrame:
    """Replace ``text`` with token ``ids``, matching the sentencepiece library without sampling.

    Returns one row per input row, regardless of the other columns, without a shuffle. Null or empty
    text yields only the EOS id. Ties between merge scores go to the leftmost merge. Non-BPE models
    and models without byte fallback are rejected. Long texts are not truncated, empty input yields
    empty output, and an existing ``ids`` column is overwritten.
    """
    model = _broadcast_model(documents.sparkSession, model_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [model.built.encode(texts, end_id)]

    return derive_columns(
        documents, "text", "ids array<int>", encode_batch, drop=["text"]
    )


def decode(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, matching the sentencepiece library.

    Null or empty arrays decode to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids are treated as unknown, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = BroadcastVocabulary(encoded_df.sparkSession, model_file, Decoder)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [decoder.built.decode(ids)]

    return derive_columns(encoded_df, "ids", "text string", decode_batch, drop=["ids"])


def round_trip(
    documents: DataFrame, model_file: str | Path, end_id: bool = True
) -> DataFrame:
    """Encode and decode in one pass, adding ``ids`` and replacing ``text`` with the decoded text."""
    model = _broadcast_model(documents.sparkSession, model_file)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.built.encode(texts, end_id)
        return [ids, model.built.decoder.decode(ids)]

    return derive_columns(
        documents, "text", "ids array<int>, text string", round_trip_batch
    )


def _broadcast_model(
    spark: SparkSession, model_file: str | Path
) -> BroadcastVocabulary:
    model = BroadcastVocabulary(spark, model_file, PrefixTableModel)
    PrefixTableModel(model.content).check_against_library()
    return model


class PrefixTableModel:
    """BPE model that encodes words with an automaton and a pairwise compatibility check."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The model has no byte fallback.")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        }
        self._ids = {
            piece: TOKEN_DTYPE.type(i).tobytes() for piece, i in piece_ids.items()
        }
        self._byte_ids = [TOKEN_DTYPE.type(i).tobytes() for i in byte_ids]
        self._scores = {piece: processor.get_score(i) for piece, i in piece_ids.items()}
        self._histories = {
            piece: steps for piece in piece_ids if (steps := self._history(piece))
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

        self._automaton = ahocorasick.Automaton()
        split_table = build_split_table(range(256), [*range(0x80), *range(0xC0, 256)])
        for piece in self._histories:
            self._automaton.add_word(piece, piece)
            for byte_pair in pairwise(piece.encode()):
                split_table[byte_pair] = False
        self._automaton.make_automaton()
        self._words = WordEncoder(
            split_table, lambda words: map(self._encode_word, words)
        )
        self.decoder = Decoder(model_proto)

    def encode(self, texts: pa.Array, end_id: bool) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        normalised = pa.array(
            [self._library.normalize(text) for text in raw_texts], pa.binary()
        )
        encoded = self._words.encode(normalised)
        return to_list_array(
            *(append_token(self._library.eos_id(), *encoded) if end_id else encoded)
        )

    def check_against_library(self) -> None:
        """Detect unsupported models by comparing ids, as the library does not expose the model type."""
        probe = "".join(self._ids).replace(SPACE_MARK, " ")
        if self.encode(pa.array([probe]), end_id=False)[
            0
        ].as_py() != self._library.encode(probe):
            raise ValueError(
                "Only merge-type models without user-defined pieces are supported."
            )

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        is_compatible = self._compatible
        # Last piece of the prefix ending at each character, or "" if no piece covers that
        # character. The extra entry at index -1 is a sentinel for the empty prefix.
        last_pieces = [""] * (len(word) + 1)
        for end, piece in self._automaton.iter(word):
            if not last_pieces[end]:
                prev_piece = last_pieces[end - len(piece)]
                if not prev_piece or is_compatible(prev_piece, piece):
                    last_pieces[end] = piece

        ids, end = [], len(word) - 1
        while end >= 0:
            if piece := last_pieces[end]:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            end -= len(piece) or 1
        return b"".join(reversed(ids))

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of building a piece.

        Returns an empty list if the piece cannot be reached by merging its characters.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE_SCORE:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, _NO_MERGE_SCORE)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        _, left_edge, left_score = next(left_steps)
        right_edge, _, right_score = next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_steps)
            else:
                right_edge, _, right_score = next(right_steps)


class Decoder:
    """Decoder backed by an id-to-bytes lookup table, with mid-text and start-of-text entries."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        inner_forms, initial_forms = [], []
        for i in range(len(processor)):
            piece = processor.id_to_piece(i)
            decoded = processor.decode([i]).encode()
            if processor.is_byte(i):
                decoded = bytes([int(piece[1:-1], 16)])
            is_reserved = (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
            inner_forms.append(
                decoded if is_reserved else piece.replace(SPACE_MARK, " ").encode()
            )
            initial_forms.append(decoded)
        self._size = len(processor)
        self._unknown = processor.unk_id()
        self._surfaces = pa.array(inner_forms + initial_forms, pa.binary())
        self._continues = np.array([b"\x80" <= form < b"\xc0" for form in inner_forms])
        # A model that collapses whitespace also strips all leading whitespace.
        collapses_spaces = processor.normalize("a  b") == processor.normalize("a b")
        self._visible = np.array(
            [
                bool(form)
                for form in (initial_forms if collapses_spaces else inner_forms)
            ]
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten_lists(encoded)
        ids = flat_ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown).astype(
            np.int32
        )
        is_visible = self._visible[ids]
        if not (self._continues[ids[1:]] & ~is_visible[:-1]).any():
            with suppress(pa.ArrowInvalid):
                return self._joined(ids, offsets, is_visible).cast(pa.string())
        # Fall back to the library for invalid UTF-8 sequences, which no encoder produces.
        rows = (ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array([self._library.decode(row) or "" for row in rows])

    def _joined(
        self, ids: np.ndarray, offsets: np.ndarray, is_visible: np.ndarray
    ) -> pa.Array:
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        surface_indices = ids.copy()
        surface_indices[first_visible[first_visible < offsets[1:]]] += self._size
        data, piece_offsets = flatten_bytes(self._surfaces.take(surface_indices))
        return to_binary_array(data, piece_offsets[offsets])

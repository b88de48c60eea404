"""Apply tokenizers in the ``tokenizers`` library's JSON format, encoding each distinct word once."""

import os
from array import array
from collections.abc import Callable, Iterator
from itertools import batched, pairwise, product
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberline.llm.words import WordEncoder, build_split_table, split_words

WORD_BATCH_SIZE = 1024

# ASCII punctuation except the apostrophe, which can be part of a word.
_PUNCTUATION = punctuation.replace("'", "")


class BroadcastVocabulary[T]:
    """Broadcast a driver-local vocabulary file and lazily build an object from it on each worker.

    The object is cached in the broadcast value, so it is reused across tasks along with its
    internal caches, and is released as soon as the worker moves on to unrelated tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, build: Callable[[bytes], T]
    ):
        self._broadcast = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )
        self._build = build

    @property
    def content(self) -> bytes:
        return self._broadcast.value["content"]

    @property
    def built(self) -> T:
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = self._build(self.content)
        return cache["built"]


def token_id(definition: bytes, token: str) -> int:
    vocab_id = Tokenizer.from_buffer(definition).token_to_id(token)
    if vocab_id is None:
        raise ValueError(f"The tokenizer has no token {token!r}.")
    return vocab_id


def build_text_encoder(definition: bytes, special_as_text: bool = False) -> WordEncoder:
    """Build an encoder that matches the library, without adding special tokens, truncating or padding.

    If ``special_as_text`` is set, special tokens in the input are encoded as ordinary text.
    """
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has one core.
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    split_table = _build_word_split_table(tokenizer)
    rules = _infer_ascii_word_rules(tokenizer) if split_table.any() else {}
    tokenize = tokenizer.model.tokenize

    def try_fast_path(word: str) -> list[int] | None:
        if word[0] not in rules or not (word.isascii() and word[1:].isalpha()):
            return None
        prefix, fold_case = rules[word[0]]
        return [token.id for token in tokenize(prefix + fold_case(word[1:]))]

    def encode_words(words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(map(bytes.decode, words), WORD_BATCH_SIZE):
            fast_path_ids = list(map(try_fast_path, batch))
            fallback_words = [
                word for word, ids in zip(batch, fast_path_ids) if ids is None
            ]
            encodings = iter(
                tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False)
            )
            for ids in fast_path_ids:
                yield array("i", next(encodings).ids if ids is None else ids).tobytes()

    return WordEncoder(split_table, encode_words)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize a text, returning the chunks passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [chunk for chunk, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _build_word_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a table of split points between a word and the whitespace or punctuation after it.

    Unless the tokenizer also splits at these points, splitting is disabled and texts are encoded whole.
    """
    split_table = build_split_table(range(0x21, 0xC0), b" \n")
    split_table |= build_split_table(ascii_letters.encode(), _PUNCTUATION.encode())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    for token in added_tokens:
        for byte_pair in pairwise(token.content.encode()):
            split_table[byte_pair] = False

    trigrams = [
        *product("sA1é中'.,! \n\t", repeat=3),
        *product("a", _PUNCTUATION, "a "),
    ]
    probe = "".join(map("".join, trigrams))
    words = split_words(pa.array([probe]), split_table)
    word_chunks = [
        _pre_tokenize(tokenizer, word.decode()) for word in words.distinct.to_pylist()
    ]
    splits_match = _pre_tokenize(tokenizer, probe) == [
        chunk for i in words.sequence for chunk in word_chunks[i]
    ]
    is_literal = not any(
        t.rstrip or t.single_word or t.normalized for t in added_tokens
    )
    return split_table & (splits_match and is_literal)


def _infer_ascii_word_rules(
    tokenizer: Tokenizer,
) -> dict[str, tuple[str, Callable[[str], str]]]:
    """Infer the prefix and case folding applied to ASCII letters after a space or newline.

    Most words have this form, so they can skip the expensive normalisation and pre-tokenization.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(set(token.content.strip()) <= set(ascii_letters) for token in added_tokens):
        return {}
    rules, probes = {}, ["a", ascii_letters * 20]
    for separator, fold_case in product(" \n", (str, str.lower)):
        prefix = "".join(_pre_tokenize(tokenizer, f"{separator}a")).removesuffix("a")
        if all(
            _pre_tokenize(tokenizer, separator + probe) == [prefix + fold_case(probe)]
            for probe in probes
        ):
            rules[separator] = prefix, fold_case
    return rules

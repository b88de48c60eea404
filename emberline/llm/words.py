"""Split texts into dictionary-encoded words so expensive work runs once per distinct word."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets

# Per-worker token id cache limits: entry count and word length in bytes. Uses about 80 MB.
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 48

TOKEN_DTYPE = np.dtype("<i4")

# Lookup table of the byte pairs that end a non-ASCII whitespace character in UTF-8.
_ENDS_MULTIBYTE_SPACE = np.isin(
    np.arange(2**16),
    [
        int.from_bytes(c.encode()[-2:])
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace()
    ],
)


class IndexedWords(NamedTuple):
    """Lossless word encoding: text ``i`` is ``distinct[sequence[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray


def build_split_table(before: Iterable[int], after: Iterable[int]) -> np.ndarray:
    """Build a byte-pair table allowing splits between a byte in ``before`` and one in ``after``."""
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(before), list(after))] = True
    return table


def split_words(texts: pa.Array, split_table: np.ndarray) -> IndexedWords:
    """Split texts at the byte pairs in ``split_table``, except after non-ASCII whitespace."""
    data, bounds = flatten_bytes(texts)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    candidates = np.flatnonzero(split_table.ravel()[pairs])
    starts_word = np.zeros(len(data) + 1, bool)
    starts_word[candidates + 1] = (candidates == 0) | ~_ENDS_MULTIBYTE_SPACE[
        pairs[candidates - 1]
    ]
    starts_word[bounds] = True
    offsets = np.flatnonzero(starts_word)
    encoded = to_binary_array(data, offsets).dictionary_encode()
    return IndexedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(offsets, bounds)
    )


class WordEncoder:
    """Tokenises texts word by word, which is exact if no token spans a ``split_table`` boundary.

    ``encode_words`` returns each word's token ids as the raw bytes of a ``TOKEN_DTYPE`` array.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self._cuts = split_table
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        words = split_words(texts, self._cuts)
        data, bounds = flatten_bytes(self._ids_of(words.distinct).take(words.sequence))
        return data.view(TOKEN_DTYPE), bounds[words.bounds] // TOKEN_DTYPE.itemsize

    def count(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, self._cuts)
        token_counts = (
            pc.binary_length(self._ids_of(words.distinct)).to_numpy()
            // TOKEN_DTYPE.itemsize
        )
        return np.diff(sizes_to_offsets(token_counts[words.sequence])[words.bounds])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache = self._known
        ids = pa.array(list(map(cache.get, words)), pa.binary())
        missing = ids.is_null()
        new_words = words[missing.to_numpy(zero_copy_only=False)].tolist()
        new_ids = list(self._encode_words(new_words))
        if len(cache) > WORD_CACHE_SIZE:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(cache) - WORD_CACHE_SIZE * 3 // 4):
                cache.popitem()
        cache.update(
            pair
            for pair in zip(new_words, new_ids)
            if len(pair[0]) <= MAX_CACHED_WORD_LENGTH
        )
        return pc.replace_with_mask(ids, missing, pa.array(new_ids, pa.binary()))


def append_token(
    token: int, ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a token id to each text."""
    return np.insert(ids, bounds[1:], token), bounds + np.arange(len(bounds))

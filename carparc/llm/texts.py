"""Vectorized tokenization of a batch of texts stored in one byte array. Words are split on ASCII whitespace."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carparc.llm.arrays import (
    hash_pairs,
    hash_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    places,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a slice's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    return filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Split a column into row slices of roughly equal byte size, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    start_rows = np.flatnonzero(np.diff(offsets // _SLICE_BYTES, prepend=-1)).tolist()
    return map(slice, start_rows, [*start_rows[1:], len(texts)])


class TextBatch:
    """Texts concatenated in ``data``, each followed by a newline. Text i starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        self.values = to_utf8_bytes(texts)
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(self.values, empty, newline)
        self.offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])
        if lower:
            self.data = self.data | (self.between("A", "Z").view(np.uint8) << 5)

    def __len__(self) -> int:
        return len(self.values)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count(
        self, text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the occurrences of each text index, or sum ``weights`` per text if given."""
        return np.bincount(text_ids, weights, len(self))

    @cached_property
    def in_word(self) -> np.ndarray:
        """A mask of the bytes that belong to a word."""
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end byte offsets of each word."""
        return find_true_runs(self.in_word)

    @cached_property
    def n_words(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.word_spans[0], self.offsets))

    @cached_property
    def word_texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_run_ids(self.n_words)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, *self.word_spans)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each ``size``-word n-gram. N-grams never cross texts."""
        n_windows = max(len(self.word_hashes) - size + 1, 0)
        hashes = self.word_hashes[:n_windows]
        for offset in range(1, size):
            hashes = hash_pairs(hashes, self.word_hashes[offset : offset + n_windows])
        starts = np.flatnonzero(
            self.word_texts[:n_windows] == self.word_texts[size - 1 :]
        )
        return starts, hashes[starts]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle, ordered by text.

        A text with fewer than ``size`` words yields a single shingle of all its words.
        """
        starts, hashes = self.ngrams(size)
        is_short = self.n_words < size
        short_ids = np.flatnonzero(is_short)
        in_short = is_short[self.word_texts]
        text_hashes = np.zeros(len(self), np.uint64)
        np.add.at(
            text_hashes,
            self.word_texts[in_short],
            hash_pairs(places(self.n_words[short_ids]), self.word_hashes[in_short]),
        )
        text_ids = self.word_texts[starts]
        insert_at = np.searchsorted(text_ids, short_ids)
        return np.insert(text_ids, insert_at, short_ids), np.insert(
            hashes, insert_at, text_hashes[short_ids]
        )

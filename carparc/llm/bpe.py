"""Byte-level BPE implemented as a tree reduction, producing the same token ids as tiktoken.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``, with the empty encoding as identity.
Each piece of a text is therefore recursively halved down to single bytes and the results are joined. Halves
repeat far more often than whole words and are cached, and a million-byte piece needs no quadratic merge loop.

A join is exact because a token sequence is the BPE encoding of its bytes if and only if every adjacent
pair, encoded in isolation, is unchanged: the first merge across any token boundary would also occur in
that pair alone (see Berglund and van der Merwe, 2023). The window around the join boundary is therefore
re-encoded and widened until its outermost tokens are stable. Every adjacent pair in the result then
comes from the left, window or right encoding, so no token outside the window can change.
"""

import base64
import hashlib
import heapq
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from carparc.llm.arrays import to_list_array
from carparc.llm.columns import with_text_columns
from carparc.llm.texts import to_utf8_bytes

# The published GPT-2 pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_BYTES = 64 << 20
_ENTRY_BYTES, _BYTES_PER_CHARACTER = 130, 3
_LEAF_TOKENS = 1024
_NO_MERGE_RANK = sys.maxunicode + 1

# Token ids are stored as the code points of a string, which is compact and fast to slice and hash.
Tokens = str


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= _NO_MERGE_RANK:
            raise ValueError(f"ranks must be below {_NO_MERGE_RANK}")


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a ``.tiktoken`` file of base64 tokens and ranks. The file is only needed on the driver."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text, without special tokens, and add ``token_ids`` and ``n_tokens`` columns.

    Null text is treated as empty. Rows are encoded independently, so duplicates get identical results.
    Existing columns with these two names are replaced; all others pass through.
    """
    encoder = TreeEncoder(vocabulary)

    def encode_texts(texts: pa.Array) -> dict:
        encodings = [
            encoder.encode(text.decode(errors="replace"))
            for text in to_utf8_bytes(texts).to_pylist()
        ]
        lengths = np.array([len(ids) for ids in encodings])
        return {
            "token_ids": to_list_array(np.concatenate(encodings), lengths),
            "n_tokens": lengths,
        }

    return with_text_columns(docs, encode_texts, "token_ids array<int>, n_tokens long")


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    id_to_token = np.full(max(vocabulary.ranks.values()) + 2, None)
    id_to_token[list(vocabulary.ranks.values())] = list(vocabulary.ranks)
    is_valid_id = np.not_equal(id_to_token, None)

    def concat_tokens(ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(id_to_token[ids].tolist())
        return concat_tokens(ids[: len(ids) // 2]) + concat_tokens(ids[len(ids) // 2 :])

    def is_decodable(ids: np.ndarray | None) -> bool:
        return ids is not None and is_valid_id[ids.clip(-1, len(is_valid_id) - 1)].all()

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                concat_tokens(ids) if is_decodable(ids) else None
                for ids in _iter_id_lists(id_lists)
            ),
            pa.binary(),
        )

    return decode_ids(token_ids)


def ids_sha256(token_ids: Column) -> Column:
    """Return the hex SHA-256 of the ids as little-endian 32-bit integers, i.e. a text's checksum in a token file."""

    @arrow_udf("string")
    def checksum(id_lists: pa.Array) -> pa.Array:
        digests = (
            None if ids is None else hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in _iter_id_lists(id_lists)
        )
        return pa.array(digests, pa.string())

    return checksum(token_ids)


def _iter_id_lists(id_lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    ids = id_lists.values.fill_null(-1).to_numpy()
    offsets = id_lists.offsets.to_pylist()
    for is_valid, start, end in zip(
        id_lists.is_valid().to_pylist(), offsets, offsets[1:]
    ):
        yield ids[start:end] if is_valid else None


class _BoundedCache(dict):
    """A memory-bounded memoization cache for a function of a string or bytes.

    Frequent keys tend to appear early, so the newest quarter is evicted when the cache is full.
    """

    def __init__(self, compute: Callable, max_bytes: int):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: str | bytes):
        value = self[key] = self._compute(key)
        self._bytes += _ENTRY_BYTES + _BYTES_PER_CHARACTER * len(key)
        if self._bytes > self._max_bytes:
            while self._bytes > 0.75 * self._max_bytes:
                self._bytes -= _ENTRY_BYTES + _BYTES_PER_CHARACTER * len(
                    self.popitem()[0]
                )
        return value


class TreeEncoder:
    """A per-task BPE encoder that caches the encodings of pieces, halves and boundary windows."""

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = _MAX_CACHE_BYTES):
        self._vocabulary = vocabulary
        self._ranks = vocabulary.ranks
        self._memo_bytes = cache_bytes
        self._pattern = regex.compile(vocabulary.pattern)
        self._pieces, self._halves = _BoundedCache(
            self._encode_piece, cache_bytes
        ), _BoundedCache(self.reduce, cache_bytes)
        id_to_token = {
            rank: token.decode("latin-1") for token, rank in vocabulary.ranks.items()
        }
        self._windows = _BoundedCache(
            lambda tokens: self.merge(tokens.translate(id_to_token).encode("latin-1")),
            cache_bytes,
        )

    def __reduce__(self):
        return TreeEncoder, (self._vocabulary, self._memo_bytes)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text. Tokens never span pieces, so the pieces' encodings are concatenated."""
        tokens = "".join(
            map(self._pieces.__getitem__, self._pattern.findall(text, concurrent=False))
        )
        return np.frombuffer(tokens.encode("utf-32-le", "surrogatepass"), "<i4")

    def _encode_piece(self, piece: str) -> Tokens:
        data = piece.encode()
        return chr(self._ranks[data]) if data in self._ranks else self.reduce(data)

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results.

        Any split point is correct. Shifting it one byte to the pair that merges last usually avoids a wider window.
        """
        split, get_rank = len(data) // 2, self._ranks.get
        if not split:
            return self.merge(data)
        if split > 1:
            left_rank = get_rank(data[split - 2 : split], _NO_MERGE_RANK)
            right_rank = get_rank(data[split : split + 2], _NO_MERGE_RANK)
            if max(left_rank, right_rank) > get_rank(
                data[split - 1 : split + 1], _NO_MERGE_RANK
            ):
                split += -1 if left_rank > right_rank else 1
        return self.join(self._halves[data[:split]], self._halves[data[split:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        boundary_pair = left[-1:] + right[:1]
        if self._windows[boundary_pair] == boundary_pair:
            return left + right
        n_left = n_right = 1
        while True:
            window = self._windows[left[-n_left:] + right[:n_right]]
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def merge(self, data: bytes) -> Tokens:
        """Encode a window's bytes by repeatedly merging the lowest-ranked pair, taking the leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        # Tokens form a linked list indexed by start offset. A token merged into its predecessor has an end of None.
        token_ends = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, None, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_ends[end]))
        return "".join(
            [
                chr(get_rank(data[start:end]))
                for start, end in enumerate(token_ends)
                if end
            ]
        )

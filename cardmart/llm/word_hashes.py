"""Vectorised 64-bit hashing of words and n-grams over Arrow batches."""

import itertools
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
WHITE_SPACE = string.whitespace.encode()


class HashedWords(NamedTuple):
    """The hashed words of a batch of texts, in order.

    Attributes:
        heads: The first eight bytes of each word, little-endian and zero-padded.
        row: The index of the text containing each word.
        following: The number of words after each word in the same text.
    """

    hashes: np.ndarray
    heads: np.ndarray
    row: np.ndarray
    following: np.ndarray

    def sequences(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram at ``offsets`` from each word, ignoring offsets past the end of its text."""
        combined = np.zeros_like(self.hashes)
        padded = np.append(self.hashes, np.zeros(max(offsets), np.uint64))
        for offset in offsets:
            shifted_hashes = padded[offset : offset + len(combined)] * (
                self.following >= offset
            )
            combined = (
                combined * np.uint64(0x9E3779B97F4A7C15)
                + shifted_hashes
                + np.uint64(offset)
            )
        return splitmix64_mix(combined)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``length``-byte (up to 7) prefix hashes and row indices, skipping shorter words."""
        prefixes = self.heads << np.uint64(64 - 8 * length)
        is_long_enough = prefixes >> np.uint64(56) > 0
        return (
            splitmix64_mix(prefixes[is_long_enough] + np.uint64(length)),
            self.row[is_long_enough],
        )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` of ``text`` each, to bound memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(lengths, dtype=np.int64) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> HashedWords:
    """Split texts on ASCII ``separators`` and hash the words, lowercasing only A-Z."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    separators_to_spaces = bytes.maketrans(separators, b" " * len(separators))
    data = b" ".join([b"", *encoded, b" " * 8]).lower().translate(separators_to_spaces)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" "))) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    cumulative_word_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in encoded])
    )
    row_indices = np.repeat(
        np.arange(len(encoded)), np.diff(cumulative_word_counts, prepend=0)
    )
    words_remaining = cumulative_word_counts[row_indices] - np.arange(
        1, len(row_indices) + 1
    )
    return HashedWords(*_hash_spans(data, starts, ends), row_indices, words_remaining)


def sort_per_row(
    values: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return values sorted per row and a first-occurrence mask. ``row_indices`` must be ascending."""
    values = values.copy()
    is_first = np.diff(row_indices, prepend=-1) > 0
    for start, end in itertools.pairwise([*np.flatnonzero(is_first), len(values)]):
        values[start:end].sort()
    is_first[1:] |= values[1:] != values[:-1]
    return values, is_first


def distinct_per_row(
    values: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their rows. ``row_indices`` must be ascending."""
    values, is_first = sort_per_row(values, row_indices)
    return values[is_first], row_indices[is_first]


def _hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's hash (a sum of position-dependent 8-byte block hashes) and first block."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    block_counts = (ends - starts + 7) >> 3
    first_block_indices = np.cumsum(block_counts) - block_counts
    block_offsets = np.repeat(
        starts - 8 * first_block_indices, block_counts
    ) + 8 * np.arange(block_counts.sum())
    bytes_remaining = (np.repeat(ends, block_counts) - block_offsets).view(np.uint64)
    unused_bits = 64 - 8 * np.minimum(bytes_remaining, 8)
    blocks = (uint64_view[block_offsets] << unused_bits) >> unused_bits
    return (
        np.add.reduceat(
            splitmix64_mix(splitmix64_mix(blocks) + bytes_remaining),
            first_block_indices,
        ),
        blocks[first_block_indices],
    )

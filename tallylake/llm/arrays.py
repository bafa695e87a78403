"""Vectorised executor-side helpers for size-bounded text chunking, tokenization and n-gram hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text processing needs tens of times the input size in memory, so tasks process their input in chunks of this size.
CHUNK_BYTES = 2 << 20

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into flat token arrays. A null text has no tokens.

    ``strings``, ``ids`` (vocabulary index), ``owners`` (text index), ``positions`` (offset in that text) and
    ``room`` (tokens left in the text, including this one) have one entry per token. ``counts`` has one per text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        trimmed = pc.ascii_trim_whitespace(combine_chunks(texts))
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.strings = token_lists.flatten()
        encoded = self.strings.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        self.counts = (
            token_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.owners = np.repeat(
            np.arange(len(self.counts), dtype=np.int32), self.counts
        )
        self.positions = concat_ranges(np.zeros_like(self.counts), self.counts).astype(
            np.int32
        )
        self.room = self.counts.astype(np.int32)[self.owners] - self.positions

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        vocabulary = self._vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def gram_hashes(self, *sizes: int) -> list[np.ndarray]:
        """For each size, hash the n-gram starting at each token. N-grams are truncated at the end of their text."""
        padding = max(sizes) - 1
        padded_indices = (
            np.arange(len(self.ids)) + self.owners.astype(np.int64) * padding
        )
        padded_length = len(self.ids) + len(self.counts) * padding
        padded_hashes = np.zeros(padded_length + padding, np.uint64)
        padded_hashes[padded_indices] = self.hashes()
        rolling_hashes = np.zeros(padded_length, np.uint64)
        hashes_by_size = {}
        for size in range(1, padding + 2):
            rolling_hashes *= _GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[size - 1 : size - 1 + padded_length]
            if size in sizes:
                hashes_by_size[size] = permute_hashes(rolling_hashes[padded_indices])
        return [hashes_by_size[size] for size in sizes]

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Split the tokens at ``indices`` into consecutive groups of ``lengths``, and join each group with spaces."""
        return pc.binary_join(
            to_list_array(self.strings.take(indices).cast(pa.string()), lengths), " "
        )


def permute_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit mixing function. Each seed gives a different permutation."""
    mixed = (hashes ^ (hashes >> np.uint64(32)) ^ np.uint64(seed)) * _GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in every column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = (np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1).tolist()
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 ``bytes``, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return combine_chunks(column).flatten().to_numpy(zero_copy_only=False)

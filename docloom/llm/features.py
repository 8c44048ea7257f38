"""Feature hashing of character n-grams and words into sparse count matrices for linear models."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docloom.llm.batches import (
    GOLDEN_RATIO_64,
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    chunk_slices,
    concat_ranges,
    find_run_starts,
    mix64,
)

# Texts are featurized in chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 17

# Very long texts are processed in blocks of this many characters or words to bound memory usage.
_BLOCK = 1 << 18

# Multiplier for 32-bit Fibonacci hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]"


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i+1]`` of ``features`` (column indices) and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def from_arrow(
        cls, features: pa.ChunkedArray, values: pa.ChunkedArray
    ) -> "SparseRows":
        sizes = pc.list_value_length(features).to_numpy()
        return cls(
            sizes_to_offsets(sizes),
            pc.list_flatten(features).to_numpy(),
            pc.list_flatten(values).to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        columns = self.features.astype(np.int32), self.values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [list_array(self.offsets, column) for column in columns],
            ["features", "values"],
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def select(self, features: np.ndarray) -> "SparseRows":
        """Select the given features, which must be sorted, and reindex them from 0."""
        entry_indices = np.flatnonzero(np.isin(self.features, features, kind="table"))
        reindexed_features = np.searchsorted(features, self.features[entry_indices])
        return SparseRows(
            np.searchsorted(entry_indices, self.offsets),
            reindexed_features,
            self.values[entry_indices],
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return replace(self, values=values)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        sums = np.zeros(len(self))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            entry_values, self.offsets[nonempty_rows], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of feature weights."""
        return self.row_sums(weights[self.features] * self.values)

    def transposed_dot(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transposed matrix by ``row_values``, returning a vector of length ``num_features``."""
        return np.bincount(
            self.features, self.values * self.per_entry(row_values), num_features
        )


# Maps each text to one sparse row.
Featurizer = Callable[[pa.Array], SparseRows]


def featurize_in_chunks(texts: pa.Array, featurize: Featurizer) -> Iterator[SparseRows]:
    """Featurize the texts lazily, yielding one sparse matrix per chunk."""
    return (
        featurize(texts[row_slice]) for row_slice in chunk_slices(texts, CHUNK_BYTES)
    )


def ngram_counts(texts: pa.Array, max_n: int, bits: int) -> SparseRows:
    """Count character n-grams of length 1 to ``max_n`` in ``2**bits`` buckets. Texts are lowercased and space-padded."""
    code_points, sizes = _code_points(texts)
    offsets = sizes_to_offsets(sizes)
    key_type = _key_type(len(texts), bits)

    def compute_block_keys(block_start: int) -> np.ndarray:
        block = code_points[block_start : block_start + _BLOCK + max_n - 1]
        row_prefixes = (
            sizes_to_run_ids(
                np.diff(offsets.clip(block_start, block_start + len(block)))
            ).astype(key_type)
            << bits
        )
        hashes, keys = np.zeros(len(block), np.uint32), []
        for char_offset in range(min(max_n, len(block))):
            count = min(_BLOCK, len(block) - char_offset)
            hashes = (
                hashes[:count]
                ^ (hashes[:count] >> 15)
                ^ block[char_offset : char_offset + count]
            ) * _GOLDEN_RATIO_32
            keys.append(
                (row_prefixes[:count] | hashes >> (32 - bits))[
                    row_prefixes[:count]
                    == row_prefixes[char_offset : char_offset + count]
                ]
            )
        return np.concatenate(keys)

    return _count(
        map(compute_block_keys, range(0, len(code_points), _BLOCK)), len(texts), bits
    )


def word_counts(
    texts: pa.Array, prefix_lengths: tuple[int, ...], bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Count lowercased alphanumeric words in ``2**bits`` buckets, and also return each text's total word count.

    Word prefixes with a length in ``prefix_lengths`` are also counted, so that inflected forms share features.
    """
    code_points, sizes = _code_points(texts)
    alphabet = np.flatnonzero(np.bincount(code_points))
    is_separator = np.zeros(alphabet[-1] + 1, bool)
    is_separator[alphabet] = pc.match_substring_regex(
        pa.array(map(chr, alphabet)), _NON_WORD_PATTERN
    )
    in_word = ~is_separator[code_points]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_starts = boundaries[0::2]
    word_lengths = boundaries[1::2] - boundaries[0::2]
    word_rows = np.searchsorted(sizes_to_offsets(sizes), word_starts, "right") - 1

    def compute_block_keys(block_start: int) -> np.ndarray:
        starts, lengths, rows = (
            array[block_start : block_start + _BLOCK]
            for array in (word_starts, word_lengths, word_rows)
        )
        char_offsets = concat_ranges(np.zeros_like(lengths), lengths)
        char_hashes = mix64(
            code_points[char_offsets + np.repeat(starts, lengths)]
            + (char_offsets << 21)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes)])
        word_offsets = sizes_to_offsets(lengths)[:-1]
        keys = []
        for prefix_length in (0, *prefix_lengths):
            word_indices = np.flatnonzero(lengths >= prefix_length)
            hashes = (
                prefix_sums[word_offsets[word_indices] + (prefix_length or lengths)]
                - prefix_sums[word_offsets[word_indices]]
                + np.uint64(prefix_length)
            )
            keys.append(
                rows[word_indices].astype(np.uint64) << bits
                | hashes * GOLDEN_RATIO_64 >> (64 - bits)
            )
        return np.concatenate(keys).astype(_key_type(len(texts), bits))

    counts = _count(
        map(compute_block_keys, range(0, len(word_rows), _BLOCK)), len(texts), bits
    )
    return counts, np.bincount(word_rows, minlength=len(texts))


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad both ends with a space, and return the concatenated code points and per-text lengths."""
    padded_texts = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    return np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, padded_texts), np.int64
    )


def _key_type(num_rows: int, bits: int) -> type:
    return np.uint32 if num_rows << bits <= 1 << 32 else np.uint64


def _count(blocks: Iterable[np.ndarray], num_rows: int, bits: int) -> SparseRows:
    """Aggregate blocks of keys, packed as ``row << bits | feature``, into a sparse count matrix."""
    unique_keys, counts = np.empty((2, 0), np.int64)
    for keys in blocks:
        keys.sort()
        run_starts = find_run_starts(keys)
        is_first_block = not len(unique_keys)
        unique_keys = np.append(unique_keys, keys[run_starts].astype(np.int64))
        counts = np.append(counts, np.diff(run_starts, append=len(keys)))
        if not is_first_block:
            unique_keys, inverse_indices = np.unique(unique_keys, return_inverse=True)
            counts = np.bincount(inverse_indices, counts)
    offsets = np.searchsorted(unique_keys, np.arange(num_rows + 1) << bits)
    return SparseRows(
        offsets, unique_keys & ((1 << bits) - 1), counts.astype(np.float32)
    )

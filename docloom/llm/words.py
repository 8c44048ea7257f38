"""Represent the words in a batch of texts as byte offsets, to avoid creating a Python object per word."""

from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from docloom.llm.batches import sizes_to_offsets, mix64, to_utf8_bytes

_SPACE = ord(" ")
_LOAD_BYTES = 8


class Words(NamedTuple):
    """Word boundaries for a batch of texts stored in one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word ``offsets[t]`` and byte ``bounds[t]``.
    Each text is padded with a space on both sides, and words are delimited by ASCII whitespace.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a string or binary array into words, treating nulls as empty."""
        utf8_texts = to_utf8_bytes(texts)
        data = b" ".join([b"", *utf8_texts, b" " * _LOAD_BYTES])
        in_word = _is_word_byte(np.frombuffer(data, np.uint8))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        bounds = sizes_to_offsets([len(text) + 1 for text in utf8_texts]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, bounds), bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word from two overlapping 8-byte loads, falling back to XXH3 for longer words."""
        windows = np.ndarray(
            len(self.data) - _LOAD_BYTES + 1, "<u8", self.data, strides=1
        )
        sizes = self.ends - self.starts
        unused_bits = (8 * np.maximum(_LOAD_BYTES - sizes, 0)).astype(np.uint64)
        head = windows[self.starts] << unused_bits
        tail = windows[np.maximum(self.starts, self.ends - _LOAD_BYTES)] << unused_bits
        hashes = mix64(mix64(head) + tail + sizes.astype(np.uint64))
        long_word_indices = np.flatnonzero(sizes > 2 * _LOAD_BYTES)
        slices = map(
            slice,
            self.starts[long_word_indices].tolist(),
            self.ends[long_word_indices].tolist(),
        )
        hashes[long_word_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[s]) for s in slices), np.uint64
        )
        return hashes

    def joined(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return each word range, given by its start index and word count, as bytes joined by single spaces."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = _is_word_byte(data)
        data[self.ends], keep_mask[self.ends] = _SPACE, True
        normalized = data[keep_mask].tobytes()
        starts = sizes_to_offsets(self.ends - self.starts + 1)
        slices = map(
            slice,
            starts[start_indices].tolist(),
            (starts[start_indices + word_counts] - 1).tolist(),
        )
        return pa.array([normalized[s] for s in slices], pa.binary())

    def without(self, text_index: int, spans: list[tuple[int, int]]) -> bytes:
        """Return a text with the given sorted word spans and their trailing whitespace removed."""
        end = self.bounds[text_index + 1] - 1
        starts = np.append(
            self.starts[self.offsets[text_index] : self.offsets[text_index + 1]], end
        )
        slice_bounds = [self.bounds[text_index], *starts[np.ravel(spans)], end]
        return b"".join(
            self.data[start:stop] for start, stop in batched(slice_bounds, 2)
        )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))

"""Convert texts to token ids with a pretrained tokenizer."""

import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Tokenizer

from docloom.llm.batches import (
    list_array,
    sizes_to_offsets,
    chunk_slices,
    to_utf8_bytes,
)
from docloom.llm.frames import sanitize_utf8

# Per-worker word cache limit. Once exceeded, the newer entries are evicted, shrinking the cache to half this size.
REMEMBERED_WORDS = 1_000_000

_PORTION_BYTES = 8 << 20
_TEXTS_PER_CALL = 512

# A sentinel that rarely appears in text, so its token id can mark word boundaries.
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """The JSON ``definition`` of a ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``wordwise`` if the tokenizer discards whitespace and never uses context across it. Each distinct word is then
    encoded once per worker and cached, which gives the same ids several times faster. To improve the cache hit rate,
    set ``marks`` to the ASCII punctuation that the tokenizer always splits from a preceding letter.
    """

    definition: str
    end_id: int
    wordwise: bool = False
    marks: str = ""

    @classmethod
    def from_file(
        cls, name: str, end_id: int, *, folder: str | None = None, **options
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
            **options,
        )

    def id_type(self) -> np.dtype:
        """Return the smallest unsigned little-endian dtype (16 or 32 bits) that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def token_ids(
    spark: SparkSession, text: Column, vocabulary: Vocabulary, id_type: np.dtype
) -> Column:
    """Tokenize the full text, append the end id and pack the ids as ``id_type`` bytes. Null is treated as empty."""
    # Each worker process keeps its own copy of a broadcast value across tasks, so this acts as a per-worker cache.
    encoder_cache = spark.sparkContext.broadcast([])

    def tokenize(texts: pa.Array) -> pa.Array:
        if not encoder_cache.value:
            encoder_cache.value.append(_Encoder(vocabulary, id_type))
        (encoder,) = encoder_cache.value
        ids = pa.concat_arrays(
            [
                encoder.documents(texts[chunk])
                for chunk in chunk_slices(texts, _PORTION_BYTES)
            ]
        )
        # Arrow would otherwise retain its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return ids

    return arrow_udf(tokenize, "binary")(coalesce(sanitize_utf8(text), lit("")))


def binary_array(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``ids`` at the given element offsets."""
    byte_offsets = pa.array(offsets * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _separate_punctuation(texts: pa.Array, marks: str) -> pa.Array:
    """Insert a space before each character in ``marks`` that directly follows an ASCII letter."""
    data = np.frombuffer(b"".join(to_utf8_bytes(texts)), np.uint8)
    positions = (
        np.flatnonzero(
            np.any([data[1:] == mark for mark in marks.encode("ascii")], axis=0)
        )
        + 1
    )
    positions = positions[
        np.isin(data[positions - 1], list(string.ascii_letters.encode()))
    ]
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return binary_array(
        offsets + np.searchsorted(positions, offsets),
        np.insert(data, positions, ord(" ")),
    ).view(pa.string())


class _Encoder:
    """A per-worker tokenizer with a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype):
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._id_type = id_type
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        (self._separator,) = self._ids_of([_SEPARATOR])
        self._words = pa.array([], pa.string())
        self._word_ids = self._one_by_one([])

    def documents(self, texts: pa.Array) -> pa.Array:
        id_lists = (
            self._by_words(texts)
            if self._vocabulary.wordwise
            else self._in_calls(self._one_by_one, texts)
        )
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(
            id_lists.values.to_numpy(), offsets[1:], self._vocabulary.end_id
        )
        return binary_array(offsets + np.arange(len(offsets)), ids)

    def _by_words(self, texts: pa.Array) -> pa.Array:
        num_cached = (
            len(self._words)
            if len(self._words) <= REMEMBERED_WORDS
            else REMEMBERED_WORDS // 2
        )
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(texts.cast(pa.string()), self._vocabulary.marks)
        )
        # Dictionary indices are assigned in order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words[:num_cached], word_lists.values]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids[:num_cached],
                self._in_calls(self._as_one, self._words[num_cached:]),
            ]
        )
        ids_per_word = self._word_ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _in_calls(
        self, encode: Callable[[Sequence[str]], pa.Array], texts: pa.Array
    ) -> pa.Array:
        batches = batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL)
        return pa.concat_arrays([self._word_ids[:0], *map(encode, batches)])

    def _as_one(self, words: Sequence[str]) -> pa.Array:
        """Encode words as one delimited text for speed, or individually if the separator's id is ambiguous."""
        ids = np.array(
            self._ids_of([f" {_SEPARATOR} ".join([*words, ""])])[0], self._id_type
        )
        word_ends = (
            np.flatnonzero(ids == self._separator) if len(self._separator) == 1 else ()
        )
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _one_by_one(self, texts: Sequence[str]) -> pa.Array:
        encoded = self._ids_of(texts)
        return list_array(
            sizes_to_offsets(list(map(len, encoded))),
            np.fromiter(chain.from_iterable(encoded), self._id_type),
        )

    def _ids_of(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

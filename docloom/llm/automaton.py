"""A word-level generalized suffix automaton (Blumer et al., 1985) for computing matching statistics over passages.

Each word has a global position: its document's two-part key and its offset in that document. Each state stores the
earliest end position of its word sequences. Matching only follows transitions to states whose earliest end position
precedes the current word, so a text is matched against exactly what precedes it, even if it is itself indexed.
"""

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docloom.llm.batches import sizes_to_offsets, sizes_to_run_ids, concat_ranges


class Passages(NamedTuple):
    """Tokenized passages: flattened ``words``, passage ``offsets`` and three-part global word positions (``places``)."""

    words: pa.Array
    offsets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Passages":
        """Build from ``doc``, ``twin``, ``start`` and ``text`` columns. Words must be separated by single spaces."""
        word_lists = pc.split_pattern(batch["text"], " ")
        sizes = pc.list_value_length(word_lists).to_numpy()
        doc, twin = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("doc", "twin")
        )
        return cls(
            word_lists.flatten(),
            sizes_to_offsets(sizes),
            np.stack([doc, twin, concat_ranges(batch["start"].to_numpy(), sizes)]),
        )


class SuffixAutomaton(NamedTuple):
    """An array-backed suffix automaton with state 0 as the root.

    ``edges`` holds the sorted transition keys ``state * (len(vocabulary) + 1) + word``, aligned with ``targets``.
    For each state, ``link`` is its suffix link, ``depth`` is the length of its longest word sequence, and
    ``first_end`` is its earliest end position.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    depth: np.ndarray
    first_end: np.ndarray

    @classmethod
    def of(cls, passages: Passages) -> "SuffixAutomaton":
        """Build the automaton from passages, which must be sorted by global start position."""
        encoded_words = passages.words.dictionary_encode()
        transitions, link, depth, first_end_index = _build_automaton(
            encoded_words.indices.to_numpy().tolist(), passages.offsets.tolist()
        )
        sources = sizes_to_run_ids(np.fromiter(map(len, transitions), np.int64))
        edges = sources * (len(encoded_words.dictionary) + 1) + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges, kind="stable")
        link = np.array(link, np.int32)
        depth = np.array(depth, np.int32)
        return cls(
            encoded_words.dictionary,
            edges[order],
            targets[order],
            link,
            depth,
            passages.places[:, first_end_index],
        )

    def to_bytes(self) -> bytes:
        """Serialize the automaton as a compressed, single-row Arrow IPC stream."""
        arrays = [self.vocabulary, *(pa.array(field.ravel()) for field in self[1:])]
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
            self._fields,
        )
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            stream, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch)
        return stream.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        vocabulary, *arrays = (
            field.values for field in pa.ipc.open_stream(data).read_next_batch().columns
        )
        *flat_arrays, first_end = (array.to_numpy() for array in arrays)
        return cls(vocabulary, *flat_arrays, first_end.reshape(3, -1))

    def matching_statistics(self, passages: Passages) -> np.ndarray:
        """Return, for each word, the length of the longest sequence ending there that also ends at an earlier position.

        Vectorized across passages: in each iteration, a passage either consumes its next word or follows a suffix link.
        """
        unknown_id = len(self.vocabulary)
        word_ids = (
            pc.index_in(passages.words, self.vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        lengths = np.zeros(len(word_ids), np.int32)
        cursor = passages.offsets[:-1]
        end = passages.offsets[1:]
        state, match_length = np.zeros((2, len(cursor)), np.int64)
        while len(cursor):
            edge_key = state * (unknown_id + 1) + word_ids[cursor]
            edge_index = np.minimum(
                np.searchsorted(self.edges, edge_key), len(self.edges) - 1
            )
            target = self.targets[edge_index]
            can_extend = (self.edges[edge_index] == edge_key) & _precedes(
                self.first_end[:, target], passages.places[:, cursor]
            )
            suffix_state = np.maximum(self.link[state], 0)
            lengths[cursor] = match_length = np.where(
                can_extend, match_length + 1, self.depth[suffix_state]
            )
            cursor = cursor + (can_extend | (state == 0))
            state = np.where(can_extend, target, suffix_state).astype(np.int64)
            if not (is_active := cursor < end).all():
                cursor = cursor[is_active]
                end = end[is_active]
                state = state[is_active]
                match_length = match_length[is_active]
        return lengths


def _precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    less, equal = left < right, left == right
    return less[0] | equal[0] & (less[1] | equal[1] & less[2])


def _build_automaton(
    word_ids: list[int], offsets: list[int]
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the online multi-text construction. Return each state's transitions, suffix link, depth and first end index."""
    transitions = [{}]
    link = [-1]
    depth = [0]
    first_end_index = [0]

    def get_or_clone_successor(state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = transitions[state][word]
        if depth[target] == depth[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        depth.append(depth[state] + 1)
        first_end_index.append(first_end_index[target])
        link[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    for start, end in pairwise(offsets):
        last = 0
        for position, word in enumerate(word_ids[start:end], start):
            if word in transitions[last]:
                last = get_or_clone_successor(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            depth.append(depth[state] + 1)
            first_end_index.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_successor(state, word)
    return transitions, link, depth, first_end_index

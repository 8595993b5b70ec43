"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a memory-mapped file.

Each arc consumes one byte and emits the id prefix shared by all words that pass through it. Equivalent states
are deduplicated, so words share suffixes as well as prefixes. The file is an Arrow table of arcs sorted
by state and label; all workers on a machine share one copy in the page cache.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import gather_lists, to_byte_buffer
from ledgerloom.llm.chunks import ID_LIST_TYPE

# Label 0 marks end of word; byte b has label b + 1. State 0 is the only final state; the last is the start state.
_END, _LABELS = 0, 257


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Serialize a word-to-ids mapping as an FST. Words are added in sorted order, so states freeze on backtracking."""
    state_ids: dict[tuple, int] = {(): 0}
    path: list[list[tuple]] = [[]]
    prev_bytes = b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            prefix = commonprefix([ids for _, ids, _ in arcs])
            state = tuple(
                (label, ids[len(prefix) :], target) for label, ids, target in arcs
            )
            path[-1].append(
                (
                    prev_bytes[len(path) - 1] + 1,
                    prefix,
                    state_ids.setdefault(state, len(state_ids)),
                )
            )

    for word in sorted(entries):
        word_bytes = word.encode()
        freeze_suffix(len(commonprefix([prev_bytes, word_bytes])))
        path.extend([] for _ in word_bytes[len(path) - 1 :])
        path[-1].append((_END, tuple(entries[word]), 0))
        prev_bytes = word_bytes
    freeze_suffix(0)

    states = [*state_ids, path[0]]
    arcs = pa.record_batch(
        {
            "key": pa.array(
                (
                    i * _LABELS + arc[0]
                    for i, state in enumerate(states)
                    for arc in state
                ),
                pa.int64(),
            ),
            "ids": pa.array(
                (ids for state in states for _, ids, _ in state), ID_LIST_TYPE
            ),
            "target": pa.array(
                (target for state in states for _, _, target in state), pa.int64()
            ),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, arcs.schema) as writer:
        writer.write_batch(arcs)
    return sink.getvalue().to_pybytes()


class Transducer:
    """Memory-mapped reader for a compiled FST file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._ids = arcs["ids"]
        self._targets = arcs["target"].to_numpy()

    @property
    def arc_count(self) -> int:
        return len(self._keys)

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their token ids. Vectorized across words, one byte per step."""
        accepted = np.zeros(len(words), bool)
        if not self.arc_count:
            return accepted, self._ids
        data, offsets = to_byte_buffer(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        traversed_arcs = np.zeros(len(labels), np.int64)
        word_idx = np.arange(len(words))
        pos = offsets[:-1]
        state = self._keys[-1] // _LABELS
        while len(word_idx):
            key = state * _LABELS + labels[pos]
            arc = traversed_arcs[pos] = np.searchsorted(self._keys, key).clip(
                max=self.arc_count - 1
            )
            has_arc = self._keys[arc] == key
            at_end = labels[pos] == _END
            accepted[word_idx[has_arc & at_end]] = True
            active = has_arc & ~at_end
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = self._targets[arc[active]]
        return accepted, gather_lists(self._ids, traversed_arcs, offsets).filter(
            accepted
        )

"""A minimal acyclic finite-state transducer that maps words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc that determines it. The remaining output then depends only on the
rest of the word, so equal suffixes share states. The file is a single Arrow record batch with one row per
arc, sorted by state and label, and is memory-mapped and searched in place.
"""

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels import ragged

# Labels are the 256 byte values plus an end-of-word marker.
_END_LABEL = 0x100
_N_LABELS = _END_LABEL + 1

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Compile distinct words and their packed ids into Arrow IPC file bytes. The start state has the highest number."""
    states = {(): 0}

    def build_state(state_entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, branch in groupby(state_entries, key=lambda entry: entry[0][depth]):
            branch = list(branch)
            prefix = commonprefix([ids for _, ids in branch])
            arcs.append(
                (
                    label,
                    prefix[n_emitted:],
                    (
                        0
                        if label == _END_LABEL
                        else build_state(branch, depth + 1, len(prefix))
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    labelled = (
        ((*word, _END_LABEL), tuple(np.frombuffer(ids, ragged.TOKEN_ID).tolist()))
        for word, ids in entries
    )
    build_state(sorted(labelled), 0, 0)
    arcs = [
        (state * _N_LABELS + label, ids, target)
        for state_arcs, state in states.items()
        for label, ids, target in state_arcs
    ]
    batch = pa.record_batch(
        {
            "key": pa.array([key for key, _, _ in arcs], pa.int64()),
            "target": pa.array([target for _, _, target in arcs], pa.int64()),
            "output": pa.array(
                [np.array(ids, ragged.TOKEN_ID).tobytes() for _, ids, _ in arcs],
                pa.binary(),
            ),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.n_states = int(self._keys[-1]) // _N_LABELS + 1 if len(arcs) else 1

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return a mask of the words found in the lexicon, and their ids. Traversal is vectorized across words."""
        data, offsets = ragged.from_binary(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        n_labels = np.diff(offsets) + 1
        visited_arcs = np.zeros(len(labels), np.int64)
        found = np.zeros(len(words), bool)

        active = np.arange(len(words) if len(self._keys) else 0)
        position = offsets[active] + active
        state = np.full(len(active), self.n_states - 1)
        while len(active):
            key = state * _N_LABELS + labels[position]
            arc = visited_arcs[position] = np.searchsorted(self._keys, key).clip(
                max=len(self._keys) - 1
            )
            has_arc = self._keys[arc] == key
            at_end = labels[position] == _END_LABEL
            found[active[has_arc & at_end]] = True
            still_active = has_arc & ~at_end
            active = active[still_active]
            position = position[still_active] + 1
            state = self._targets[arc[still_active]]

        outputs = self._outputs.take(visited_arcs[np.repeat(found, n_labels)])
        return found, ragged.concat_groups(
            outputs, ragged.lengths_to_offsets(n_labels[found])
        )

"""A minimal acyclic finite-state transducer (Mihov and Maurel, 2001) from words to token ids, stored as a flat file.

Ids are emitted on the earliest arc where they are a common prefix of all reachable outputs. Equivalent
states are then deduplicated, so words share suffixes as well as prefixes.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow.compute as pc

from hitledger.llm.texts import TextBatch, lengths_to_offsets, expand_ranges

_END_OF_WORD = 256
_NUM_LABELS = 257
_FINAL_STATE = 0
_CELL_DTYPE = np.dtype("<i8")


def compile_transducer(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly these words to their token ids."""
    states: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(
        words: list[tuple[tuple[int, ...], tuple[int, ...]]],
        depth: int,
        num_emitted: int,
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda word: word[0][depth]):
            subtree = list(group)
            common_prefix = (
                subtree[0][1]
                if len(subtree) == 1
                else os.path.commonprefix([ids for _, ids in subtree])
            )
            target = (
                _FINAL_STATE
                if label == _END_OF_WORD
                else build_state(subtree, depth + 1, len(common_prefix))
            )
            arcs.append((label, target, common_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, _END_OF_WORD), ids) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    sections = (
        [start_state, len(keys)],
        [*keys, np.iinfo(_CELL_DTYPE).max],
        targets,
        lengths_to_offsets([len(ids) for ids in outputs]),
        [token for ids in outputs for token in ids],
    )
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


@dataclass(frozen=True)
class Transducer:
    """An arc table sorted by (state, label) key. `keys` ends with a sentinel larger than any valid key."""

    start: int
    keys: np.ndarray
    targets: np.ndarray
    output_bounds: np.ndarray
    outputs: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a compiled transducer so that all workers on an executor share its pages."""
        data = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        start_state, num_arcs = data[:2].tolist()
        return cls(
            start_state,
            *np.split(data[2:], np.cumsum([num_arcs + 1, num_arcs, num_arcs + 1]))
        )

    def translate(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, plus parallel arrays of their word indices and token ids in emission order."""
        labels = np.insert(
            words.octets.astype(np.int16), words.byte_bounds[1:], _END_OF_WORD
        )
        # Sort for cache locality: adjacent words look up the same arcs in the binary search.
        active = pc.sort_indices(words.strings).to_numpy().astype(np.int64)
        offsets = words.byte_bounds.take(active) + active
        states = np.full(len(words), self.start)
        is_known = np.zeros(len(words), bool)
        steps = [np.empty((2, 0), np.int64)]
        while len(active):
            keys = states * _NUM_LABELS + labels.take(offsets)
            arcs = np.searchsorted(self.keys, keys)
            matched = np.flatnonzero(self.keys.take(arcs) == keys)
            active = active.take(matched)
            arcs = arcs.take(matched)
            steps.append(np.stack([active, arcs]))
            states = self.targets.take(arcs)
            is_known[active[states == _FINAL_STATE]] = True
            pending = np.flatnonzero(states != _FINAL_STATE)
            active = active.take(pending)
            states = states.take(pending)
            offsets = offsets.take(matched.take(pending)) + 1
        word_indices, arcs = np.concatenate(steps, axis=1)
        starts = self.output_bounds.take(arcs)
        lengths = (self.output_bounds.take(arcs + 1) - starts) * is_known.take(
            word_indices
        )
        return (
            is_known,
            np.repeat(word_indices, lengths),
            self.outputs.take(expand_ranges(starts, lengths)),
        )

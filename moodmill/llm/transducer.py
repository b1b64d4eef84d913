"""A minimal acyclic transducer from words to token ids, stored as flat arrays for memory mapping.

Each arc consumes one byte and emits zero or more ids. An id is emitted on the earliest arc whose
words all share it, and equivalent states are merged (Mihov and Maurel, 2000), so words share
suffixes as well as prefixes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from moodmill.llm.arrays import TextBatch, lengths_to_offsets, concat_ranges

MAX_WORD_BYTES = 64

_NOT_FINAL = -1


@dataclass(frozen=True)
class Transducer:
    """Finite-state transducer. State 0 is the dead state, the last is the start state, and output 0 is empty.

    Each state has four 64-bit masks in ``labels``, with a bit set for every byte it can consume. A
    mask's arcs start at its entry in ``first_arcs``, so a transition takes constant time.
    """

    labels: np.ndarray
    first_arcs: np.ndarray
    final_outputs: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    output_bounds: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, tuple[int, ...]]) -> Transducer:
        states: dict[tuple, int] = {(_NOT_FINAL, ()): 0}
        outputs: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            final, arcs = _NOT_FINAL, []
            for label, group in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                child_entries = list(group)
                shared_prefix = commonprefix([ids for _, ids in child_entries])
                output = outputs.setdefault(shared_prefix[n_emitted:], len(outputs))
                if label:
                    arcs.append(
                        (
                            label[0],
                            build_state(child_entries, depth + 1, len(shared_prefix)),
                            output,
                        )
                    )
                else:
                    final = output
            return states.setdefault((final, tuple(arcs)), len(states))

        build_state(sorted(lexicon.items()), 0, 0)
        arcs = [
            (state * 256 + label, *rest)
            for (_, out_arcs), state in states.items()
            for label, *rest in out_arcs
        ]
        bits, targets, emissions = np.array(arcs, np.int64).reshape(-1, 3).T
        labels = np.zeros(4 * len(states), np.int64)
        np.bitwise_or.at(labels, bits >> 6, 1 << (bits & 63))
        return cls(
            labels,
            lengths_to_offsets(np.bitwise_count(labels.view(np.uint64))),
            np.array([final for final, _ in states]),
            targets,
            emissions,
            lengths_to_offsets(np.array([len(ids) for ids in outputs])),
            np.fromiter(chain.from_iterable(outputs), np.int64),
        )

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a serialised transducer so that all workers on a machine share one copy."""
        data = np.asarray(np.memmap(path, "<i8", "r"))
        n_arrays = len(fields(cls))
        return cls(*np.split(data[n_arrays:], np.cumsum(data[: n_arrays - 1])))

    def to_bytes(self) -> bytes:
        """Serialise the array lengths, followed by the arrays, as little-endian 64-bit integers."""
        arrays = [getattr(self, field.name) for field in fields(self)]
        return (
            np.concatenate([[len(array) for array in arrays], *arrays])
            .astype("<i8")
            .tobytes()
        )

    def transduce(self, words: TextBatch, ids: np.ndarray) -> np.ndarray:
        """Transduce all ``words`` at once, and return each word's token count, or 0 if it is not accepted.

        ``ids`` is an output buffer with one slot per input byte. A word's ids start at its byte offset.
        """
        labels = self.labels.view(np.uint64)
        lengths = np.minimum(np.diff(words.bounds), MAX_WORD_BYTES + 1).astype(np.uint8)
        order = np.argsort(lengths, kind="stable")
        starts = words.bounds[order]
        ends = words.bounds[order + 1]
        counts = np.zeros(len(words), np.int64)
        write_offsets = starts.copy()

        def emit(outputs: np.ndarray, word_indices: np.ndarray) -> None:
            nonempty = np.flatnonzero(outputs != 0)
            outputs = outputs.take(nonempty)
            word_indices = word_indices.take(nonempty)
            src_starts = self.output_bounds.take(outputs)
            dst_starts = write_offsets.take(word_indices)
            # Clamp the output: a proper prefix of a lexicon word can emit more ids than it has buffer slots.
            sizes = np.minimum(
                self.output_bounds.take(outputs + 1) - src_starts,
                ends.take(word_indices) - dst_starts,
            )
            src_indices = concat_ranges(src_starts, sizes)
            ids[src_indices + np.repeat(dst_starts - src_starts, sizes)] = (
                self.output_ids.take(src_indices)
            )
            write_offsets[word_indices] = dst_starts + sizes

        n_finished = 0
        states = np.full(len(words), len(self.final_outputs) - 1)
        for depth, n_ending in enumerate(np.bincount(lengths)[1 : MAX_WORD_BYTES + 1]):
            byte = words.data[depth:].take(starts[n_finished:])
            mask_indices = states * 4 + (byte >> 6)
            shifted_masks = labels.take(mask_indices) << (63 - (byte & 63))
            active = np.flatnonzero(shifted_masks.view(np.int64) < 0)
            arcs = (
                self.first_arcs.take(mask_indices) + np.bitwise_count(shifted_masks) - 1
            ).take(active)
            states = np.zeros_like(states)
            states[active] = self.arc_targets.take(arcs)
            emit(self.arc_outputs.take(arcs), n_finished + active)

            finals = self.final_outputs.take(states[:n_ending])
            accepted = n_finished + np.flatnonzero(finals != _NOT_FINAL)
            emit(finals.take(accepted - n_finished), accepted)
            counts[order[accepted]] = write_offsets[accepted] - starts[accepted]
            n_finished = n_finished + n_ending
            states = states[n_ending:]
        return counts

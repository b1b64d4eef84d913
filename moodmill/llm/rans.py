"""Static range ANS (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i mod lanes``. Each lane has a 64-bit state. The lanes advance
in lockstep and share one stream of 32-bit words. A checkpoint stores the lane states and the stream
offset, so the segment that follows it can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 2048
SEGMENT_STEPS = 256

_STATE_LOWER_BOUND = 2**32


class CorruptBlock(ValueError):
    """Raised when a stored block is truncated or fails its checksum."""


class Checkpoint(NamedTuple):
    """A segment's token offset, token count, word offset, initial lane states and token checksum."""

    token: int
    n_tokens: int
    word: int
    states: bytes
    crc32: int


def checksum(tokens: np.ndarray) -> int:
    """Return the CRC-32 of the token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(tokens.astype("<u4"))


class FrequencyTable:
    """Quantised frequencies by token id. They sum to ``2 ** PRECISION_BITS``, unless all are zero."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot per observed id, and allocate the remaining slots in proportion to ``counts``."""
        n_distinct = np.count_nonzero(counts)
        if n_distinct > 2**PRECISION_BITS:
            raise ValueError(f"At most {2**PRECISION_BITS} different ids can be coded.")
        cdf = np.cumsum(counts) / max(counts.sum(), 1)
        cumulative_slots = np.floor(cdf * (2**PRECISION_BITS - n_distinct))
        return cls(np.diff(cumulative_slots, prepend=0) + (counts > 0))

    def encode(self, tokens: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Return one block's stream and checkpoints. Tokens are encoded in reverse so they decode in order."""
        n_lanes = min(len(tokens) // SEGMENT_STEPS + 1, MAX_LANES)
        all_states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        frequencies = self.frequencies.take(tokens)
        starts = self._starts.take(tokens)
        if not frequencies.all():
            raise ValueError("An id is missing from the frequency table.")
        words, n_words, checkpoints = [], 0, []
        for offset in reversed(range(0, len(tokens), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            states = all_states[: len(frequency)]
            renorm_lanes = np.flatnonzero(states >> (64 - PRECISION_BITS) >= frequency)
            words.append(states[renorm_lanes].astype("<u4"))
            n_words += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + starts[offset : offset + n_lanes]
            )
            if offset % (n_lanes * SEGMENT_STEPS) == 0:
                segment = tokens[offset : offset + n_lanes * SEGMENT_STEPS]
                state_bytes = all_states.astype("<u8").tobytes()
                checkpoints.append(
                    Checkpoint(
                        offset, len(segment), n_words, state_bytes, checksum(segment)
                    )
                )
        # Word offsets were counted from the end of the stream; make them relative to the start.
        forward_checkpoints = [
            cp._replace(word=n_words - cp.word) for cp in reversed(checkpoints)
        ]
        return b"".join(reversed(words)), forward_checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the segment that starts at ``checkpoint``."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)[checkpoint.word :]
        all_states = np.frombuffer(checkpoint.states, "<u8").copy()
        tokens = np.empty(checkpoint.n_tokens, np.int32)
        for offset in range(0, len(tokens), len(all_states)):
            states = all_states[: len(tokens) - offset]
            slots = states & (2**PRECISION_BITS - 1)
            tokens[offset : offset + len(states)] = ids = self._ids.take(
                slots.view(np.int64)
            ).astype(np.intp)
            states[:] = (
                self.frequencies.take(ids) * (states >> PRECISION_BITS)
                + slots
                - self._starts.take(ids)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if len(renorm_lanes) > len(words):
                raise CorruptBlock("A block's stream ends too early.")
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if checksum(tokens) != checkpoint.crc32:
            raise CorruptBlock(
                f"The segment at token {checkpoint.token} of a block fails its checksum."
            )
        return tokens

    @cached_property
    def _ids(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.intp))

"""Byte-level BPE vocabulary loading (from the tokenizers library's JSON format) and pre-tokenization.

A word is one match of the pre-tokenizer's split pattern: a contraction, a run of letters, digits or
other symbols with an optional leading space, or whitespace. Merges never cross word boundaries.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from moodmill.llm.arrays import TextBatch

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, single-byte token ids, and (left, right, merged) rules in rank order."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def load(cls, tokenizer_file: str) -> Vocabulary:
        """Load a local tokenizer file, ignoring its truncation, padding and post-processing settings."""
        config = json.loads(Path(tokenizer_file).read_bytes())
        model = config["model"]
        splitter = config.get("pre_tokenizer") or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        added_tokens = config.get("added_tokens", [])
        if (
            (model.get("type"), splitter.get("type"), splitter.get("use_regex", True))
            != ("BPE", "ByteLevel", True)
            or config.get("normalizer")
            or splitter["add_prefix_space"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )

        vocab = model["vocab"]
        byte_to_char = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        tokens |= {token["id"]: token["content"].encode() for token in added_tokens}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.large_binary(),
            ),
            np.array([vocab[char] for char in byte_to_char], np.int32),
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3),
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def split(self, texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
        """Pre-tokenize valid UTF-8 ``texts`` into words and per-text offsets. Each added token is one word."""
        data = texts.data
        classes = _byte_classes(texts.data)
        added_spans = self._added_spans(texts)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[texts.bounds] = is_boundary[added_spans] = True
        is_start = is_boundary.copy()
        is_start[1 : len(data)] |= classes[1:] != classes[:-1]

        # The last character of a whitespace run is its own word, unless it is a space, which prefixes the next word.
        run_ends = (
            np.flatnonzero(
                (classes[:-1] == _SPACE)
                & is_start[1 : len(data)]
                & ~is_boundary[1 : len(data)]
            )
            + 1
        )
        last_char_pos = run_ends - 1
        is_start[run_ends[data[last_char_pos] == ord(" ")]] = False
        while (is_continuation := data[last_char_pos] & 0xC0 == 0x80).any():
            last_char_pos -= is_continuation
        is_start[last_char_pos] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        apostrophes = apostrophes[is_start[apostrophes]]
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == contraction[offset]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        for start, end in added_spans:
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)
        return TextBatch(data, word_offsets), np.searchsorted(
            word_offsets, texts.bounds
        )

    def _added_spans(self, texts: TextBatch) -> np.ndarray:
        content, spans = texts.data.tobytes(), []
        if present_tokens := [token for token in self.added if token in content]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
            )
            for start, end in zip(texts.bounds, texts.bounds[1:]):
                spans += [
                    match.span() for match in pattern.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next unused from U+0100."""
    unused = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(unused))
        for byte in range(256)
    ]


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    classes = _classify(np.arange(256)).take(data)
    non_ascii = np.flatnonzero(data > 0x7F)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        _classify(code_points), 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return classes


def _classify(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with cached probes of the tokenizers library, since classes vary by Unicode version."""
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ):
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        matches = (
            char_class
            for char_class, sample in samples.items()
            if len(split(sample + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _SPACE)
    return _char_class_cache[code_points]

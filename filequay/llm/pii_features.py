"""Candidate generation and segment-level feature extraction for PII detection.

A token is an alphanumeric run or a single symbol. An entity spans at most ``MAX_TOKENS`` tokens on
one line and must contain an anchor, so plain prose yields no candidates and costs only one scan.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from filequay.llm.pii_patterns import is_card_number
from filequay.llm.semi_crf import Segments
from filequay.llm.texts import offsets_of, splitmix64

MAX_TOKENS = 16
CONTEXT_TOKENS = 4

# Number of start tokens per batch of scored candidates.
SLICE_TOKENS = 2048

# Matches text within or directly before PII. The last character of a match is the anchor.
ANCHOR_PATTERN = (
    r"[0-9@]|[\[(](?:at|AT)[\])]| (?:dot|DOT) [a-z]|A[KS]IA[A-Z]"
    r"|(?:Mr|Mrs|Ms|Dr|Prof|name is|Name:|Dear)\.? [A-Z]"
    r"""|(?i:password|passwd|secret|token|key)["']? ?[=:] ?["']?[A-Za-z]"""
)

# Padding that keeps entities and their context windows from crossing text boundaries.
_TEXT_SEPARATOR = "\n" + "\0\n" * CONTEXT_TOKENS

# Character class of each code point up to the first kana. Higher code points count as letters.
_SPACE, _SIGN, _LETTER = range(3)
_CHAR_CLASSES = np.array(
    [
        _SPACE if c.isspace() else _LETTER if c.isalnum() else _SIGN
        for c in map(chr, range(0x3042))
    ],
    np.uint8,
)


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return hashes of a token's coarse shape, fine shape, word and prefix, plus counts and flags."""
    num_digits = sum(map(str.isdigit, token))
    length = len(token)
    word = token.lower()
    if not token.isalnum() or word in ("at", "dot"):
        coarse = fine = word
    elif num_digits == length:
        coarse, fine = "9", f"9x{min(length, 20)}"
    else:
        case = "A" if token.isupper() else "Aa" if token.istitle() else "a"
        coarse, fine = (
            ("a9", f"{case}9x{length.bit_length()}") if num_digits else ("a", case)
        )
    string_features = (coarse, fine, word, token[:4])
    hashes = [zlib.crc32(feature.encode()) for feature in string_features]
    num_letters = length - num_digits if token.isalnum() else 0
    exceeds_octet = num_digits == length and (length, token) > (3, "255")
    flags = token.isalpha(), word in ("@", "at"), word in (".", "dot"), exceeds_octet
    return *hashes, num_digits, num_letters, *flags


def _hash(*parts: np.ndarray | int) -> np.ndarray:
    hashed = np.uint64(0)
    for part in np.broadcast_arrays(*parts):
        hashed = splitmix64(hashed ^ part.astype(np.uint64))
    return hashed


class Lattice:
    """The tokens near anchors in a batch of texts, concatenated at offsets ``text_starts``."""

    def __init__(self, texts: Sequence[str]):
        self.text = _TEXT_SEPARATOR.join(["", *texts, ""])
        padding = len(_TEXT_SEPARATOR)
        self.text_starts = (
            padding + offsets_of(np.array([len(text) + padding for text in texts]))[:-1]
        )

        code_points = np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        classes = _CHAR_CLASSES[np.minimum(code_points, len(_CHAR_CLASSES) - 1)]
        is_continuation = (classes == _LETTER) & (np.roll(classes, 1) == _LETTER)
        starts = np.flatnonzero((classes != _SPACE) & ~is_continuation)
        ends = np.flatnonzero((classes != _SPACE) & ~np.roll(is_continuation, -1)) + 1

        anchors = np.fromiter(
            (match.end() for match in re.finditer(ANCHOR_PATTERN, self.text)), np.int64
        )
        is_anchor = np.zeros(len(starts), bool)
        is_anchor[np.searchsorted(ends, anchors)] = True
        prefix_sums = offsets_of(is_anchor)
        indices = np.arange(len(starts))
        radius = MAX_TOKENS + CONTEXT_TOKENS
        near_anchor = prefix_sums.take(
            indices + radius, mode="clip"
        ) > prefix_sums.take(indices - radius + 1, mode="clip")

        self.starts = starts[near_anchor]
        self.ends = ends[near_anchor]
        self._anchors_before = offsets_of(is_anchor[near_anchor])
        self._lines = np.searchsorted(
            np.flatnonzero(code_points == ord("\n")), self.starts
        )

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token."""
        return (
            np.searchsorted(self.text_starts, self.starts[token_indices], "right") - 1
        )

    def candidates(self) -> Iterator[Segments]:
        max_end = len(self.starts) - CONTEXT_TOKENS
        for batch_start in range(CONTEXT_TOKENS, max_end, SLICE_TOKENS):
            starts = np.arange(
                batch_start, min(batch_start + SLICE_TOKENS, max_end)
            ).repeat(MAX_TOKENS)
            ends = starts + np.arange(len(starts)) % MAX_TOKENS + 1
            starts = starts[ends <= max_end]
            ends = ends[ends <= max_end]
            is_valid = self._anchors_before[ends] > self._anchors_before[starts]
            is_valid &= self._lines[starts] == self._lines[ends - 1]
            if is_valid.any():
                starts, ends = starts[is_valid], ends[is_valid]
                yield Segments(starts, ends, self._features(starts, ends))

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        window = slice(starts[0] - CONTEXT_TOKENS, ends.max() + CONTEXT_TOKENS)
        char_starts = self.starts[window]
        char_ends = self.ends[window]
        first = starts - window.start
        last = ends - window.start - 1
        stop = ends - window.start
        tokens = [
            self.text[start:end]
            for start, end in zip(char_starts.tolist(), char_ends.tolist())
        ]
        token_features = {
            token: _extract_token_features(token) for token in set(tokens)
        }
        coarse, fine, word, prefix, *counts = np.array(
            [token_features[token] for token in tokens]
        ).T
        space_before = char_starts > np.roll(char_ends, 1)

        digits, letters, words, at_signs, dots, large_numbers = (
            prefix_sums[stop] - prefix_sums[first]
            for prefix_sums in map(offsets_of, counts)
        )
        spaces = offsets_of(space_before)[stop] - offsets_of(space_before)[first + 1]
        length_bucket = np.frexp(char_ends[last] - char_starts[first])[1]
        content = _hash(digits > 0, letters > 0, np.minimum(spaces, 3))
        is_card = (digits >= 13) & (digits <= 19) & (letters == 0)
        bounds = zip(
            char_starts[first[is_card]].tolist(), char_ends[last[is_card]].tolist()
        )
        is_card[is_card.copy()] = [
            is_card_number(self.text[start:end]) for start, end in bounds
        ]

        def hash_span_shapes(shapes: np.ndarray) -> np.ndarray:
            hashes_by_length = [_hash(shapes)]
            for offset in range(1, MAX_TOKENS):
                hashes_by_length.append(
                    _hash(
                        hashes_by_length[-1],
                        np.roll(2 * shapes + space_before, -offset),
                    )
                )
            return np.stack(hashes_by_length)[last - first, first]

        last_word_index = np.maximum.accumulate(
            np.where(counts[2], np.arange(len(word)), -1)
        )
        prev_word_index = last_word_index[first - 1]
        prev2_word_index = np.where(
            prev_word_index > 0, last_word_index[prev_word_index - 1], -1
        )
        prev_word, prev2_word = (
            np.where(index >= first - CONTEXT_TOKENS, word[index], 0)
            for index in (prev_word_index, prev2_word_index)
        )
        left_boundary = _hash(
            space_before[first], coarse[first - 1] * ~space_before[first]
        )
        right_boundary = _hash(space_before[stop], coarse[stop] * ~space_before[stop])
        templates = [
            # Segment features: length, shape, content and checksum.
            (stop - first,),
            (hash_span_shapes(fine),),
            (hash_span_shapes(coarse),),
            (np.minimum(digits, 24), letters > 0, is_card),
            (length_bucket, content),
            (
                np.minimum(at_signs, 2),
                np.minimum(dots, 4),
                np.clip(words - at_signs - dots, -1, 3),
            ),
            (np.minimum(at_signs, 2), dots > 0),
            (dots == 3, large_numbers > 0),
            (is_card,),
            # Boundary features: first and last tokens, and whether a boundary splits a longer value.
            (
                coarse[first],
                (last > first) * (2 * coarse[first + 1] + space_before[first + 1]),
            ),
            (
                coarse[last],
                (last > first) * (2 * coarse[last - 1] + space_before[last]),
            ),
            (prefix[first], np.minimum(spaces, 1)),
            (fine[first], left_boundary),
            (fine[last], right_boundary),
            (
                left_boundary,
                ~space_before[first]
                * (space_before[first - 1] + 2 * coarse[first - 2]),
            ),
            (
                right_boundary,
                ~space_before[stop] * ~space_before[stop + 1] * coarse[stop + 1],
            ),
            # Context features: the surrounding tokens.
            (coarse[first], fine[first - 1], space_before[first]),
            (fine[last], fine[stop], space_before[stop]),
            (prev_word, content),
            (prev2_word, content),
            (word[stop],),
        ]
        hashes = (
            _hash(template_id, *parts) for template_id, parts in enumerate(templates)
        )
        return np.column_stack([hashed.astype(np.uint32) for hashed in hashes])

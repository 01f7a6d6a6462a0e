"""Vectorized pre-tokenization of text batches, equivalent to matching ``SPLIT_PATTERN``.

The pattern depends only on the class of each character and its close neighbours, so all token
boundaries can be computed at once. This is several times faster than regex matching and avoids
allocating a Python object per pre-token.
"""

import numpy as np
import pyarrow as pa
import regex

from reelrank.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    run_start_mask,
)

# The pre-tokenization pattern used to build the rank files, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

UNSEEN, LETTER, NUMBER, BLANK, OTHER = range(5)
_CHAR_CLASS_PATTERN = r"(\p{L})|(\p{N})|(\s)|(.)"


class PreTokenizer:
    """Splits batches of text into pre-tokens, caching the class of each code point seen."""

    def __init__(self) -> None:
        self._classes = np.zeros(0x110000, dtype=np.uint8)

    def split(self, batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a binary array, and each text's offset into that array."""
        data, offsets = get_bytes_and_offsets(batch)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        char_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.int8) >= -0x40)
        is_text_start = np.zeros(len(char_offsets), dtype=bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True

        classes = self._classify(code_points)
        is_boundary = np.append(run_start_mask(classes), True) | is_text_start

        # The last whitespace before a word is its own token, or a prefix if it is a plain space.
        is_whitespace = classes == BLANK
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(contraction[1:], start=1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )

        token_offsets = char_offsets[np.flatnonzero(is_boundary)]
        return build_binary_array(data, token_offsets), np.searchsorted(
            token_offsets, offsets
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == UNSEEN]):
            self._classes[code_point] = regex.match(
                _CHAR_CLASS_PATTERN, chr(code_point)
            ).lastindex
        return self._classes.take(code_points)

"""The words of texts: found and hashed for a whole batch at once, or as column expressions."""

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.llm.arrays import (
    get_bytes_and_offsets,
    combine_hashes,
    hash_spans,
    concat_ranges,
)

# What words are made of. Both classes hold every non-ASCII character, so they read the same on
# characters and on UTF-8 bytes. The second one applies after A-Z have been lower-cased.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

SPACE_BYTE = ord(" ")


class WordBatch:
    """The words of several texts, numbered through. A null text has no words.

    ``data`` holds every word followed by one space. Word ``i`` begins at ``starts[i]``, and text
    ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, made_of: str = NON_SPACE_PATTERN, lower: bool = False
    ):
        alphabet = bytes(range(256)).lower() if lower else bytes(range(256))
        spaced = re.sub(f"(?s)(?!{made_of}).".encode(), b" ", alphabet)
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, offsets = get_bytes_and_offsets(ended)

        letters = np.frombuffer(data.translate(spaced), np.uint8)
        inside = letters != SPACE_BYTE
        after_word = np.zeros_like(inside)
        np.greater(inside[:-1], inside[1:], out=after_word[1:])
        letters = letters[inside | after_word]

        self.data = letters.tobytes()
        self.starts = np.append(0, np.flatnonzero(letters == SPACE_BYTE) + 1)
        self.bounds = np.searchsorted(np.flatnonzero(after_word), offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def lengths(self) -> np.ndarray:
        """Each word's length in bytes."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Each word's 64-bit hash."""
        return hash_spans(self.data, self.starts[:-1], self.lengths())

    def windows(self, width: int) -> np.ndarray:
        """The first word of every run of ``width`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spans(self, first: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """The words from each ``first`` up to its ``end``, joined by single spaces."""
        data = self.data
        places = zip(
            self.starts[first].tolist(), (self.starts[end] - 1).tolist(), strict=True
        )
        return (data[start:stop] for start, stop in places)

    def phrases(self, first: np.ndarray, end: np.ndarray) -> pa.Array:
        """The same spans as an array of strings."""
        return pa.array(self.spans(first, end), pa.binary()).view(pa.string())


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each word on, without regard to the ends of texts."""
    hashes = word_hashes
    for ahead in range(1, width):
        hashes = combine_hashes(hashes[:-1], word_hashes[ahead:])
    return hashes


def lower_ascii(text: Column) -> Column:
    """The text with only A-Z lower-cased."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_ngrams(words: Column, width: Column | int) -> Column:
    """Every run of ``width`` words of an array, joined by spaces; none if it is shorter."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        first_words, lambda _, at: F.array_join(F.slice(words, at + 1, width), " ")
    )

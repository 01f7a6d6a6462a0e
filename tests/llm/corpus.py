"""Synthetic text generators and helpers for the corpus operator tests."""

import hashlib
import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = "ba de ki lo mu na pe ri so tu va we zi ché ßo ñu".split()
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES[:8])
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row score spans words fingerprint shard label letters lone count hits value start".split()


def words(seed, num_words: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def generate_prose(seed, num_words: int) -> str:
    """Generate random text in sentences of up to twelve words."""
    tokens = words(seed, num_words)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, special-character and long texts, null IDs, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  WORDS",
        "ÉCOLE İstanbul  no break 😀 𝒳 \x00 \x1f \x85 end's",
        "x" * 30_000,
        "la " * 300,
        generate_prose("long", 20_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_prose("repeated", 60))
    duplicate_id_rows = [
        (first_id + 21, generate_prose("first", 40)),
        (first_id + 21, generate_prose("second", 40)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_prose("nameless", 50)),
        (None, None),
    ]


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(rows) -> list[tuple]:
    """Return rows as tuples, sorted in the same order as ``tests.support.collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def sha256(text: str) -> str:
    """Return the SHA-256 digest of the text as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()

"""Test that strong matches agree with Python regexes and weak ones need a complementary match nearby.

All credentials, accounts and hosts in this file are fake test data.
"""

import random
import re

from reelrank.llm import queries
from reelrank.llm.credentials import (
    MAX_PAIR_DISTANCE,
    STRONG_KINDS,
    find_credentials,
    redact_credentials,
)
from reelrank.llm.tables import read_table
from tests.llm.corpus import in_order, make_edge_case_documents, generate_prose, sha256
from tests.support import get_physical_plan, collect_sorted_tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP42" * 2
FAKE_SECRET = "MadeUp0" * 6
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def get_detected_secrets(documents, texts: list[str]) -> list[list[str]]:
    detections = collect_sorted_tuples(
        find_credentials(documents(list(enumerate(texts))))
    )
    return [
        [texts[doc_id][span.start : span.end] for span in spans]
        for doc_id, spans in detections
    ]


def test_strong_matches_equal_reference_on_random_and_edge_case_texts(documents):
    fragments = [
        "token",
        "ToKeN",
        "api_key",
        "ſecret",
        "abc",
        "0123456789ab",
        "AKIA",
        "MADEUP42",
    ]
    fragments += [": ", *"='\" \n😀é"]
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(fragments, k=150))) for doc_id in range(300)]
    rows += [
        (500, "token: token: abcdefgh"),
        (501, generate_prose(1, 9000) + " passwd=abcdef " * 2000),
    ]
    rows += [
        rows[0],
        (None, FAKE_ACCESS_KEY),
        (None, "a" * 24),
        *make_edge_case_documents(),
    ]

    actual = [
        (
            doc_id,
            [
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in STRONG_KINDS
            ],
        )
        for doc_id, spans in find_credentials(documents(rows)).collect()
    ]
    assert in_order(actual) == in_order(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual[:300] for span in spans} == set(STRONG_KINDS)


def test_weak_matches_require_complementary_match_in_same_scope(documents):
    cases = {
        "pwd=hunter": [],
        FAKE_SECRET: [],
        "user=ann host=db.example": [],
        f"pwd=hunter {FAKE_SECRET}": [],
        "user=ann\npwd=hunter": ["user=ann", "pwd=hunter"],
        "password=abc at 10.0.0.1:5432": ["password=abc", "10.0.0.1:5432"],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [FAKE_ACCESS_KEY, FAKE_SECRET],
        f"{FAKE_ACCESS_KEY} https://example.com": [FAKE_ACCESS_KEY],
        "login: ann token=abcdefgh": ["login: ann", "token=abcdefgh"],
        "ftp://ann:hunter@example.com": ["ftp://ann:hunter@example.com", "ann:hunter"],
        "user=ann\n \npwd=hunter": [],
        "user=ann\n[other]\npwd=hunter": [],
    }
    assert get_detected_secrets(documents, list(cases)) == list(cases.values())


def test_pairs_matches_within_max_distance_across_bin_boundaries(documents):
    cases = [
        (" " * offset + (" " * gap).join(parts), gap <= MAX_PAIR_DISTANCE)
        for offset in range(0, MAX_PAIR_DISTANCE + 10, 7)
        for gap in (1, MAX_PAIR_DISTANCE, MAX_PAIR_DISTANCE + 1, 2 * MAX_PAIR_DISTANCE)
        for parts in (("user=ann", "pwd=hunter"), ("uid=a", "pwd=hunter", "uid=b"))
    ]
    actual = get_detected_secrets(documents, [text for text, _ in cases])
    assert actual == [text.split() if is_paired else [] for text, is_paired in cases]


def test_redaction_only_replaces_detected_spans(documents):
    cases = {
        f'😀 token = "{"0f" * 20}" then {FAKE_ACCESS_KEY}': '😀 [REDACTED]" then [REDACTED]',
        "user=ann, pwd=hunter; bye": "[REDACTED], [REDACTED]; bye",
        "a" * 24 + FAKE_ACCESS_KEY: "[REDACTED]",
    }
    input_rows, expected_rows = (
        list(enumerate(texts)) * 2 for texts in (cases, cases.values())
    )
    redacted_df = redact_credentials(documents(input_rows + make_edge_case_documents()))
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        documents(expected_rows + make_edge_case_documents())
    )
    assert redacted_df.columns == documents([]).columns


def test_empty_input_returns_no_spans(documents):
    assert find_credentials(documents([])).isEmpty()
    assert redact_credentials(documents([])).isEmpty()


def test_query_matches_reference_without_python_udfs(spark, small_folder):
    expected = []
    for row in read_table(spark, small_folder, "documents").collect():
        spans = reference_spans(row.text)
        counts = [sum(span[0] == kind for span in spans) for kind in STRONG_KINDS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append((row.doc_id, *counts, sha256(serialized_spans)))
    result_df = queries.secret_spans(spark, small_folder)
    assert collect_sorted_tuples(result_df.drop("spans")) == in_order(expected)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result_df))

"""Test the prefix-filtered join against a brute-force sliding-window reference."""

import random
import re
from unittest import mock

import pytest

from reelrank.llm import decontamination, queries, queries_sql
from reelrank.llm.decontamination import (
    TEN_GRAM_EXACT_MATCH,
    MatchConfig,
    compute_contamination,
    find_overlaps,
)
from tests.llm.corpus import (
    in_order,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def extract_ngrams(tokens: tuple, ngram_size: int) -> list[tuple]:
    return (
        [tokens[i : i + ngram_size] for i in range(len(tokens) - ngram_size + 1)]
        if ngram_size
        else []
    )


def reference_contamination(rows, items) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        text, matched_positions, matched_item_ids = split(text), set(), set()
        for item_id, item_text in items:
            ngram_size = min(10, len(split(item_text)))
            item_ngrams = set(extract_ngrams(split(item_text), ngram_size))
            for pos in (
                pos
                for pos, ngram in enumerate(extract_ngrams(text, ngram_size))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(pos, pos + ngram_size))
                matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(text),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return in_order(results)


@pytest.fixture(scope="module")
def planted():
    item_words = words("item", 30)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[12:25] + words("other", 9))),
        (3, "Short QUESTION, école?"),
        (3, "Short QUESTION, école?"),
        (4, "one"),
        (5, "la " * 12),
        (6, "ha ho " * 5),
        (7, " ?! "),
        (8, None),
        (None, generate_prose("nameless", 12)),
    ]
    texts = [
        generate_prose(1, 40) + " " + ", ".join(item_words),
        " ".join(item_words[3:13]),
        " ".join([*item_words[:9], "broken", *item_words[9:18]]),
        " ".join(item_words[5:10] + item_words[:5] + item_words[:10] * 2),
        "A short_question: école! And a short question École.",
        "ho ha " * 5,
        "la " * 9,
        *[generate_prose(2, 5) + " " + " ".join(item_words[:20])] * 10,
    ]
    return list(enumerate(texts)) + make_edge_case_documents(), items


def test_contamination_matches_reference_on_overlaps_and_edge_cases(
    documents, table, planted
):
    rows, items = planted
    expected = reference_contamination(rows, items)
    args = documents(rows), table(ITEM_SCHEMA, items), TEN_GRAM_EXACT_MATCH
    assert collect_sorted_tuples(compute_contamination(*args)) == expected

    clean_rows = [
        row for row in rows if not reference_contamination([row], items)[0][2]
    ]
    assert collect_sorted_tuples(
        decontamination.drop_contaminated(*args)
    ) == collect_sorted_tuples(documents(clean_rows))


def test_saturated_filter_does_not_change_results(documents, table, planted):
    rows, items = planted[0][:10], planted[1]
    with mock.patch.object(decontamination, "MAX_FILTER_BITS", 64):
        result_df = compute_contamination(
            documents(rows), table(ITEM_SCHEMA, items), TEN_GRAM_EXACT_MATCH
        )
    assert collect_sorted_tuples(result_df) == reference_contamination(rows, items)


def test_partial_containment_in_item_sized_windows(documents, table):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("abcd", k=4 + 2 * n))) for n in range(8)]
    rows = [(n, " ".join(rng.choices("abcde", k=60))) for n in range(25)]

    expected = []
    for item_id, item_text in items:
        item_ngrams = extract_ngrams(split(item_text), 2)
        for doc_id, text in rows:
            matches = {
                pos: ngram
                for pos, ngram in enumerate(extract_ngrams(split(text), 2))
                if ngram in item_ngrams
            }
            for start in matches:
                window_positions = [
                    pos for pos in matches if start <= pos < start + len(item_ngrams)
                ]
                containment = len({matches[pos] for pos in window_positions}) / len(
                    set(item_ngrams)
                )
                if containment >= 0.7:
                    expected.append(
                        (doc_id, item_id, start, max(window_positions) + 2, containment)
                    )

    config = MatchConfig(shingle_words=2, containment=0.7)
    assert len(expected) > 20
    assert collect_sorted_tuples(
        find_overlaps(documents(rows), table(ITEM_SCHEMA, items), config)
    ) == sorted(expected)


def test_handles_empty_inputs(documents, table):
    no_items_df = compute_contamination(
        documents([(1, "a b")]), table(ITEM_SCHEMA, []), TEN_GRAM_EXACT_MATCH
    )
    assert collect_sorted_tuples(no_items_df) == [(1, 2, 0, [])]
    assert compute_contamination(
        documents([]), table(ITEM_SCHEMA, [(1, "a b")]), TEN_GRAM_EXACT_MATCH
    ).isEmpty()


def test_query_matches_reference_sql(spark, tiny_folder):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION_SQL, tiny_folder)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, tiny_folder), expected)

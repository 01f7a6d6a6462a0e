"""Test automaton-based repeated passage removal against a brute-force n-gram count."""

import random
from collections import Counter
from itertools import groupby
from unittest import mock

import pytest

from reelrank.llm import queries, queries_sql, repeats
from reelrank.llm.repeats import remove_repeated_passages
from tests.llm.corpus import in_order, make_edge_case_documents, split_words, words
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def reference_repeat_removal(rows, width: int) -> list[tuple]:
    tokenized_rows = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        t[i : i + width] for _, t in tokenized_rows for i in range(len(t) - width + 1)
    )
    results = []
    for doc_id, tokens in tokenized_rows:
        starts = [
            i for i in range(len(tokens)) if ngram_counts[tokens[i : i + width]] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(tokens)), removed_positions.__contains__
            )
            if is_removed
        ]
        cleaned_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                [(s[0], s[-1] + 1) for s in spans],
                cleaned_text,
            )
        )
    return in_order(results)


def test_removal_matches_reference_on_repeated_passages_and_edge_cases(documents):
    shared_passage = words("common", 60)
    at_threshold = words("barely", 35)
    below_threshold = words("short", 34)
    within_doc_repeat = words("twice", 50)
    token_lists = [
        *(words(n, n) + shared_passage + words(-n - 1, 30 - n) for n in range(30)),
        ["a", *at_threshold, "b", *below_threshold],
        [*below_threshold, "c", *at_threshold],
        [*within_doc_repeat, "between", *within_doc_repeat],
        [word.upper() for word in shared_passage],
        shared_passage[:20],
        shared_passage[20:],
        ["x" + shared_passage[0], *shared_passage[1:35]],
        ["tick", "tock"] * 18,
        ["ding", "dong"] * 19,
        ["same"] * 35,
    ]
    rows = [
        (n, " \n"[n % 2].join(tokens)) for n, tokens in enumerate(token_lists)
    ] + make_edge_case_documents()
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(rows))
    ) == reference_repeat_removal(rows, 35)


@pytest.mark.parametrize(("width", "letters"), [(1, 3000), (9, 3)])
def test_removes_random_repeats_with_many_small_automata(documents, width, letters):
    rng = random.Random(width)
    rows = [
        (n, " ".join(f"é{rng.randrange(letters)}" for _ in range(n))) for n in range(90)
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(documents(rows), width, automaton_bytes=100)
    )
    assert actual == reference_repeat_removal(rows, width)
    assert 0 < sum(row[2] for row in actual) < sum(row[1] for row in actual)


def test_deduplicates_rows_before_sharding(documents):
    passage = words("mass", 50)
    duplicate_rows = [
        (7, " ".join(passage)),
        (None, "too short to lose a word"),
        (None, None),
    ]
    unique_rows = [
        (1, " ".join(["quoting", *passage[5:45]])),
        (7, " ".join(words("own", 900))),
    ]
    rows = duplicate_rows * 200 + unique_rows
    with mock.patch.object(repeats, "_search", wraps=repeats._search) as search_spy:
        cleaned_df = remove_repeated_passages(documents(rows), shard_bytes=5000)
    assert collect_sorted_tuples(cleaned_df) == reference_repeat_removal(rows, 35)
    assert search_spy.call_args.args[0].count() == len(duplicate_rows + unique_rows)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, tiny_folder):
    expected = run_sql(queries_sql.REPEATED_PASSAGES_SQL, tiny_folder)
    assert_same_rows(queries.repeated_passages(spark, tiny_folder), expected)

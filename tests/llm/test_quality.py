"""Test the label model's accuracy estimates and quality scoring without ground-truth labels."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import quality, queries
from reelrank.llm.quality import ABSTAIN, BAD, GOOD
from reelrank.llm.tables import read_table
from tests.llm.corpus import make_edge_case_documents, generate_prose, words

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = (
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word + "###" for word in tokens),
    lambda tokens: " ".join(tokens).upper(),
    lambda tokens: " ".join(tokens[:1] * len(tokens)),
)


def generate_mixed_quality_texts(doc_ids: range) -> list[tuple[int, str]]:
    """Generate prose documents, with corrupted text for IDs divisible by five."""
    return [
        (n, generate_prose(n, 90) if n % 5 else CORRUPTIONS[n % 4](words(n, 90)))
        for n in doc_ids
    ]


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.9, 0.85])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((40_000, 7)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.25] = ABSTAIN
    vote_patterns = votes @ 3 ** np.arange(7)

    model = quality.fit_label_model(
        *np.unique(vote_patterns, return_counts=True), labellers=7
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    majority_predictions = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    model_predictions = model.posterior(vote_patterns) >= 0.5
    assert np.mean(model_predictions == is_good.ravel()) > np.mean(
        majority_predictions == is_good.ravel()
    )


def test_computes_quality_signals_for_short_text():
    signals = quality.WordShapeBatch(pa.array([None, "Go go go é 12 |", ""])).signals()
    assert {name: values[1] for name, values in signals.items()} == pytest.approx(
        {
            "word_count": 6,
            "mean_word_length": 10 / 6,
            "plain_words": 3 / 6,
            "lower_case_characters": 0.6,
            "symbol_characters": 0.1,
            "symbol_words": 1 / 6,
            "digit_characters": 0.2,
            "capital_characters": 0.1,
            "capital_words": 1 / 6,
            "repeated_neighbours": 1 / 6,
            "repeated_trigrams": 0,
            "commonest_word": 1 / 6,
        }
    )


def test_rejects_held_out_low_quality_text_and_scores_edge_cases(documents):
    model = quality.fit_quality_model(
        documents(generate_mixed_quality_texts(range(600)) + make_edge_case_documents())
    )
    held_out_scores = quality.score_quality(
        documents(generate_mixed_quality_texts(range(1000, 1200))), model
    ).collect()
    assert all(row.keep == bool(row.doc_id % 5) for row in held_out_scores)

    edge_case_scores = quality.score_quality(
        documents(make_edge_case_documents()), model
    ).collect()
    assert len(edge_case_scores) == len(make_edge_case_documents())
    assert {
        row.score for row in edge_case_scores if row.doc_id in (9000, 9001, 9002)
    } == {0.0}
    assert [row.keep for row in edge_case_scores if row.doc_id in (9008, 9020)] == [
        True
    ] * 3


def test_keeps_all_documents_in_clean_corpus(documents):
    clean_df = documents(
        [(doc_id, generate_prose(doc_id, 20 + doc_id)) for doc_id in range(150)]
    )
    assert (
        quality.score_quality(clean_df, quality.fit_quality_model(clean_df))
        .filter("not keep")
        .isEmpty()
    )


def test_empty_input_returns_no_scores(documents):
    assert quality.score_quality(
        documents([]), quality.fit_quality_model(documents([]))
    ).isEmpty()


def test_sample_predictions_match_held_out_labels(spark, small_folder):
    scores_df = queries.quality_scores(spark, small_folder)
    rows = scores_df.join(read_table(spark, small_folder, "labels"), "doc_id").collect()
    assert np.mean([row.keep == row.quality for row in rows]) > 0.97

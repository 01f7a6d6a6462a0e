"""Licence notice detection with a trained paragraph classifier, using only built-in functions.

A multinomial logistic regression over sparse word unigrams and bigrams predicts a paragraph's
licence family, or *unknown*. It is trained on noisy copies of standard notices, with similar
sentences and short fragments as hard negatives. The probability of *unknown* is then calibrated on
held-out copies (Platt scaling). A prediction is confirmed if the paragraph also contains most
n-grams of one of that family's templates.

Paragraphs end at blank lines and at line breaks that follow the end of a sentence. A paragraph with
no vocabulary words would be scored on the intercepts alone, so it is *unknown* and is filtered out
early. Null and empty texts have no notices. Duplicate rows get the same notices, and rows with a
null id are scanned like any other.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.license_notices import HARD_NEGATIVES, LICENSE_TEMPLATES
from reelrank.llm.tables import select_keyed_texts, materialize_table
from reelrank.llm.words import word_ngrams

UNKNOWN_LICENSE = "unknown"

WORD_PATTERN = r"[a-z0-9À-῿]+"
PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[\x20\t\r]*+\n)"

# N-grams made up only of numbers and these words carry no signal about licences.
STOP_WORDS = frozenset(
    "a all and any are as by can for in into is it may not of or that the this to with you".split()
)

# Data augmentation: each copy of a training text drops some n-grams and gains a few random ones.
# Fragments of long notices keep only a few n-grams. Every fourth copy is held out for calibration.
NUM_AUGMENTED_COPIES = 16
DROPOUT_RATE = 0.12
NOISE_NGRAMS = 3
FRAGMENT_NGRAMS = 2
LONG_NOTICE_NGRAMS = 20

# Minimum probability to report a notice, and minimum fraction of template n-grams to confirm it.
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_COVERAGE = 0.65


@dataclass(frozen=True)
class LicenseModel:
    """Fitted classifier with *unknown* as class 0. Its size is bounded by the template n-grams."""

    classes: list[str]
    ngrams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    calibration: tuple[float, float]
    templates: Sequence[tuple[str, str]]


def _is_stop_word(word: str) -> bool:
    return word in STOP_WORDS or word.isdigit()


def _extract_informative_ngrams(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.lower())
    ngrams = [*zip(words), *pairwise(words)]
    return sorted(
        {" ".join(ngram) for ngram in ngrams if not all(map(_is_stop_word, ngram))}
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _known_license_log_odds(margins: Column, num_classes: int) -> Column:
    """Return the log-odds of any known licence family versus *unknown*."""
    return F.log(
        reduce(add, (F.exp(margins[i] - margins[0]) for i in range(1, num_classes)))
    )


def fit_license_model(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> LicenseModel:
    """Train and calibrate the classifier on ``(family, text)`` templates and hard negatives."""
    classes = [UNKNOWN_LICENSE, *sorted({family for family, _ in templates})]
    ngrams = sorted(
        {ngram for _, text in templates for ngram in _extract_informative_ngrams(text)}
    )
    labelled_texts = [
        *templates,
        *((UNKNOWN_LICENSE, text) for text in ("", *hard_negatives)),
    ]
    sources = [
        {
            "source": i,
            "label": classes.index(family),
            "ngrams": _extract_informative_ngrams(text),
        }
        for i, (family, text) in enumerate(labelled_texts)
    ]
    sources = _create_literal_df(
        spark, sources, "source: int, label: int, ngrams: array<string>"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        ngrams, "ngrams", "features", binary=True
    )
    examples = materialize_table(
        vectorizer.transform(_augment_examples(sources, ngrams)), "notices"
    )

    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False
    )
    classifier = estimator.setMaxIter(40).fit(examples.filter("not held_out"))
    log_odds = _known_license_log_odds(vector_to_array("rawPrediction"), len(classes))
    calibration_df = classifier.transform(examples.filter("held_out")).select(
        array_to_vector(F.array(log_odds)).alias("features"),
        F.sign("label").alias("label"),
    )
    platt = LogisticRegression(family="binomial", regParam=1e-4, maxIter=15).fit(
        calibration_df
    )
    return LicenseModel(
        classes,
        ngrams,
        classifier.coefficientMatrix.toArray().T.round(5).tolist(),
        classifier.interceptVector.toArray().round(5).tolist(),
        (float(platt.coefficients[0]), platt.intercept),
        templates,
    )


def _augment_examples(sources: DataFrame, vocabulary: list[str]) -> DataFrame:
    def hash_uniform(*keys: Column | str) -> Column:
        return F.pmod(F.xxhash64("source", "copy", *keys), F.lit(1 << 30)) / (1 << 30)

    def sample_ngrams(fraction: Column | float) -> Column:
        return F.filter("ngrams", lambda ngram: hash_uniform(ngram) < fraction)

    all_ngrams = F.split(F.lit("|".join(vocabulary)), r"\|")
    noise = [
        all_ngrams[F.floor(hash_uniform(F.lit(n)) * len(vocabulary))]
        for n in range(NOISE_NGRAMS)
    ]
    sampled_noise = F.slice(
        F.array(*noise), 1, (hash_uniform() * (NOISE_NGRAMS + 1)).cast("int")
    )

    copies = sources.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(NUM_AUGMENTED_COPIES)))
    )
    noisy_copies = copies.withColumn(
        "ngrams", F.concat(sample_ngrams(1 - DROPOUT_RATE), sampled_noise)
    )
    fragments = copies.filter(F.size("ngrams") >= LONG_NOTICE_NGRAMS).withColumns(
        {"ngrams": sample_ngrams(FRAGMENT_NGRAMS / F.size("ngrams")), "label": F.lit(0)}
    )
    return noisy_copies.union(fragments).withColumn("held_out", F.col("copy") % 4 == 0)


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's ``doc_id``, most probable confirmed ``license`` and ordered ``notices``.

    Each notice has a zero-based ``paragraph`` index, a ``family``, that family's ``probability``,
    the calibrated ``unknown_probability``, its template coverage as ``template_share``, and a
    ``confirmed`` flag set when that coverage meets the threshold. Documents with no confirmed
    notice get the licence *unknown*. Ties are broken by family name.
    """
    notices = _confirm_predictions(
        _classify(_extract_paragraph_ngrams(documents, model), model), model
    )
    notice = F.struct(*notices.drop("key").columns)
    best_match = F.min(
        F.when(F.col("confirmed"), F.struct(-F.col("probability"), "family"))
    )
    detections = notices.groupBy("key").agg(
        best_match["family"].alias("license"),
        F.array_sort(F.collect_list(notice)).alias("notices"),
    )
    empty_notices = F.array().cast(detections.schema["notices"].dataType)
    joined = select_keyed_texts(documents).select("key").join(detections, "key", "left")
    return joined.select(
        "key.doc_id",
        F.coalesce("license", F.lit(UNKNOWN_LICENSE)).alias("license"),
        F.coalesce("notices", empty_notices).alias("notices"),
    )


def _extract_paragraph_ngrams(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs that contain vocabulary n-grams, with their indices as ``features``."""
    vocabulary = [
        {"ngram": ngram, "feature": i} for i, ngram in enumerate(model.ngrams)
    ]
    vocabulary = _create_literal_df(
        documents.sparkSession, vocabulary, "ngram: string, feature: int"
    )
    unigrams = [ngram for ngram in model.ngrams if " " not in ngram]

    normalized_text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    paragraphs = F.posexplode(F.split(normalized_text, PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "text"
    )
    ngrams = F.concat("words", word_ngrams(F.col("words"), 2))
    return (
        select_keyed_texts(documents)
        .select("key", paragraphs)
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .filter(F.exists("words", lambda word: word.isin(unigrams)))
        .select("key", "paragraph", F.explode(ngrams).alias("ngram"))
        .join(F.broadcast(vocabulary), "ngram")
        .groupBy("key", "paragraph")
        .agg(F.array_sort(F.collect_set("feature")).alias("features"))
    )


def _classify(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs likely to contain a notice, with their predicted licence family."""
    weights = [{"feature": i, "weights": row} for i, row in enumerate(model.weights)]
    schema = "feature: int, weights: array<double>"
    weights = _create_literal_df(paragraphs.sparkSession, weights, schema)
    margin_aggs = (
        F.sum(F.col("weights")[n]) + intercept
        for n, intercept in enumerate(model.intercepts)
    )

    margins, num_classes, (slope, offset) = (
        F.col("margins"),
        len(model.classes),
        model.calibration,
    )
    family_margins = F.slice(margins, 2, num_classes - 1)
    best_class = F.array_position(family_margins, F.array_max(family_margins))
    conditional_probability = F.exp(
        F.array_max(family_margins) - margins[0] - F.col("known")
    )
    return (
        paragraphs.select("key", "paragraph", F.explode("features").alias("feature"))
        .join(F.broadcast(weights), "feature")
        .groupBy("key", "paragraph")
        .agg(
            F.array(*margin_aggs).alias("margins"),
            F.collect_list("feature").alias("features"),
        )
        .withColumn("known", _known_license_log_odds(margins, num_classes))
        .withColumn(
            "unknown_probability", 1 / (1 + F.exp(slope * F.col("known") + offset))
        )
        .filter(1 - F.col("unknown_probability") >= MIN_PROBABILITY)
        .withColumn(
            "probability", (1 - F.col("unknown_probability")) * conditional_probability
        )
        .withColumn("family", F.lit(model.classes)[best_class])
    )


def _confirm_predictions(predictions: DataFrame, model: LicenseModel) -> DataFrame:
    ngram_index = {ngram: i for i, ngram in enumerate(model.ngrams)}
    templates = [
        {
            "family": family,
            "template": [
                ngram_index[ngram] for ngram in _extract_informative_ngrams(text)
            ],
        }
        for family, text in model.templates
    ]
    schema = "family: string, template: array<int>"
    templates = _create_literal_df(predictions.sparkSession, templates, schema)
    coverage = F.size(F.array_intersect("template", "features")) / F.size("template")
    return (
        predictions.join(F.broadcast(templates), "family")
        .groupBy("key", "paragraph", "family", "probability", "unknown_probability")
        .agg(F.max(coverage).alias("template_share"))
        .withColumn("confirmed", F.col("template_share") >= MIN_TEMPLATE_COVERAGE)
    )

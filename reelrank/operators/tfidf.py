"""TF-IDF features of cover texts, captions and tags.

Spark ML's ``CountVectorizer`` and ``IDF`` order terms by frequency and give zero weight to terms
that appear in every document, so both steps are implemented as plain aggregations here.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.columns import TEXT_COLUMNS
from reelrank.functions.engagement import safe_divide
from reelrank.functions.text import concat_text_fields, normalize_text, words
from reelrank.functions.values import array_literal, prevent_inlining
from reelrank.operators.cleaning import drop_invalid_keys
from reelrank.operators.skew import repartition_if_small, star_join
from reelrank.session import stored
from reelrank.settings import TERM_COUNT

# Stop word lists up to this size are inlined as literals instead of joined.
MAX_INLINE_STOP_WORDS = 1024


def get_tfidf_columns(term_count: int = TERM_COUNT) -> list[str]:
    """Return the TF-IDF feature column names."""
    return [f"tfidf_{index}" for index in range(term_count)]


def tokenize_captions(captions: DataFrame) -> DataFrame:
    """Return the normalized text and tokens of each caption row with a valid video id."""
    texts = drop_invalid_keys(captions, "video_id").select(
        "row_id",
        "video_id",
        concat_text_fields(*map(F.col, TEXT_COLUMNS)).alias("text"),
    )
    return (
        repartition_if_small(texts, "row_id")
        .select("row_id", "video_id", normalize_text(F.col("text")).alias("clean_text"))
        .withColumn("tokens", words(F.col("clean_text")))
    )


def remove_stop_words(
    documents: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Remove stop words from ``tokens``, preserving the order and duplicates of other tokens."""
    stop_list = [
        row.word for row in stop_words.select("word").dropna().take(max_inline + 1)
    ]
    if len(stop_list) <= max_inline:
        return documents.withColumn(
            "tokens", F.filter("tokens", lambda word: ~word.isin(stop_list))
        )

    document_words = documents.select(
        "row_id", F.explode(F.array_distinct("tokens")).alias("word")
    )
    matched_df = (
        star_join(
            document_words,
            ("word", stop_words.select("word", F.lit(True).alias("listed"))),
        )
        .filter("listed")
        .groupBy("row_id")
        .agg(F.collect_set("word").alias("found"))
    )
    matched_stop_words = F.coalesce("found", F.array())
    filtered_tokens = F.filter(
        "tokens", lambda word: ~F.array_contains(matched_stop_words, word)
    )
    return (
        documents.join(matched_df, "row_id", "left")
        .withColumn("tokens", filtered_tokens)
        .drop("found")
    )


def build_vocabulary(
    documents: DataFrame, stop_words: DataFrame, term_count: int = TERM_COUNT
) -> DataFrame:
    """Return the most frequent terms, indexed in code point order, with smoothed IDF weights.

    Each document emits all its tokens followed by its distinct tokens, so that one pre-aggregated
    shuffle computes both term counts and document frequencies.
    """
    exploded_df = documents.select(
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "place", "term"
        ),
    )
    is_occurrence = F.col("place") < F.col("length")
    top_terms = (
        exploded_df.groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("documents"),
        )
        .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
        .orderBy(F.desc("occurrences"), "term")
        .limit(term_count)
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("term", "occurrences", "documents"))
    )
    idf = F.log((1 + documents.count()) / (1 + F.col("documents"))) + 1
    return (
        top_terms.agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries").alias("term_index", "entry"))
        .select("entry.term", "term_index", "entry.occurrences", "entry.documents")
        .withColumn("idf", idf)
    )


def collect_idf_weights(vocabulary: DataFrame) -> dict[str, float]:
    """Collect a small vocabulary to the driver as a term-to-IDF mapping, in column order."""
    entries = sorted(vocabulary.select("term_index", "term", "idf").collect())
    return {term: idf for _, term, idf in entries}


def add_tfidf_weights(documents: DataFrame, idf: Mapping[str, float]) -> DataFrame:
    """Add L2-normalized TF-IDF ``weights`` in term order, leaving all-zero vectors unchanged."""
    vocab_tokens = F.filter("tokens", lambda token: token.isin(list(idf)))
    raw_weights = F.zip_with(
        array_literal(idf, "string"),
        array_literal(idf.values(), "double"),
        lambda term, weight: (F.size("hits") - F.size(F.array_remove("hits", term)))
        * weight,
    )
    norm = F.sqrt(
        F.aggregate("raw", F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    return (
        documents.withColumn("hits", vocab_tokens)
        .withColumn("raw", raw_weights)
        .withColumn("norm", prevent_inlining(norm))
        .withColumn(
            "weights",
            F.transform("raw", lambda weight: safe_divide(weight, F.col("norm"))),
        )
        .drop("hits", "raw", "norm")
    )


def compute_video_text_vectors(
    documents: DataFrame, idf: Mapping[str, float], term_count: int = TERM_COUNT
) -> DataFrame:
    """Compute each video's document count and mean TF-IDF weights, one column per term.

    Means are not renormalized, and columns beyond the vocabulary size are zero-padded.
    """
    means = (
        F.expr(f"sum(weights[{index}]) / count(*)" if index < len(idf) else "0D").alias(
            name
        )
        for index, name in enumerate(get_tfidf_columns(term_count))
    )
    weighted_df = add_tfidf_weights(documents, idf)
    return weighted_df.groupBy("video_id").agg(F.count("*").alias("documents"), *means)


def text_features(
    captions: DataFrame, stop_words: DataFrame, term_count: int = TERM_COUNT
) -> DataFrame:
    """Fit TF-IDF on captions and return one vector per video; no rows if the vocabulary is empty."""
    documents = stored(
        tokenize_captions(captions).select("video_id", "tokens"), "tokens"
    )
    idf = collect_idf_weights(build_vocabulary(documents, stop_words, term_count))
    vectors = compute_video_text_vectors(
        documents if idf else documents.limit(0), idf, term_count
    )
    return vectors.drop("documents")

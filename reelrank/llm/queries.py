"""Predefined corpus queries, each applying one operator to the full tables in a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Long values are returned as
lowercase hex SHA-256 digests, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    bpe,
    credentials,
    decontamination,
    language_model,
    licenses,
    neighbours,
    quality,
    repeats,
    simhash,
    toxicity,
)
from reelrank.llm.linear import LinearModel
from reelrank.llm.tables import in_fold, read_table

BPE_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _sha256_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> LinearModel:
    """Train a toxicity model on the corpus, holding out the labels of one of five folds."""
    labels = read_table(spark, corpus_dir, "labels").filter(~in_fold(5, 0))
    return toxicity.fit_toxicity_model(
        read_table(spark, corpus_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether its label was held out."""
    documents = read_table(spark, corpus_dir, "documents")
    scores = toxicity.score_toxicity(documents, toxicity_model(spark, corpus_dir))
    return scores.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using no labelled data."""
    documents = read_table(spark, corpus_dir, "documents")
    return quality.score_quality(documents, quality.fit_quality_model(documents))


def token_digests() -> list[Column]:
    """Return round-trip summary columns: token count and digests of the ids and decoded bytes."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual BPE vocabulary."""
    tokenizer = bpe.Tokenizer(spark, bpe.load_bpe_ranks(BPE_RANK_FILE, tokenizer_dir))
    tokenized = tokenizer.round_trip(read_table(spark, corpus_dir, "documents"))
    return tokenized.select("doc_id", *token_digests())


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's 16-digit hex fingerprint and its near-duplicate group's minimum id."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(7, 2)
    model = language_model.fit_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and hash the remaining text."""
    cleaned = repeats.remove_repeated_passages(
        read_table(spark, corpus_dir, "documents")
    )
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_digest)


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's most likely licence, confirmed licence families and notice counts."""
    documents = read_table(spark, corpus_dir, "documents")
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return licenses.scan_licenses(documents, licenses.fit_license_model(spark)).select(
        "doc_id",
        "license",
        F.round(F.array_max(confirmed["probability"]), 6).alias("probability"),
        F.array_join(F.array_sort(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        F.size("notices").cast("long").alias("n_predicted"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the matched items."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    matches = decontamination.compute_contamination(
        documents, benchmark, decontamination.TEN_GRAM_EXACT_MATCH
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_digest(F.array_sort(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and hash each document's strong credential matches; list all as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return credentials.find_credentials(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(k)).cast("long").alias(f"n_{k}")
            for k in credentials.STRONG_KINDS
        ),
        _sha256_digest(format_spans(filter_spans(*credentials.STRONG_KINDS))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )

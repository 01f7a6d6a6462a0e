"""Deterministic hash-based sampling and holdout splits.

Each row gets a seeded hash of its key (``_ticket``), and a sample takes the lowest hashes. It
therefore depends only on the keys and the seed, never on file layout or task retries. Sample
membership is a boolean column that compares the hash with a threshold; no rows are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import run_concurrently

# Each pass over the keys resolves this many more leading bits of the threshold hash.
BITS_PER_PASS = 10
HASH_BITS = 64

# Once at most this many hashes share the prefix, sort them on the driver to find the threshold.
MAX_SORTED_TICKETS = 10_000

QuotaFunction = Callable[[Mapping[Any, int]], Mapping[Any, int]]


def build_sample_flag(
    rows: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: int,
    round_fn: Callable[[Fraction], int] = round,
) -> Column:
    """Flag exactly ``fraction`` of the rows, by default rounded to the nearest whole row."""
    exact_fraction = _to_fraction(fraction)
    return _build_stratified_sample_flag(
        rows,
        keys,
        seed,
        F.lit(0),
        lambda sizes: {0: round_fn(exact_fraction * sizes.get(0, 0))},
    )


def in_holdout(
    rows: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: int,
    label: str | None = None,
) -> Column:
    """Flag exactly ``fraction`` of the rows, rounded up, as the holdout set.

    If ``label`` names a low-cardinality column, stratify by it: each class gets a proportional
    quota, and rows left over by rounding go to the classes with the largest remainders.
    """
    stratum = F.col(label) if label else F.lit(0)
    return _build_stratified_sample_flag(
        rows, keys, seed, stratum, partial(proportional_quotas, fraction=fraction)
    )


def by_chance(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Flag each row with probability ``fraction``, regardless of which other rows are present."""
    max_hash = 2**63 - 1
    return F.shiftrightunsigned(_ticket(keys, seed), 1) < int(
        _to_fraction(fraction) * max_hash
    )


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Take an exact-size sample of a table keyed by ``row_id``; a fraction of 1 keeps all rows."""
    return (
        rows
        if fraction == 1
        else rows.filter(build_sample_flag(rows, ["row_id"], fraction, seed))
    )


def proportional_quotas(sizes: Mapping[Any, int], fraction: float) -> dict[Any, int]:
    """Allocate ``fraction`` of all rows, rounded up, to classes by the largest remainder method."""
    total = sum(sizes.values())
    sample_size = math.ceil(_to_fraction(fraction) * total)
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), str(label))
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))


def _ticket(keys: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def _build_stratified_sample_flag(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    stratum: Column,
    quota_fn: QuotaFunction,
) -> Column:
    """Flag the lowest-hash rows of each stratum, up to its quota. The unique keys break ties."""
    hashed_df = rows.select(
        stratum.alias("_stratum"), _ticket(keys, seed).alias("_ticket"), *keys
    )
    histograms = _histograms(hashed_df, BITS_PER_PASS)
    sizes = {label: sum(histogram.values()) for label, histogram in histograms.items()}
    quotas = {label: quota for label, quota in quota_fn(sizes).items() if quota > 0}
    searches = [
        partial(
            _find_sample_threshold,
            hashed_df,
            label,
            histograms[label],
            quota,
            BITS_PER_PASS,
        )
        for label, quota in quotas.items()
    ]

    sort_key = F.struct(_ticket(keys, seed).alias("_ticket"), *keys)
    is_sampled = F.lit(False)
    for label, threshold_row in zip(
        quotas, run_concurrently(rows.sparkSession, *searches), strict=True
    ):
        threshold = F.struct(*map(F.lit, threshold_row)).cast(
            hashed_df.drop("_stratum").schema
        )
        is_sampled |= stratum.eqNullSafe(label) & (sort_key <= threshold)
    return is_sampled


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("_ticket", HASH_BITS - bits)


def _histograms(tickets: DataFrame, bits: int) -> dict[Any, dict[int, int]]:
    histograms = defaultdict(dict)
    for label, bucket, size in (
        tickets.groupBy("_stratum", _hash_prefix(bits)).count().collect()
    ):
        histograms[label][bucket] = size
    return histograms


def _find_sample_threshold(
    tickets: DataFrame, label: Any, histogram: Mapping[int, int], quota: int, bits: int
) -> Sequence[Any]:
    """Return the hash and keys of a stratum's row at one-based rank ``quota`` in hash order."""
    for bucket, size in sorted(histogram.items()):
        if quota <= size:
            break
        quota -= size
    bucket_df = tickets.filter(
        F.col("_stratum").eqNullSafe(label) & (_hash_prefix(bits) == bucket)
    )
    if size <= MAX_SORTED_TICKETS:
        return sorted(bucket_df.drop("_stratum").collect())[quota - 1]
    bits += BITS_PER_PASS
    if bits > HASH_BITS:
        raise ValueError("Rows can only be drawn by keys that are unique.")
    return _find_sample_threshold(
        bucket_df, label, _histograms(bucket_df, bits)[label], quota, bits
    )

"""Credential detection and redaction using only built-in Spark functions.

Matches from strong detectors are always reported. However, a credential often has several parts
that are inconclusive on their own: an identifier, a secret and an endpoint. A weak match is
reported only if a complementary match is nearby in the same scope. A secret pairs with an
identifier or an endpoint, and vice versa. Blank lines and section headers end a scope.

Offsets are 0-based code point positions with exclusive ends. Null text is treated as empty.
Duplicate rows get the same spans, and rows with a null id are scanned like any other.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import pack_keyed_rows, select_keyed_texts, materialize_table

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"

# Maximum number of characters between two matches for them to be paired.
MAX_PAIR_DISTANCE = 200

REDACTION_MARKER = "[REDACTED]"


class CredentialDetector(NamedTuple):
    """A rule that finds leftmost non-overlapping ``pattern`` matches, filtered by ``check``."""

    kind: str
    role: str
    pattern: str
    check: str = ""
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT_PATTERN = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_VALUE_CHAR_CLASS = r"[A-Za-z0-9+/_.=-]"
_BASE64_CHAR_CLASS = r"[A-Za-z0-9+/]"

# Detection rules for credential parts. This order breaks ties between spans with the same start.
DETECTORS = (
    CredentialDetector(
        "assign",
        SECRET,
        f"{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}+",
        f"^{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}{{6}}",
        True,
    ),
    CredentialDetector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    CredentialDetector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    CredentialDetector(
        "short",
        SECRET,
        f"{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}+",
        f"^{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}{{1,5}}$",
    ),
    CredentialDetector(
        "loose",
        SECRET,
        rf"""(?<![A-Za-z])(?i:pwd?|pass|auth|credentials?|(?<!api_)key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    CredentialDetector(
        "blob",
        SECRET,
        f"{_BASE64_CHAR_CLASS}{{32,}}={{0,2}}",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    CredentialDetector(
        "userinfo", SECRET, r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{1,128}(?=@)"
    ),
    CredentialDetector(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:account|app|client)_?id){_ASSIGNMENT_PATTERN}[\w.@+-]+",
    ),
    CredentialDetector("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    CredentialDetector(
        "host",
        ENDPOINT,
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:-]+",
    ),
    CredentialDetector("address", ENDPOINT, r"\b(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b"),
    CredentialDetector(
        "break",
        SCOPE_END,
        r"\n(?=[\x20\t\r]*+(?:\n|---|\[[\w .-]{1,64}\][\x20\t\r]*\n))",
    ),
)

# Cheap prefilter: any text with a strong match or a secret also matches this pattern.
_PREFILTER_PATTERN = f"[:=]|{_BASE64_CHAR_CLASS}{{20}}"

STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start and then ``DETECTORS`` order.

    Each span has the fields ``start``, ``detector`` (an index), ``end``, ``kind`` and ``role``.
    """
    doc_spans = _find_spans_by_document(docs, max_distance)
    empty_spans = F.array().cast(doc_spans.schema["spans"].dataType)
    joined = select_keyed_texts(docs).select("key").join(doc_spans, "key", "left")
    return joined.select("key.doc_id", F.coalesce("spans", empty_spans).alias("spans"))


def redact_credentials(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Return all rows, replacing each run of overlapping or adjacent spans with one marker."""
    doc_spans = materialize_table(
        _find_spans_by_document(docs, max_distance), "credentials"
    )
    joined = pack_keyed_rows(docs).join(doc_spans, "key", "left")
    has_spans = F.col("spans").isNotNull()
    with_chars = joined.withColumn(
        "letters", F.when(has_spans, F.split("row.text", ""))
    )
    redacted_text = F.when(
        has_spans, _redact_spans(F.col("letters"), F.col("spans"), marker)
    )
    redacted_row = F.col("row").withField(
        "text", F.coalesce(redacted_text, F.col("row.text"))
    )
    return with_chars.select(F.inline(F.array(redacted_row)))


def _redact_spans(chars: Column, spans: Column, marker: str) -> Column:
    """Join the text outside the spans with the marker.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """
    gap_starts = F.array_prepend(F.array_sort(spans["end"]), 0).alias("start")
    gap_ends = F.array_append(spans["start"], F.size(chars)).alias("end")
    gaps = F.filter(
        F.arrays_zip(gap_starts, gap_ends),
        lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(spans)),
    )
    gap_texts = F.transform(
        gaps,
        lambda gap: F.array_join(
            F.slice(chars, gap.start + 1, gap.end - gap.start), ""
        ),
    )
    return F.array_join(gap_texts, marker)


def _find_spans_by_document(docs: DataFrame, max_distance: int) -> DataFrame:
    candidates = _parts(docs)
    span = F.struct("start", "detector", "end", "kind", "role")
    reported = candidates.filter("strong").unionByName(
        _find_paired_weak_matches(candidates, max_distance)
    )
    return reported.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def _parts(docs: DataFrame) -> DataFrame:
    """Return candidate matches with offsets and scope, skipping texts that cannot yield a span."""
    trigger_patterns = dict.fromkeys(
        d.pattern for d in DETECTORS if d.strong or d.role == SECRET
    )
    text = F.col("text")
    candidate_docs = select_keyed_texts(docs).filter(
        text.rlike(_PREFILTER_PATTERN) & text.rlike("|".join(trigger_patterns))
    )
    matches = F.concat(
        *(_extract_matches(i, detector) for i, detector in enumerate(DETECTORS))
    )
    exploded = (
        candidate_docs.select("key", matches.alias("matches"))
        .dropDuplicates(["key"])
        .select("key", F.posexplode("matches"))
        .select("key", "pos", "col.*")
    )
    detector_window = Window.partitionBy("key", "detector").orderBy("pos")
    doc_window = Window.partitionBy("key").orderBy("start")
    return (
        exploded.withColumn(
            "end",
            F.sum(exploded.gap + exploded.length).over(detector_window).cast("int"),
        )
        .filter("passed")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {field: _detector_field(field) for field in ("kind", "role", "strong")}
        )
        .withColumn("scope", F.count_if(F.col("role") == SCOPE_END).over(doc_window))
        .filter(F.col("role") != SCOPE_END)
        .select("key", "scope", "start", "end", "detector", "kind", "role", "strong")
    )


def _extract_matches(detector_index: int, detector: CredentialDetector) -> Column:
    """Return the length of each match and its preceding gap; their running sum gives offsets."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(detector.check).alias("passed"),
        )

    matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    match_structs = F.zip_with(
        matches, F.split("text", detector.pattern), build_match_struct
    )
    return F.filter(match_structs, lambda match: match["length"].isNotNull())


def _detector_field(field: str) -> Column:
    return F.lit([getattr(detector, field) for detector in DETECTORS])[
        F.col("detector")
    ]


def _find_paired_weak_matches(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Find weak matches within ``max_distance`` of a complementary match, via a binned range join.

    The complementary matches in each bin are first aggregated into one bounding interval (hull).
    A match padded by ``max_distance`` cannot fit in any gap inside a hull, so overlapping the hull
    is equivalent to overlapping one of its matches. This avoids a pairwise join.
    """

    def explode_bins(lower: Column, upper: Column) -> Column:
        bin_width = max_distance + 1
        return F.explode(
            F.sequence(F.floor(lower / bin_width), F.floor(upper / bin_width))
        ).alias("bin")

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    hulls = (
        candidates.select(
            "*", explode_bins(start, end), (~is_secret).alias("for_secrets")
        )
        .groupBy("key", "scope", "bin", "for_secrets")
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    return (
        candidates.filter(~F.col("strong"))
        .select(
            "*",
            explode_bins(start - max_distance, end + max_distance),
            is_secret.alias("for_secrets"),
        )
        .join(hulls, ["key", "scope", "bin", "for_secrets"])
        .filter(
            (F.col("hull_start") <= end + max_distance)
            & (F.col("hull_end") >= start - max_distance)
        )
        .select(candidates.columns)
    )

"""Parallel parsing of large CSV files whose quoted fields may contain line breaks.

In a well-formed file, a line break is inside a field if and only if an odd number of quotes
precede it. The first pass counts the quotes in each split, and the second joins lines into
records. Only records that cross a split boundary are shuffled.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.values import named, missing_tokens_to_null
from reelrank.session import stored
from reelrank.sources import files

# Number of bytes read from the start of a file to detect its header and line ending.
HEAD_BYTES = 1 << 16

FRAGMENTS_PER_BATCH = 4096

# ``from_csv`` treats U+FFFF as a line ending, so a well-formed field must not contain it.
_FIELD_PATTERN = r'(?:"[^"\uffff]*+(?:""[^"\uffff]*+)*+"|[^",\r\n\uffff]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# A fragment is either a complete record or the part of a record that falls within one split.
_FRAGMENT_SCHEMA = "_file string, _block long, _place long, _opens boolean, _ends boolean, _text binary"

RecordBatchIterator = Iterator[pa.RecordBatch]


def parse_csv_splits(
    raw_df: DataFrame, path: str, columns: Sequence[str]
) -> DataFrame | None:
    """Parse ``columns`` of ``raw_df`` from ``path``, adding ``_file``, ``_block`` and ``_place``.

    Return None if the files should be read unsplit: they are small or compressed, or stray quotes,
    mixed line endings or mismatched headers make record boundaries parser-dependent.
    """
    spark = raw_df.sparkSession
    paths = raw_df.inputFiles()
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )
    if not columns or lines_df.rdd.getNumPartitions() <= len(paths):
        return None
    heads = (files.read_head(spark, unquote(file), HEAD_BYTES) for file in paths)
    headers = {re.match(rb"[^\r\n]*\r?\n?", head)[0] for head in heads if head}
    header = headers.pop().decode("utf-8-sig", "replace")
    if (
        headers
        or not header.strip()
        or not re.fullmatch(rf"{_RECORD_PATTERN}\r?\n", header)
    ):
        return None

    join_lines = _make_line_joiner(
        _find_splits_inside_quotes(lines_df), header.endswith("\r\n")
    )
    fragments_df = lines_df.withColumn("value", F.col("value").cast("binary"))
    fragments_df = fragments_df.mapInArrow(join_lines, _FRAGMENT_SCHEMA)
    text = F.col("_text").cast("string")
    is_complete = F.col("_opens") & F.col("_ends")
    prefix, suffix = (
        F.when(F.col(flag), "").otherwise('"') for flag in ("_opens", "_ends")
    )
    is_valid = F.concat(prefix, text, suffix).rlike(rf"\A{_RECORD_PATTERN}\z")
    fragments_df = fragments_df.withColumns(
        {"_regular": is_valid, "_part": F.when(~is_complete, text)}
    )

    def parse_records(
        df: DataFrame, record: Column, *passthrough_columns: str
    ) -> DataFrame:
        schema = ", ".join(f"c{index} string" for index in range(len(raw_df.columns)))
        fields = {
            name: F.col(f"_fields.c{raw_df.columns.index(name)}") for name in columns
        }
        return df.withColumn(
            "_fields", F.from_csv(record, schema, {"escape": '"'})
        ).select(
            *(
                missing_tokens_to_null(field).alias(name)
                for name, field in fields.items()
            ),
            *passthrough_columns,
        )

    position_columns = ("_file", "_block", "_place")
    fragments_df = parse_records(
        fragments_df,
        F.when(is_complete, text),
        *position_columns,
        "_opens",
        "_regular",
        "_part",
    )
    fragments_df = stored(fragments_df, "csv")
    if not fragments_df.where("NOT _regular").isEmpty():
        return None
    cross_split_df = parse_records(
        _merge_record_fragments(fragments_df.where("_part IS NOT NULL")),
        text,
        *position_columns,
    )
    return (
        fragments_df.where("_part IS NULL")
        .select(*map(named, columns), *position_columns)
        .union(cross_split_df)
    )


def _find_splits_inside_quotes(lines_df: DataFrame) -> set[tuple[str, int]]:
    """Find splits that start inside a quoted field. Collects one count per split to the driver."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    split_counts = sorted(
        lines_df.groupBy("_file", "_block").agg(F.sum(quote_count)).collect()
    )
    splits_in_quotes = set()
    for file, splits in groupby(split_counts, itemgetter(0)):
        preceding_quotes = 0
        for _, block, count in splits:
            if preceding_quotes % 2:
                splits_in_quotes.add((file, block))
            preceding_quotes += count
    return splits_in_quotes


def _make_line_joiner(
    splits_in_quotes: Collection[tuple[str, int]], crlf: bool
) -> Callable[[RecordBatchIterator], RecordBatchIterator]:
    """Return a function that joins each split's lines into numbered record fragments.

    The header and empty lines are skipped. The task functions are closures, so executors do not
    need this package installed.
    """

    def iter_fragments(
        lines: Iterable[bytes], in_quotes: bool
    ) -> Iterator[tuple[bool, bool, bytes]]:
        starts_record, buffer = not in_quotes, []
        for line in lines:
            buffer.append(line.removesuffix(b"\r") if crlf else line)
            in_quotes ^= line.count(b'"') % 2
            if not in_quotes:
                if text := b"\n".join(buffer):
                    yield starts_record, True, text
                starts_record, buffer = True, []
        if buffer:
            yield starts_record, False, b"\n".join(buffer)

    def join_lines(batches: RecordBatchIterator) -> RecordBatchIterator:
        names = ["_file", "_block", "_place", "_opens", "_ends", "_text"]
        columns = (
            [column.to_pandas().tolist() for column in batch.columns]
            for batch in batches
        )
        rows = (row for batch in columns for row in zip(*batch, strict=True))
        for split, lines in groupby(rows, itemgetter(0, 1)):
            fragments = iter_fragments(
                map(itemgetter(2), lines), split in splits_in_quotes
            )
            if split[1] == 0:
                next(fragments)
            indexed_rows = (
                (*split, index, *fragment) for index, fragment in enumerate(fragments)
            )
            for chunk in batched(indexed_rows, FRAGMENTS_PER_BATCH):
                yield pa.record_batch(
                    [pa.array(col) for col in zip(*chunk, strict=True)], names
                )

    return join_lines


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits, giving each the position of its first fragment."""
    window = Window.partitionBy("_file").orderBy("_block", "_place")
    record_start = F.last(
        F.when(F.col("_opens"), F.struct("_block", "_place")), True
    ).over(window)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("_block", "_part")))[
        "_part"
    ]
    return (
        fragments_df.withColumn("_start", record_start)
        .groupBy("_file", "_start")
        .agg(F.array_join(sorted_fragments, "\n").alias("_text"))
        .select("_file", "_start.*", "_text")
    )

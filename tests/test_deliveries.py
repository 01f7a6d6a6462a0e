"""Tests for parsing incoming CSV files, loading them idempotently and upserting into tables."""

import csv
import io
from unittest import mock

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelrank.sources import batch_store
from tests.support import collect_sorted_tuples

# All file contents are synthetic, and some are intentionally malformed.
FILES_SCHEMA = "file_id long, body string"
VIEW_HEADER = "user_id,video_id,watch_ratio,time,video_duration\n"

csv_fields = st.text(" ,\"\\\n\r\t\0#'a搞😀 \x85", max_size=5)

# A trailing carriage return in a single-field record is parsed as part of the line terminator.
csv_rows = st.lists(csv_fields, min_size=1, max_size=4).filter(
    lambda fields: len(fields) > 1 or not fields[0].endswith("\r")
)
files = st.tuples(
    st.lists(csv_rows, min_size=1, max_size=5),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def test_upsert_replaces_all_rows_per_key_and_compacts(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_store, "MAX_LIVE_BATCHES", 2)
    keyed_table = batch_store.KeyedTable(
        spark, str(tmp_path), batch_store.make_keep_latest_combiner(["key"])
    )
    batches = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [(3, "e"), (3, "f")],
        [(2, "g")],
    ]
    for batch_id, rows in enumerate(batches):
        similar_size_df = table("key int, value string", rows).coalesce(1)
        keyed_table.upsert(batch_id, similar_size_df, log=spark.range(1))
    assert (
        keyed_table.store.batches("rows") == keyed_table.store.batches("log") == [2, 3]
    )
    assert keyed_table.store.read("log").count() == len(batches)

    # Simulate a partially written commit file.
    (tmp_path / "_commits" / ".latest.crc").unlink()
    (tmp_path / "_commits" / "latest").write_text("[4, 3]")
    (tmp_path / "_commits" / "4").write_text('{"batch": 4, "tab')
    assert collect_sorted_tuples(keyed_table.read()) == [
        (1, "d"),
        (2, "g"),
        (3, "e"),
        (3, "f"),
    ]
    with pytest.raises(ValueError, match="already committed"):
        keyed_table.upsert(3, table("key int, value string", []))

    # Simulate a partially written latest-commit pointer.
    (tmp_path / "_commits" / "latest").write_text("[4")
    assert keyed_table.store.last_batch() == 3
    assert keyed_table.store.superseded("rows") == [
        f"{tmp_path}/rows/batch={n}" for n in (0, 1)
    ]


def test_small_upserts_do_not_read_large_batch_or_list_commits(
    spark, tmp_path, monkeypatch
):
    def sum_views_by_key(df):
        return df.groupBy("key").agg(F.sum("views").alias("views"))

    def make_view_counts(num_keys):
        return spark.range(num_keys).selectExpr("xxhash64(id) AS key", "1L AS views")

    monkeypatch.setattr(batch_store, "MAX_LIVE_BATCHES", 3)
    keyed_table = batch_store.KeyedTable(spark, str(tmp_path), sum_views_by_key)
    keyed_table.upsert(0, make_view_counts(50_000))
    with (
        mock.patch.object(batch_store.files, "list_names", side_effect=AssertionError),
        mock.patch.object(
            keyed_table.store, "_read", wraps=keyed_table.store._read
        ) as mock_read,
    ):
        for batch_id in range(1, 6):
            keyed_table.upsert(batch_id, make_view_counts(1))
        assert keyed_table.store.last_batch() == 5
    assert [call.args[1]["batches"] for call in mock_read.call_args_list] == [
        [1, 2],
        [3, 4],
    ]
    assert collect_sorted_tuples(keyed_table.read().groupBy("views").count()) == [
        (1, 49_999),
        (6, 1),
    ]

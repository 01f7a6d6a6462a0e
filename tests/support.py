"""Helpers for comparing results with SQL statements and with brute-force versions."""

import inspect
import io
import math
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from reelrank.sources.batch_store import BatchStore

LOG_SCHEMA = (
    "row_id long, user_id long, video_id long, watch_ratio string, view_time string, "
    "video_duration double"
)

# Every join is planned as it would be for tables too large to broadcast.
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A time zone with daylight saving gaps, and lenient instead of ANSI arithmetic.
NON_DEFAULT_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


def run_selected_queries(
    spark, folder: str, request, settings=None, outputs: Path | None = None
) -> dict[Callable, Future]:
    """For a fixture: run the ``query`` of each selected test that uses it, a few at a time.

    Small queries mostly wait for planning, so this is much faster than one after the other.
    Each future holds a query's rows and plan, or raises its error in its own test. Queries
    that store tables do so under their name in ``outputs``.
    """

    def run(query):
        offered = {
            "settings": settings,
            "output": outputs and str(outputs / query.__name__),
        }
        taken = offered.keys() & inspect.signature(query).parameters
        result = query(spark, folder, **{name: offered[name] for name in taken})
        return result.toArrow(), get_physical_plan(result)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run, query) for query in queries}


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the Parquet tables of a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Both tables have the same columns, types and rows, in any order and up to rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    inexact = [
        name
        for name, kind in _get_column_types(actual).items()
        if "double" in kind or "float" in kind
    ]
    order = [
        (name, "ascending")
        for name, kind in _get_column_types(actual).items()
        if name not in inexact and not kind.startswith("list")
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        found, wanted = actual[name].to_pylist(), expected[name].to_pylist()
        if name in inexact:
            assert actual[name].is_null() == expected[name].is_null(), name
            found, wanted = np.array(found, dtype=float), np.array(wanted, dtype=float)
            np.testing.assert_allclose(
                found, wanted, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            differing = [
                pair for pair in zip(found, wanted, strict=True) if pair[0] != pair[1]
            ]
            assert not differing[:3], name


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def describe(kind: pa.DataType) -> str:
        return (
            f"list of {describe(kind.value_type)}"
            if pa.types.is_list(kind)
            else str(kind)
        )

    return {field.name: describe(field.type) for field in table.schema}


def get_physical_plan(rows: DataFrame) -> str:
    """The text of a table's physical plan."""
    with redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """A small table's rows as plain tuples, in sorted order with nulls last."""
    plain = (tuple(row) for row in rows.collect())
    return sorted(plain, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Change session settings for a while."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_commit():
    """Stop a job when it has written a batch's files but not yet committed them."""
    with mock.patch.object(
        BatchStore, "_record", side_effect=InterruptedError("stopped")
    ):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped"
        ):
            yield


def reference_auc(labels, scores) -> float:
    """The share of positive-negative pairs that the scores order rightly; ties count one half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    beaten = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return beaten.sum() / 2 / len(positives) / len(negatives)


def reference_mean_metrics(
    candidates, select_by: str, rerank_by: str, k: int
) -> list[float]:
    """Mean precision, recall, NDCG and average precision, by sorting each user's rows."""
    by_user = defaultdict(list)
    for row in candidates:
        by_user[row["user_id"]].append(row)

    def selection_order(row):
        return (
            -row[select_by],
            row["video_id"],
            row["row_id"],
            row.get("profile_row", 0),
        )

    def dcg(gains):
        return sum(gain / math.log2(place + 2) for place, gain in enumerate(gains))

    measures = []
    for rows in by_user.values():
        chosen = sorted(
            sorted(rows, key=selection_order)[:k], key=lambda row: -row[rerank_by]
        )
        likes = np.array([row["liked"] for row in chosen])
        gains = [row["liked"] * row["watch_ratio_clipped"] for row in chosen]
        all_likes = sum(row["liked"] for row in rows) or math.inf
        precisions = likes.cumsum() / np.arange(1, len(likes) + 1)
        ndcg = dcg(gains) / (dcg(sorted(gains, reverse=True)) or math.inf)
        recall = likes.sum() / all_likes
        average_precision = precisions @ likes / all_likes
        measures.append([likes.mean(), recall, ndcg, average_precision])
    return list(np.mean(measures, axis=0))

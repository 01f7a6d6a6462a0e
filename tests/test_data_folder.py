"""Tests for discovering and reading Parquet and CSV source tables, directly and via the CLI."""

import csv
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from reelrank import cli, session
from reelrank.queries import features, features_sql, logs, logs_sql
from reelrank.sources.data_folder import (
    LOG_TABLES,
    SIDE_TABLES,
    DataFolder,
    SourceError,
)
from tests.support import assert_same_rows, configured, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def csv_folder(tiny_folder, tmp_path_factory):
    """Export the sample tables to CSV in row order, without ``row_id`` and with ``time``."""
    folder = tmp_path_factory.mktemp("csv")
    for name in (*LOG_TABLES, *SIDE_TABLES):
        table = pq.read_table(f"{tiny_folder}/{name}.parquet")
        if "row_id" in table.column_names:
            table = table.sort_by("row_id").drop_columns("row_id")
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(
                column.replace("view_time", "time") for column in table.column_names
            )
            writer.writerows(row.values() for row in table.to_pylist())
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (logs.log_profile, logs_sql.LOG_PROFILE),
        (features.build_video_features, features_sql.VIDEO_FEATURES),
        (features.engagement_by_feature_level, features_sql.LEVEL_ENGAGEMENT),
    ],
    ids=["logs", "videos", "joined"],
)
def test_csv_results_match_parquet_results(
    spark, csv_folder, tiny_folder, query, statement
):
    assert_same_rows(query(spark, csv_folder), run_sql(statement, tiny_folder))


def test_csv_row_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    (tmp_path / "video_daily.csv").mkdir()
    for name, ids in (("a.csv", range(1, 301)), ("b.csv", range(301, 2001))):
        (tmp_path / "video_daily.csv" / name).write_text(
            "\n".join(["video_id", *map(str, ids)])
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        daily_df = DataFolder(spark, str(tmp_path)).video_daily
    assert collect_sorted_tuples(daily_df) == [
        (row_id, str(row_id)) for row_id in range(1, 2001)
    ]


def test_infers_user_profile_schema_from_csv(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        "user_id,age,share,plan\nx,NA,1,7\n2, 31 ,0.5,free\n"
    )
    data = DataFolder(
        spark, str(tmp_path), {"user_profiles": str(tmp_path / "people.csv")}
    )
    assert collect_sorted_tuples(data.user_profiles) == [
        (1, "x", None, 1.0, "7"),
        (2, "2", 31, 0.5, "free"),
    ]


def test_missing_log_or_column_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="required table train_views was not found"):
        logs.prepare_interactions(spark, str(tmp_path))
    (tmp_path / "train_views.csv").write_text("user_id,video_id,time\n")
    with pytest.raises(
        SourceError, match="required columns: watch_ratio, video_duration"
    ):
        logs.prepare_interactions(spark, str(tmp_path))
    with pytest.raises(SourceError, match="Unknown tables"):
        DataFolder(spark, str(tmp_path), {"trainviews": "elsewhere"})


def test_unparseable_id_in_log_fails_job(spark, tmp_path):
    header = "user_id,video_id,watch_ratio,time,video_duration"
    (tmp_path / "train_views.csv").write_text(f"{header}\nx,1,1,,\n")
    with pytest.raises(PySparkException, match="unreadable user_id"):
        logs.user_activity(spark, str(tmp_path)).collect()


def test_missing_captions_produce_empty_text_features(spark, tmp_path):
    text_df = features.build_text_features(spark, str(tmp_path))
    assert (len(text_df.columns), text_df.count()) == (51, 0)


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_work_folder(spark, "test").startswith(f"{checkpoint_dir}/test-")


def test_rejects_local_temp_folder_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.create_local_temp_folder("yarn")


def test_cli_runs_pipeline_then_scores_views(spark, csv_folder, tmp_path, capsys):
    overrides = {
        "cutoffs": [5],
        "factors": {"iterations": 1},
        "trees": {"round_budget": 1},
    }
    run_args = [
        "run",
        "--data",
        csv_folder,
        "--output",
        str(tmp_path / "run"),
        "--low-cost",
    ]
    assert (
        cli.main(
            [*run_args, "--table", "video_daily=", "--settings", json.dumps(overrides)]
        )
        == 0
    )
    assert "Precision@5: 0." in capsys.readouterr().out

    data = DataFolder(spark, csv_folder)
    sampled_df = spark.read.parquet(str(tmp_path / "run" / "train_interactions"))
    assert sampled_df.count() == round(0.2 * data.train_views.count())

    score_args = [
        "score",
        "--model",
        str(tmp_path / "run"),
        "--views",
        f"{csv_folder}/test_views.csv",
    ]
    assert cli.main([*score_args, "--output", str(tmp_path)]) == 0
    scored_df = spark.read.parquet(str(tmp_path / "scored_views"))
    assert scored_df.select("row_id").distinct().count() == data.test_views.count()


@pytest.mark.usefixtures("spark")
def test_cli_reports_missing_log(tmp_path, capsys):
    assert cli.main(["query", "log_profile", "--data", str(tmp_path)]) == 1
    assert "train_views was not found" in capsys.readouterr().err

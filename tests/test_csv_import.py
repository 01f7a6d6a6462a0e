"""Tests for importing raw CSV sources as typed pipeline input tables, using synthetic files."""

import pytest

from reelrank.operators.interactions import parse_views
from reelrank.plans.csv_import import profile_columns, import_sources
from reelrank.sources.data_folder import DataFolder, SourceError
from tests.support import collect_sorted_tuples

HEADER = "time,user_id,video_id,watch_ratio,video_duration\n"


def test_imported_records_are_typed_numbered_and_profiled(spark, tmp_path):
    view_records = "2024-04-01 07:00:00,1,2.0,-0,NA\nx,1,3,0,5\n"
    (tmp_path / "train_views.csv").write_text(HEADER + view_records)
    (tmp_path / "test_views.csv").write_text(HEADER)
    (tmp_path / "user_profiles.csv").write_text('user_id,motto\n1,"a\n""😀"""\nid2,\n')
    tables = import_sources(DataFolder(spark, str(tmp_path)), str(tmp_path / "typed"))

    assert list(tables) == ["train_views", "test_views", "user_profiles"]
    assert collect_sorted_tuples(tables["user_profiles"]) == [
        (1, 1, 'a\n"😀"'),
        (2, None, None),
    ]
    assert collect_sorted_tuples(profile_columns(tables["user_profiles"])) == [
        ("motto", 2, 1, 2, 1, None, 5),
        ("user_id", 2, 1, 2, 1, 1.0, None),
    ]
    signed_zero_profile = ("watch_ratio", 2, 0, None, 1, 0.0, None)
    assert signed_zero_profile in collect_sorted_tuples(
        profile_columns(tables["train_views"])
    )
    assert ("time", 0, 0, None, 0, None, None) in collect_sorted_tuples(
        profile_columns(tables["test_views"])
    )

    views = parse_views(DataFolder(spark, str(tmp_path / "typed")).train_views)
    assert collect_sorted_tuples(views.select("row_id", "video_id", "hour_of_day")) == [
        (1, 2, 7),
        (2, 3, -1),
    ]


def test_error_identifies_missing_log_or_column(spark, tmp_path):
    (tmp_path / "train_views.csv").write_text(HEADER)
    with pytest.raises(SourceError, match="test_views"):
        import_sources(DataFolder(spark, str(tmp_path)), str(tmp_path / "typed"))
    (tmp_path / "test_views.csv").write_text(HEADER.replace("watch_ratio", "ratio"))
    with pytest.raises(SourceError, match="columns: watch_ratio"):
        import_sources(DataFolder(spark, str(tmp_path)), str(tmp_path / "typed"))

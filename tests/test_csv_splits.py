"""Tests that split CSV reads match whole-file reads, using synthetic valid and malformed files."""

import pytest

from reelrank.sources.csv_tables import read_csv_table
from tests.support import configured, collect_sorted_tuples

RECORDS = [
    b"1,plain,NA",
    b'2,"two\nlines","and\n\n""more""\n"',
    b"",
    b" ",
    b'""',
    b'#3,"' + b"4,looks like,a record\n" * 70 + b'",end',
    '5," 😀,\r ",x,surplus'.encode(),
    b'6,"a\r\nb"',
    b'7,"\xff\x00\xe2",\\',
]


def assert_split_read_matches_whole_file(spark, path, columns=None):
    whole_df = read_csv_table(spark, str(path), columns, multi_line=True)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        split_df = read_csv_table(spark, str(path), columns, multi_line=True)
    assert (split_df.dtypes, collect_sorted_tuples(split_df)) == (
        whole_df.dtypes,
        collect_sorted_tuples(whole_df),
    )
    return split_df


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_multiline_csv_is_split_across_tasks(spark, tmp_path, line_end):
    path = tmp_path / "my table.csv"
    path.write_bytes(line_end.join([b'id,"a.b",c', *RECORDS * 3]))
    split_df = assert_split_read_matches_whole_file(spark, path)
    assert split_df.count() == 24
    assert len([name for name in split_df.inputFiles() if "/csv/" in name]) > 5


def test_preserves_existing_row_ids_across_files(spark, tmp_path):
    for name, start_id in (("a.csv", 100), ("b.csv", 0)):
        records = (f'{start_id + offset},"a\nb{offset}",c\n' for offset in range(100))
        (tmp_path / name).write_text("row_id,text,unwanted\n" + "".join(records))
    assert (
        assert_split_read_matches_whole_file(
            spark, tmp_path, ["row_id", "text"]
        ).count()
        == 200
    )


@pytest.mark.parametrize("flaw", [b'8,5" disk,x', b'8,"unclosed,x', b"8,a,b\r"])
def test_split_read_of_malformed_csv_drops_no_records(spark, tmp_path, flaw):
    path = tmp_path / "table.csv"
    path.write_bytes(b"\n".join([b"id,b,c", flaw, *RECORDS]))
    assert_split_read_matches_whole_file(spark, path)

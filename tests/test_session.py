"""Tests for shuffle file cleanup on executor disks after a job completes."""

import time
from pathlib import Path

from reelrank.session import release_shuffles, write_table


def test_release_shuffles_removes_files_of_latest_job_in_one_call(spark, tmp_path):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(str(java_dir)) for java_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*.data")
        }

    for _ in range(3):
        files_before = list_shuffle_files()
        write_table(spark.range(100).repartition(3), str(tmp_path), "rows")
        release_shuffles(spark)
        deadline = time.monotonic() + 20
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before

"""The working folder comes from the session; every output gets a new path."""

from __future__ import annotations

from quarry.session import fresh_path, work_dir


def test_work_dir_is_the_sessions_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_fresh_paths_are_unique_and_inside(spark):
    a, b = fresh_path(spark, "bills"), fresh_path(spark, "bills")
    assert a != b and a.startswith(work_dir(spark) + "/bills-")

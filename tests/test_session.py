"""The shared working folder comes from the session."""

from __future__ import annotations

from meterlake.session import run_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_run_dirs_are_new_folders_under_it(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))

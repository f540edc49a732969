"""The shared work folder: read from the session, fresh per run."""

from __future__ import annotations

from cartlens.session import CHECKPOINT_CONF, new_work_dir, work_root


def test_work_root_follows_the_session_setting(spark):
    root = work_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")


def test_work_dirs_are_fresh_and_below_the_root(spark):
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(work_root(spark) + "/job-") and second.startswith(work_root(spark) + "/job-")

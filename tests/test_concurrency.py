"""Test that concurrent actions inherit the caller's context and propagate errors."""

import time

import pytest

from faretide.concurrency import run_concurrently
from faretide.sources.files import SharedPath
from faretide.sources.scratch import create_scratch_folder, scratch_scope


def test_actions_inherit_job_description_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        with scratch_scope():
            description, scratch_dir = run_concurrently(
                spark,
                lambda: sc.getLocalProperty("spark.job.description"),
                lambda: create_scratch_folder(spark),
            )
            assert SharedPath(spark, scratch_dir).exists()
    finally:
        sc.setJobDescription(None)
    assert description == "nightly" and not SharedPath(spark, scratch_dir).exists()


def test_error_is_raised_only_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished

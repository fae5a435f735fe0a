"""Tests for background writes that run concurrently with a ``with`` block."""

from threading import Barrier, Event

import pytest

from crestline.concurrency import meanwhile

TIMEOUT_SECONDS = 60


def test_write_runs_concurrently_and_inherits_job_group(spark):
    barrier = Barrier(2, timeout=TIMEOUT_SECONDS)
    job_groups = []
    sc = spark.sparkContext

    def write(df, key):
        barrier.wait()
        job_groups.append(sc.getLocalProperty(key))

    sc.setLocalProperty("spark.jobGroup.id", "caller")
    try:
        with meanwhile(write, spark.range(1), "spark.jobGroup.id"):
            barrier.wait()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["caller"]


def test_write_error_propagates_to_caller(spark):
    def write(df):
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"), meanwhile(write, spark.range(1)):
        pass


def test_waits_for_write_to_finish_when_block_raises(spark):
    block_failing, write_finished = Event(), Event()

    def write(df):
        block_failing.wait(TIMEOUT_SECONDS)
        df.count()
        write_finished.set()

    with pytest.raises(KeyError), meanwhile(write, spark.range(1)):
        block_failing.set()
        raise KeyError
    assert write_finished.is_set()

"""Fault injection for interrupting a job mid-run."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

_STOP_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_after_write(number: int) -> Iterator[None]:
    """Inject a failure right after ``number`` writes and assert that the block raises it."""
    original_save, write_count, write_lock = DataFrameWriter.save, 0, Lock()

    def save_with_injected_failure(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        nonlocal write_count
        with write_lock:
            if write_count < number:
                original_save(writer, *args, **options)
                write_count += 1
            if write_count == number:
                raise RuntimeError(_STOP_MESSAGE)

    with (
        patch.object(DataFrameWriter, "save", save_with_injected_failure),
        pytest.raises(Exception, match=_STOP_MESSAGE),
    ):
        yield

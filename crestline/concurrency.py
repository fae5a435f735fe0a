"""Run a job's independent writes concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


@contextmanager
def meanwhile(
    write: Callable[..., object], rows: DataFrame, *args: object
) -> Iterator[None]:
    """Run ``write(rows, *args)`` in a background thread while the ``with`` block executes.

    Waits for both and raises if either fails. Written sequentially, each small side output would
    leave the cluster idle during its commit. The write inherits the caller's job group, so stopping
    a stream cancels it too.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        write_future = pool.submit(
            inheritable_thread_target(rows.sparkSession)(write), rows, *args
        )
        yield
    write_future.result()

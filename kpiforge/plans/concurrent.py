"""Write independent outputs as concurrent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_concurrently(outputs: dict[str, DataFrame], write: Callable[[DataFrame, str], None]) -> None:
    """Run ``write(df, path)`` for every output at once.

    Each write is its own Spark job; submitted from separate threads, the
    scheduler runs them side by side instead of one after another, which keeps
    the cluster busy when each output is small.  The first failure is raised
    after all writes have finished.
    """
    if len(outputs) <= 1:
        for path, df in outputs.items():
            write(df, path)
        return
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(write, df, path) for path, df in outputs.items()]
    for future in futures:
        future.result()

"""Submitting independent Spark jobs at the same time.

Writing several small outputs one after another leaves most executors idle
between jobs. Spark schedules jobs submitted from different driver threads
concurrently, so independent writes and counts are submitted from a small
thread pool; each job is still an ordinary distributed Spark job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run the independent driver-side ``tasks`` concurrently; return their results by name.

    The first failure is raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

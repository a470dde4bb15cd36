"""Running independent Spark jobs side by side.

Writes of different tables or delivery dates do not depend on each other; the
driver submits them from a few threads and Spark's scheduler interleaves their
tasks, so small jobs stop waiting on each other's stage boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: Iterable[Callable[[], T]], workers: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run every task (in submission order of results); the first failure is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

"""Running independent Spark jobs of one pipeline at the same time.

Spark accepts jobs from several driver threads and schedules their tasks
side by side, so independent steps (one ingest per feed, one model per
algorithm) keep the executors busy while another job is in its tail.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run the callables on driver threads and return their results by name; errors are re-raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks)), thread_name_prefix="roadlens") as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

"""Submitting independent Spark jobs together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(actions: list[Callable[[], object]]) -> list:
    """Run independent actions (writes, counts) from parallel driver threads
    and wait for all of them, so small jobs share the cluster with large
    ones instead of queueing behind them. Results come back in order; the
    first failure is raised once every action has ended."""
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [f.result() for f in futures]

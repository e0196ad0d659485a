"""Running independent Spark jobs of one driver program side by side.

Spark's scheduler accepts jobs from several threads at once; independent
table writes then share the cluster instead of waiting for each other, which
matters when each job alone cannot fill every core.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_all(tasks: Sequence[Callable[[], R]], max_parallel: int = 8) -> list[R]:
    """Runs every task, in parallel threads; returns results in order.

    Every task runs to its end even when another fails; the first failure is
    raised afterwards, so no job is abandoned half-way by its neighbours.
    """
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        outcomes = []
        for f in futures:
            try:
                outcomes.append((f.result(), None))
            except Exception as exc:  # collected, then raised below
                outcomes.append((None, exc))
    for _, exc in outcomes:
        if exc is not None:
            raise exc
    return [r for r, _ in outcomes]

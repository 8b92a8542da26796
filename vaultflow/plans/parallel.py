"""Run independent per-table jobs concurrently in one session.

Each call submits its own Spark jobs from a small thread pool, so the
cluster works on several tables at once; a failing table is logged and
reported as None without stopping the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

log = logging.getLogger(__name__)

R = TypeVar("R")


def run_per_table(
    tables: Sequence[str], fn: Callable[[str], R], parallelism: int = 4
) -> list[tuple[str, R | None]]:
    def guarded(table: str):
        try:
            return table, fn(table)
        except Exception:
            log.exception("table %s failed", table)
            return table, None

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables) or 1))) as pool:
        return list(pool.map(guarded, tables))

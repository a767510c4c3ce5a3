"""Outcome of jobs that walk through several steps before their main result."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


@dataclass
class Notes:
    """What each step found, by name: a number, or the first rows of a table."""

    steps: dict[str, object] = field(default_factory=dict)
    result: DataFrame | None = None
    cached: list[DataFrame] = field(default_factory=list)

    def add(self, name: str, found) -> None:
        """Record (and log) a value, or up to ``PREVIEW_ROWS`` rows of a table."""
        if isinstance(found, DataFrame):
            found = found.limit(PREVIEW_ROWS).collect()
        self.steps[name] = found
        log.info("%s: %s", name, found)

    def release(self) -> None:
        """Give up the tables that the job cached; ``result`` is then computed anew when read."""
        for table in self.cached:
            table.unpersist(blocking=True)
        self.cached.clear()

"""A debugging tap: observe a DataFrame as it flows, without a second pass."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def debug_tap(df: DataFrame, name: str, **counts: Column) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows, or what ``counts`` names.

    A count is an observed metric, filled in by whatever action consumes
    the returned frame; read it from the observation after that action.
    """
    seen = Observation(name)
    counts = counts or {"rows": F.count(F.lit(1))}
    return df.observe(seen, *[c.alias(n) for n, c in counts.items()]), seen


def log_preview(df: DataFrame, name: str, rows: int = 20) -> None:
    """Log at most ``rows`` rows of ``df`` (a bounded read, never the whole frame)."""
    for row in df.limit(rows).collect():
        log.info("%s: %s", name, row.asDict())

"""Key ranges of similar size, so that many readers can share one source table.

Keys may lie in dense clusters with wide gaps between them, so equal steps would
give some readers nearly all rows.  Instead the source counts its rows in equal
steps first, steps that hold too many are counted again in finer ones, and
neighbouring light steps are joined.  Only these counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 512
# How to count: (lowest key, highest key, step) -> (first key of the step, rows) for each step with rows.
StepCounter = Callable[[int, int, int], list[tuple[int, int]]]


@dataclass(frozen=True)
class KeyRange:
    """Keys from ``lower`` to ``upper``, both included; both None for the NULL keys."""

    lower: int | None
    upper: int | None
    rows: int


def balanced_ranges(lowest: int, highest: int, rows: int, count: StepCounter, readers: int = 16) -> list[KeyRange]:
    """Ranges that cover all keys from ``lowest`` to ``highest``, each key in one of them.

    A range holds at most one part in ``readers`` of the rows, unless it is a
    single key, and there are fewer than twice as many ranges as ``readers``.
    """
    limit = max(1, rows // readers)
    steps: list[KeyRange] = []
    waiting = [(lowest, highest)]
    while waiting:
        first, last = waiting.pop()
        step = max(1, -(-(last - first + 1) // STEPS))
        for start, found in count(first, last, step):
            end = min(last, start + step - 1)
            if found > limit and start < end:
                waiting.append((start, end))
            else:
                steps.append(KeyRange(start, end, found))
    ranges: list[KeyRange] = []
    for step in sorted(steps, key=lambda s: s.lower):
        if ranges and ranges[-1].rows + step.rows <= limit:
            ranges[-1] = KeyRange(ranges[-1].lower, step.upper, ranges[-1].rows + step.rows)
        else:
            ranges.append(step)
    return ranges


def table_ranges(table: DataFrame, key: str, readers: int = 16) -> list[KeyRange]:
    """Balanced ranges of a whole-number key column; the NULL keys, if any, come last as a range of their own."""
    column = F.col(key)
    low, high, keyed, rows = table.agg(F.min(column), F.max(column), F.count(column), F.count(F.lit(1))).first()

    def count(first: int, last: int, step: int) -> list[tuple[int, int]]:
        place = column.cast("decimal(20,0)") - F.lit(first)
        start = (column.cast("decimal(20,0)") - place % F.lit(step)).alias("start")
        counts = table.where(column.between(first, last)).groupBy(start).count().collect()
        return [(int(r["start"]), r["count"]) for r in counts]

    ranges = balanced_ranges(low, high, keyed, count, readers) if keyed else []
    return ranges + ([KeyRange(None, None, rows - keyed)] if rows > keyed else [])


def range_number(key: str, ranges: list[KeyRange]) -> Column:
    """The place in ``ranges``, from 1, of the range that a row's key lies in; 0 for NULL keys."""
    number = F.lit(0)
    for lower in (r.lower for r in ranges if r.lower is not None):
        number = number + F.coalesce((F.col(key) >= lower).cast("int"), F.lit(0))
    return number

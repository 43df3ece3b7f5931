"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, otherwise false. The result is never null."""
    return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first matching `(condition, value)` pair, or null if none matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))

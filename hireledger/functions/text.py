"""Name normalisation and string helpers. Only U+0020 counts as a space, and accents are always preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_person_name(name: Column | str) -> Column:
    """Lowercase a person's name and trim surrounding spaces."""
    return F.lower(F.trim(name))


def fold_label(name: Column | str) -> Column:
    """Lowercase a department or job name and trim trailing spaces, matching a case-insensitive database collation."""
    return F.lower(F.rtrim(name))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, for use as a grouping key that avoids shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving their order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )

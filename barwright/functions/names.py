"""Helpers for column names derived from data."""

from collections.abc import Sequence


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append ``_2``, ``_3`` and so on to case-insensitive duplicates of earlier names.

    Spark cannot write a table with duplicate column names. Unique names are left unchanged.
    """
    original_names = {name.lower() for name in names}
    used_names = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result

"""Helpers for parsing user-supplied job options."""

from collections.abc import Sequence


def as_string_list(values: Sequence[str] | str | int) -> list[str]:
    """Convert a multi-value option to a list of strings. A single string or int becomes one item."""
    return (
        [str(values)]
        if isinstance(values, str | int)
        else [str(value) for value in values]
    )

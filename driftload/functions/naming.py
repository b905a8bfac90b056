"""Column naming helpers."""

from collections.abc import Container
from itertools import chain, count


def make_unique_name(base_name: str, existing_names: Container[str]) -> str:
    """Return ``base_name``, suffixed with ``_2``, ``_3`` and so on if it is already in use.

    ``existing_names`` must be lowercase.
    """
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name.lower() not in existing_names)

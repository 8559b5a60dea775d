"""The fields that a JSON value holds, as dot-joined paths."""

from __future__ import annotations


def json_leaf_paths(value: object, prefix: str = "") -> set[str]:
    """Paths from the top to every value that is not an object with fields.

    Array items add paths under ``name[]``, each item its own.  An empty array
    gives ``name[``, left open since its items are unknown, and an empty object
    its own path.  The top itself has none.
    """
    if isinstance(value, dict) and value:
        return set().union(*(json_leaf_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(json_leaf_paths(v, f"{prefix}[]") for v in value)) if value else {f"{prefix}["}
    return {prefix} if prefix else set()

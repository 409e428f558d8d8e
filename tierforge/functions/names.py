"""Header normalisation: the warehouse's column naming rule.

A raw header is trimmed of leading and trailing spaces, every remaining space
becomes ``_`` and the result is lower-cased character by character (non-ASCII
letters included). Punctuation stays, so two spaces give ``__``.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame


def normalize_header(name: str) -> str:
    """Normalise one raw header name."""
    return "".join(c.lower() for c in name.strip(" ").replace(" ", "_"))


def colliding_names(names: list[str]) -> set[str]:
    """Normalised names that more than one raw header maps to."""
    counts = Counter(normalize_header(n) for n in names)
    return {n for n, c in counts.items() if c > 1}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule; reject colliding names.

    A pure projection (``toDF``): no data moves.
    """
    clashes = colliding_names(df.columns)
    if clashes:
        raise ValueError(f"normalised headers collide: {sorted(clashes)}")
    return df.toDF(*[normalize_header(c) for c in df.columns])


def find_column(df: DataFrame, name: str) -> str:
    """The actual column name matching ``name`` case-insensitively."""
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    raise KeyError(f"no column {name!r} in {df.columns}")

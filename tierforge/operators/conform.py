"""Conforming raw tables: header rule, typed readings and defaults.

A :class:`ConformRule` lists which columns a table reads as integers (of 32 or
64 bits), as day-first dates or as month labels, and which it drops. Conforming is one
projection over the raw frame, so Catalyst prunes and pushes filters
through it into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import lenient_int, month_label_date, strict_date
from ..functions.defaults import default_nulls
from ..functions.names import normalize_columns


@dataclass(frozen=True)
class ConformRule:
    """Typed readings applied to a table's normalised columns."""

    ints: tuple[str, ...] = ()
    longs: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    month_labels: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    keep_raw: tuple[str, ...] = field(default=())


def apply_casts(df: DataFrame, rule: ConformRule) -> DataFrame:
    """Apply a rule's readings in place; other columns pass through."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name in df.columns:
        if name in rule.drop:
            continue
        c = F.col(f"`{name}`")
        if name in rule.ints:
            exprs.append(lenient_int(c, types[name]).alias(name))
        elif name in rule.longs:
            exprs.append(lenient_int(c, types[name], "bigint").alias(name))
        elif name in rule.dates:
            exprs.append(strict_date(c).alias(name))
        elif name in rule.month_labels:
            exprs.append(month_label_date(c).alias(name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def conform(df: DataFrame, rule: ConformRule) -> DataFrame:
    """Normalise headers, apply typed readings, then default missing values."""
    return default_nulls(apply_casts(normalize_columns(df), rule))

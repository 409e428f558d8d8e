"""Missing-value defaults by column type.

NULL, and for text also the exact value ``NULL``, become a typed sentinel so
that lookups and merges never compare against NULL. Empty text, lower-case
``null`` and NaN are real values and stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The date that stands for "unknown"; distinct from the open-version end.
UNKNOWN_DATE = dt.date(2999, 12, 31)
UNKNOWN_TEXT = "UNK"
UNKNOWN_INT = -1
NULL_TEXT = "NULL"


def default_for(c: Column, data_type: T.DataType) -> Column:
    """The defaulted form of one column of the given type."""
    if isinstance(data_type, T.StringType):
        return F.when(c.isNull() | (c == F.lit(NULL_TEXT)), F.lit(UNKNOWN_TEXT)).otherwise(c)
    if isinstance(data_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(c, F.lit(UNKNOWN_INT).cast(data_type))
    if isinstance(data_type, T.LongType):
        return F.coalesce(c, F.lit(0).cast("bigint"))
    if isinstance(data_type, T.DoubleType):
        return F.coalesce(c, F.lit(0.0).cast("double"))
    if isinstance(data_type, T.DateType):
        return F.coalesce(c, F.lit(UNKNOWN_DATE))
    return c


def default_nulls(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Replace missing values in every column by its type's default, in one projection."""
    skip = {e.lower() for e in exclude}
    return df.select(*[
        F.col(f"`{f.name}`") if f.name.lower() in skip
        else default_for(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
        for f in df.schema.fields
    ])

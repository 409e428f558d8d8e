"""Schemas of tables whose files were written with different columns.

A stored table may gain columns, and an integer column may need more bits. The
merged schema reads old and new files alike: a column that a file lacks is NULL,
and narrow numbers are widened by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types in order of width; a reader turns any into a later one of its row.
WIDENING = [["tinyint", "smallint", "int", "bigint"], ["float", "double"]]


def wider_type(old: T.DataType, new: T.DataType) -> T.DataType:
    """The type that holds the values of both, or an error when none does."""
    if old.simpleString() == new.simpleString():
        return old
    for row in WIDENING:
        if old.simpleString() in row and new.simpleString() in row:
            return max(old, new, key=lambda kind: row.index(kind.simpleString()))
    raise ValueError(f"no common type for {old.simpleString()} and {new.simpleString()}")


def merge_schemas(old: T.StructType, new: T.StructType) -> T.StructType:
    """Columns of ``old``, widened where ``new`` needs it, then those only ``new`` has.

    Names are compared without regard to case. All columns may be NULL.
    """
    incoming = {f.name.lower(): f for f in new}
    fields = []
    for field in old:
        other = incoming.pop(field.name.lower(), field)
        try:
            fields.append(T.StructField(field.name, wider_type(field.dataType, other.dataType)))
        except ValueError as error:
            raise ValueError(f"column {field.name}: {error}") from None
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in incoming.values()])


def fit_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``; those it lacks are NULL."""
    own = {c.lower() for c in df.columns}
    return df.select(*[(F.col(f"`{f.name}`") if f.name.lower() in own else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema])

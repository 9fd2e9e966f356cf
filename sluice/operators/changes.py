"""What changed between two states of a table with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDED, CHANGED = "added", "changed"


def _comparable(column: Column, data_type: T.DataType) -> Column:
    """An absent list counts as an empty one, since tables with repeated fields cannot tell them apart."""
    if isinstance(data_type, T.ArrayType):
        return F.coalesce(column, F.array().cast(data_type))
    return column


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of ``after`` that are new or differ from ``before``, with ``change`` and ``changed_columns``.

    ``change`` is ``added`` or ``changed``; ``changed_columns`` lists the columns that differ in the order of the
    table, and is null for added rows.  Null equals only null; numbers are compared by value, so -0.0 equals 0.0;
    structs field by field.  Keys must not be null.  ``after`` may leave out rows known to be unchanged.
    """
    columns = [f for f in after.schema.fields if f.name != key]
    old = before.select(key, F.struct(*[f.name for f in columns]).alias("_old"))
    differs = [
        F.when(~_comparable(F.col(f"`{f.name}`"), f.dataType).eqNullSafe(_comparable(F.col("_old")[f.name], f.dataType)), f.name)
        for f in columns
    ]
    added = F.col("_old").isNull()
    compared = after.join(old, key, "left").withColumns(
        {
            "change": F.when(added, ADDED).otherwise(CHANGED),
            "changed_columns": F.when(~added, F.array_compact(F.array(*differs))),
        }
    )
    return compared.where(added | (F.size("changed_columns") > 0)).select(*after.columns, "change", "changed_columns")

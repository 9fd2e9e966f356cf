"""Keep Catalyst from re-evaluating expensive derived columns.

Catalyst pushes a filter below the projection that computes the column it
tests, substituting the column's expression into the filter.  For a parsed
JSON record or a schema check that means doing the work twice: once to filter,
once to project.  Passing the derived columns through a one-element
``explode`` stops that: a predicate on a generator's output cannot move below
the generator, so each row is parsed and checked exactly once, still inside
whole-stage code generation and with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "__fenced"


def fence(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The same rows and columns, with ``columns`` computed before any later filter."""
    wanted = [c for c in columns if c in df.columns]
    if not wanted:
        return df
    others = [c for c in df.columns if c not in wanted]
    packed = F.explode(F.array(F.struct(*[F.col(f"`{c}`") for c in wanted]))).alias(_PACKED)
    staged = df.select(*[F.col(f"`{c}`") for c in others], packed)
    return staged.select(
        *[F.col(f"`{c}`") if c in others else F.col(_PACKED)[c].alias(c) for c in df.columns]
    )

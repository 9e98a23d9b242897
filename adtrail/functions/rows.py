"""Row-level evaluation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds `columns`, each evaluated exactly once per row.

    Filters over columns derived from an expensive expression (a JSON decode,
    a higher-order function over an array) are pushed below the projection
    that defines them, which copies the expression into the filter once per
    reference.  Producing the values through a one-row generator keeps them as
    plain attributes that later filters and projections read instead.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


_BUILT: dict[tuple[int, str], Column] = {}


def built_once(name: str, build) -> Column:
    """The column `build()` returns, built once per Spark context.

    Decoding expressions are large trees whose construction from Python takes
    thousands of calls into the JVM; they depend on column names only, so one
    tree serves every plan of the session."""
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), name)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]

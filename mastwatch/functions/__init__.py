"""Spark SQL expressions shared by batch and streaming jobs.

Expressions are SQL strings that use built-in functions, so they compose through string formatting,
run inside generated code and work in ``selectExpr``, ``where`` and ``spark.sql``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``named_columns(total="a + b")``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]

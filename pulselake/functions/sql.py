"""Helpers for building Spark SQL expression strings and applying them to DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def double_array_literal(values: Iterable[float]) -> str:
    """Format finite doubles as an array literal without losing precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def regex_full_match(text: str, pattern: str) -> str:
    """Build a predicate that checks whether ``pattern`` matches all of ``text``."""
    anchored_pattern = literal(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter, which would
    parse a file or message once per condition. Generator output is not inlined.
    """
    fields = ", ".join(
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )

"""Column helpers and array expressions shared by the corpus operators."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import quoted


def utf8_bytes(column: str) -> str:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return f"coalesce(CAST({quoted(column)} AS BINARY), X'')"


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = unique_column_name(df, "fields")
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def let(body: str, **bindings: str) -> str:
    """Bind each keyword argument as a variable in the SQL expression ``body``. Bindings may reference earlier ones.

    Each value is evaluated once, whereas an expression inside a lambda is evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_sums(values: str) -> str:
    """Compute the cumulative sums of a non-empty integer array with a Hillis-Steele scan in log n steps."""
    scan_step = "transform(sums, (total, at) -> total + coalesce(get(sums, at - shiftleft(1, doubling)), 0))"
    step_indices = "sequence(0, CAST(log2(size(terms)) AS INT))"
    return let(
        f"aggregate({step_indices}, terms, (sums, doubling) -> {scan_step})",
        terms=values,
    )


def merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent ``(start, end)`` spans into a sorted array of disjoint spans."""
    merged_starts = "filter(starts, (place, at) -> at = 0 OR place > get(ends, at - 1))"
    merged_ends = "filter(ends, (place, at) -> at = size(ends) - 1 OR place < get(starts, at + 1))"
    return let(
        f"zip_with({merged_starts}, {merged_ends}, (opens, closes) -> named_struct('start', opens, 'end', closes))",
        loose=spans,
        starts="sort_array(loose.start)",
        ends="sort_array(loose.end)",
    )


def split_around_spans(data: str, spans: str, unit: int = 1) -> str:
    """Return the n + 1 segments of binary ``data`` outside n sorted ``spans``. ``unit`` is bytes per position."""
    return let(
        "zip_with(concat(array(0), cuts.end), concat(cuts.start, array(CAST(length(whole) DIV "
        f"{unit} AS INT))), (since, till) -> substring(whole, {unit} * since + 1, {unit} * (till - since)))",
        given=f"named_struct('data', {data}, 'runs', {spans})",
        whole="given.data",
        cuts="given.runs",
    )

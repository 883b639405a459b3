"""Bounded training samples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import double_array_literal, string_literals

_SAMPLING_BUCKETS = 2**40


def sample_by_label(
    examples: DataFrame, rows_per_label: int, max_labels: int
) -> tuple[list[str], DataFrame]:
    """Draw a stratified sample of ``examples(label, text)``.

    Returns the labels, most frequent first, and the sample, whose ``label`` is an index into that list.

    A label with up to ``rows_per_label`` rows keeps all its texts; a larger one is downsampled by text hash to
    that many on average. Texts are deduplicated within each label. Rows with a null label or a null or empty
    text are dropped.
    """
    examples = examples.filter("label IS NOT NULL AND octet_length(text) > 0")
    examples = examples.selectExpr(
        "CAST(label AS STRING) AS label", "CAST(text AS BINARY) AS text"
    )
    label_counts = (
        examples.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    if not label_counts:
        return [], examples.selectExpr("0 AS label", "text")
    labels = [label for label, _ in label_counts]
    indexed_df = examples.selectExpr(
        f"int(array_position(array({string_literals(labels)}), label)) - 1 AS label",
        "text",
    )
    thresholds = double_array_literal(
        _SAMPLING_BUCKETS * rows_per_label / n_rows for _, n_rows in label_counts
    )
    return (
        labels,
        indexed_df.filter(
            f"pmod(xxhash64(text), {_SAMPLING_BUCKETS}) < {thresholds}[label]"
        ).distinct(),
    )

"""Find workout types that differ only in case, whitespace or Unicode form, which splits the curated summary."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import aliased_columns
from pulselake.operators.lookup import skew_aware_join
from pulselake.sources.workspace import materialize


def type_spellings(sessions_df: DataFrame) -> DataFrame:
    """Return each workout type's ``canonical`` form and that form's most frequent (``preferred``) spelling."""

    # Spark has no built-in Unicode normalization. The UDF processes each distinct type once, not each session.
    @F.pandas_udf("string")
    def canonicalize(names: pd.Series) -> pd.Series:
        return (
            names.str.normalize("NFC")
            .str.lower()
            .str.replace(r"[ \t\r\n]+", " ", regex=True)
            .str.strip(" ")
        )

    counts_df = (
        sessions_df.where("workout_type IS NOT NULL")
        .groupBy("workout_type")
        .agg(*aliased_columns(sessions="count(*)"))
    )
    types_df = materialize(
        counts_df.withColumn("canonical", canonicalize("workout_type")), "spellings"
    )
    groups_df = types_df.groupBy("canonical").agg(
        *aliased_columns(
            preferred="min(struct(-sessions, workout_type)).workout_type",
            spellings="count(*)",
            group_sessions="sum(sessions)",
        )
    )
    return skew_aware_join(types_df, groups_df, ["canonical"]).select(
        "workout_type",
        "canonical",
        "preferred",
        "sessions",
        "spellings",
        "group_sessions",
    )

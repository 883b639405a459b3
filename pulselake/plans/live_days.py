"""Load live messages as a fallback for missing exports."""

from pyspark.sql import DataFrame

from pulselake.datasets import EXPORT_KEY, Dataset
from pulselake.functions.sql import union_all, with_columns
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.exports import filter_well_formed
from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.messages import MESSAGE_KEY, parse_keyed_messages
from pulselake.plans.lake import Lake
from pulselake.plans.loading import export_dates
from pulselake.plans.publishing import recurate_days
from pulselake.sources.partitioned import PartitionedTable
from pulselake.sources.workspace import materialized


class LiveLake(Lake):
    """A lake whose cleaned zone also stores messages, marked by a non-null ``digest``. Always open it with this class."""

    def cleaned(self, dataset: Dataset) -> PartitionedTable:
        return self.table(
            f"cleaned/{dataset.cleaned_folder}", f"{dataset.schema}, digest binary"
        )


def load_messages(lake: LiveLake, dataset: Dataset, records: DataFrame) -> None:
    """Idempotently load and curate deduplicated messages for days on which their account has no export.

    A message's event date is used as its export date, so merging that day's export later replaces it.
    """
    cleaned_table = lake.cleaned(dataset)
    index = lake.export_index(dataset)
    time_column = dataset.time.name
    cleaned_table.recover()
    messages = with_columns(
        parse_keyed_messages(records, dataset), export_date=f"date({time_column})"
    )
    with materialized(
        add_date_parts(messages.select(*dataset.columns, "digest"), time_column)
    ) as candidates:
        dates = export_dates(candidates)
        logged_versions = lake.upload_log(dataset).read(
            {(date.year, date.month) for date in dates}
        )
        export_sources = (
            index.rows_of(dates).filter("digest IS NULL"),
            filter_well_formed(logged_versions),
        )
        existing_export_keys = union_all(
            df.select(*EXPORT_KEY) for df in export_sources
        ).distinct()
        index.note(candidates)
        partitions = cleaned_table.append_unseen(
            skew_aware_join(candidates, existing_export_keys, EXPORT_KEY, "anti"),
            [time_column, *MESSAGE_KEY],
        )
    recurate_days(lake, dataset, cleaned_table.read(partitions), partitions)

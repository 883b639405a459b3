"""Merge-on-read tables that a stream updates by appending only the changed rows."""

from collections.abc import Callable, Mapping, Sequence, Set
from typing import NamedTuple

from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.sources.partitioned import Layout, Partition, PartitionedTable


class MergeOnReadTable:
    """A table that stores every row revision in ``log`` and reads the latest. ``key`` must determine the partition."""

    def __init__(self, log: PartitionedTable, key: Sequence[str]) -> None:
        self.log, self.key, self.path = log, key, log.path
        # Include the partition columns in the keys so that a reader's filters still prune partitions.
        self._keys = list(dict.fromkeys([*key, *log.partition_by]))

    def revise(
        self, rows: DataFrame, revision: int, layout: Layout | None = None
    ) -> None:
        """Upsert ``rows`` by appending them as ``revision``. Replaying a revision doesn't change read results."""
        self.log.append(with_columns(rows, revision=f"{revision}L"), layout)

    def read(self, partitions: Set[Partition] | None = None) -> DataFrame:
        """Return the latest row for each key."""
        return self._folded(partitions).drop("revision")

    def fold(self, partitions: Set[Partition] | None = None) -> None:
        """Compact ``partitions`` (all by default) to one row per key. Stop the table's stream first."""
        self.log.recover()
        if partitions := self.log.partitions() if partitions is None else partitions:
            self.log.rewrite(self._folded(partitions), partitions)

    def _folded(self, partitions: Set[Partition] | None) -> DataFrame:
        revision_rank = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY revision DESC)"
        return (
            with_columns(self.log.read(partitions), _age=revision_rank)
            .filter("_age = 1")
            .drop("_age")
        )


class PartialAggregate(NamedTuple):
    """SQL for one column: ``share`` aggregates input rows, and ``merged`` combines the partial results in ``{}``."""

    share: str
    type: str = "double"
    merged: str = "sum({})"


class IncrementalAggregateTable(MergeOnReadTable):
    """A table that stores each batch's partial aggregates as a revision, so batches never read earlier rows.

    Reads merge the partial aggregates, and ``finalize`` derives values that can't be merged, such as rounded metrics.
    """

    def __init__(
        self,
        log: PartitionedTable,
        key: Sequence[str],
        aggregates: Mapping[str, PartialAggregate],
        finalize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(log, key)
        self._totals, self._finish = aggregates, finalize

    def revise(
        self, rows: DataFrame, revision: int, layout: Layout | None = None
    ) -> None:
        """Append the partial aggregates of new input ``rows``. If they may already be counted, use ``restate``."""
        self.log.append(self._shares(rows, revision), layout)

    def restate(self, rows: DataFrame, revision: int) -> None:
        """Recompute the partitions present in ``rows``, which must be their complete input."""
        self.log.replace(self._shares(rows, revision))

    def read(self, partitions: Set[Partition] | None = None) -> DataFrame:
        """Return the final aggregates for each key across all revisions."""
        totals = super().read(partitions)
        return self._finish(totals) if self._finish else totals

    def _shares(self, rows: DataFrame, revision: int) -> DataFrame:
        partial_exprs = {
            name: f"CAST({agg.share} AS {agg.type})"
            for name, agg in self._totals.items()
        }
        return rows.groupBy(*self._keys).agg(
            *aliased_columns(**partial_exprs, revision=f"{revision}L")
        )

    def _folded(self, partitions: Set[Partition] | None) -> DataFrame:
        partials = self.log.read(partitions)
        merge_exprs = {
            name: agg.merged.format(name) for name, agg in self._totals.items()
        }
        return (
            partials.groupBy(*self._keys)
            .agg(*aliased_columns(**merge_exprs, revision="max(revision)"))
            .select(partials.columns)
        )

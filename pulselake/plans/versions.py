"""Versioned cleaned and curated zones with time travel.

Each load writes its changed partitions to new ``year=/month=/day=/load=`` directories; existing files are immutable.
A version is a small manifest that records the active load for each day partition of the four tables.
A marker file commits the version, so readers never see a partial load. A restore writes only a manifest.
"""

import json
import secrets
from collections.abc import Mapping, Set
from typing import Literal

from pyspark.sql import DataFrame

from pulselake.datasets import DATE_PARTITION_COLUMNS, EXPORT_KEY, Dataset
from pulselake.functions.sql import with_columns
from pulselake.operators.cleaning import add_date_parts, clean_cells
from pulselake.operators.curation import CURATED_SCHEMAS, curate
from pulselake.operators.exports import (
    validate_and_extract_cells,
    latest_versions,
    filter_well_formed,
)
from pulselake.operators.lookup import bloom_semi_join
from pulselake.plans.lake import Lake
from pulselake.plans.publishing import curated_layout
from pulselake.sources.partitioned import (
    Layout,
    Partition,
    PartitionedTable,
    as_read,
    filter_by_min_max,
)
from pulselake.sources.storage import Storage
from pulselake.sources.workspace import materialized

Zone = Literal["cleaned", "curated"]
# Maps each table name, such as "cleaned/health", to its active partitions.
Manifest = dict[str, list[Partition]]


class VersionedLake:
    """Manage the zones under ``versioned/`` in ``lake``. Versions start at 0. Assumes a single writer at a time."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._storage = Storage(lake.spark, lake.root)
        self._manifests = f"{lake.root}/versioned/manifests"

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(self._markers())

    def read(
        self, zone: Zone, dataset: Dataset, version: int | None = None
    ) -> DataFrame:
        """Read a dataset as of ``version`` (default: latest)."""
        partitions = self._manifest(version)[f"{zone}/{dataset.name}"]
        return self._table(zone, dataset).read(set(partitions)).drop("load")

    def start(self, history: Mapping[Dataset, DataFrame]) -> int:
        """Commit a version containing only the cleaned rows in ``history`` and their curated output."""

        def write_history(dataset: Dataset) -> Manifest:
            return self._write(
                dataset,
                add_date_parts(
                    history[dataset].select(dataset.columns), dataset.time.name
                ),
            )

        return self._commit(*self._lake.for_each_dataset(write_history))

    def load(self, files_df: DataFrame) -> int:
        """Commit a version that replaces each export's rows with its latest well-formed upload in ``files_df``."""
        current_manifest = self._manifest(None)

        def upsert_exports(dataset: Dataset) -> Manifest:
            existing_df = self.read("cleaned", dataset)
            with materialized(
                validate_and_extract_cells(files_df, dataset)
            ) as validated_df:
                exports_df = latest_versions(
                    filter_well_formed(validated_df.drop("cells"))
                )
                inserts_df = clean_cells(
                    validated_df.join(exports_df, "version_id", "semi"), dataset
                )
                deletes_df = bloom_semi_join(
                    filter_by_min_max(existing_df, exports_df, "export_date"),
                    exports_df,
                    EXPORT_KEY,
                )
                table = self._lake.cleaned(dataset)
                affected_days = table.partitions_of(inserts_df.unionByName(deletes_df))
                merged_df = table.edited(
                    existing_df.filter(table.is_in(affected_days)),
                    exports_df,
                    EXPORT_KEY,
                    inserts_df,
                )
                return _merge_manifests(
                    self._write(dataset, merged_df, as_read),
                    current_manifest,
                    affected_days,
                )

        return self._commit(*self._lake.for_each_dataset(upsert_exports))

    def restore(self, version: int) -> int:
        """Commit a new version identical to ``version``."""
        return self._commit(self._manifest(version))

    def _table(self, zone: Zone, dataset: Dataset) -> PartitionedTable:
        schema = dataset.schema if zone == "cleaned" else CURATED_SCHEMAS[dataset]
        return self._lake.table(
            f"versioned/{zone}/{dataset.name}",
            schema,
            (*DATE_PARTITION_COLUMNS, "load"),
        )

    def _write(
        self, dataset: Dataset, df: DataFrame, layout: Layout | None = None
    ) -> Manifest:
        """Write full day partitions to both zones. A random load ID avoids collisions, even with aborted loads."""
        load_id = secrets.randbits(31)
        cleaned = self._table("cleaned", dataset)
        curated = self._table("curated", dataset)
        cleaned.append(with_columns(df, load=str(load_id)), layout)
        days = cleaned.partitions(load=load_id)
        curated.append(
            with_columns(curate(cleaned.read(days), dataset), load=str(load_id)),
            curated_layout(dataset),
        )
        return {
            f"cleaned/{dataset.name}": list(days),
            f"curated/{dataset.name}": list(curated.partitions(load=load_id)),
        }

    def _markers(self) -> dict[int, str]:
        return {
            int(path.split("/")[-2]): path
            for path in self._storage.glob(f"{self._manifests}/*/*.complete")
        }

    def _manifest(self, version: int | None) -> Manifest:
        markers = self._markers()
        if (
            version := max(markers, default=0) if version is None else version
        ) not in markers:
            raise ValueError(f"the lake has no version {version}")
        tables = json.loads(
            self._storage.read_text(markers[version].removesuffix(".complete"))
        )
        return {
            table: list(map(tuple, partitions)) for table, partitions in tables.items()
        }

    def _commit(self, *manifests: Manifest) -> int:
        version = max(self._markers(), default=-1) + 1
        path = f"{self._manifests}/{version}/{secrets.token_hex(8)}.json"
        self._storage.write_text(
            path,
            json.dumps(
                {
                    table: days
                    for manifest in manifests
                    for table, days in manifest.items()
                }
            ),
        )
        self._storage.write_text(f"{path}.complete")
        return version


def _merge_manifests(
    updates: Manifest, previous: Manifest, replaced_days: Set[Partition]
) -> Manifest:
    return {
        table: new + [old for old in previous[table] if old[:-1] not in replaced_days]
        for table, new in updates.items()
    }

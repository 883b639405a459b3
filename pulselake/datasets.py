"""Dataset definitions for the two daily exports: file names, schemas and storage locations."""

import datetime as dt
from dataclasses import dataclass
from enum import Enum, auto

from pulselake.functions.headers import normalize_header

DATE_PARTITION_COLUMNS = ("year", "month", "day")

# Identifies the export that a cleaned row came from.
EXPORT_KEY = ("account_id", "export_date")


class FieldType(Enum):
    """The logical data type of a column."""

    TIME = auto()
    NUMBER = auto()
    WHOLE_NUMBER = auto()
    TEXT = auto()
    DURATION = auto()


_SQL_TYPES = {
    FieldType.TIME: "timestamp_ntz",
    FieldType.NUMBER: "double",
    FieldType.WHOLE_NUMBER: "bigint",
    FieldType.TEXT: "string",
    FieldType.DURATION: "string",
}


@dataclass(frozen=True)
class Field:
    """A required column in a dataset's export files."""

    header: str
    kind: FieldType

    @property
    def name(self) -> str:
        return normalize_header(self.header)

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES[self.kind]

    @property
    def is_measure(self) -> bool:
        return self.kind in (FieldType.NUMBER, FieldType.WHOLE_NUMBER)


@dataclass(frozen=True)
class Dataset:
    """The definition of one type of daily export.

    In ``file_template``, ``{y}``, ``{m}`` and ``{d}`` are placeholders for the export date. ``message_kind``
    is the type identifier of stream messages that contain one row of this dataset.
    """

    name: str
    message_kind: str
    file_template: str
    fields: tuple[Field, ...]
    cleaned_folder: str
    curated_folder: str

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def time(self) -> Field:
        """The timestamp field that determines a row's date."""
        return next(field for field in self.fields if field.kind is FieldType.TIME)

    @property
    def measures(self) -> list[str]:
        return [field.name for field in self.fields if field.is_measure]

    @property
    def columns(self) -> list[str]:
        """The column names of the cleaned table, excluding date partition columns."""
        return [*EXPORT_KEY, *(field.name for field in self.fields)]

    @property
    def schema(self) -> str:
        """The DDL schema string for ``columns``."""
        fields_ddl = ", ".join(
            f"{field.name} {field.sql_type}" for field in self.fields
        )
        return f"account_id bigint, export_date date, {fields_ddl}"

    @property
    def table(self) -> str:
        """The name of the curated table in the catalog."""
        return self.curated_folder.lower()

    def file_name(self, export_date: dt.date) -> str:
        """Return the expected upload file name for ``export_date``."""
        year, month, day = export_date.isoformat().split("-")
        return self.file_template.format(y=year, m=month, d=day)


# File names and headers match the exporting app's output exactly.
HEALTH = Dataset(
    name="health",
    message_kind="health",
    file_template="HealthAutoExport-{y}-{m}-{d}-{y}-{m}-{d}.csv",
    fields=(
        Field("Date", FieldType.TIME),
        Field("Dietary Energy (kJ)", FieldType.NUMBER),
        Field("Resting Energy (kJ)", FieldType.NUMBER),
        Field("Active Energy (kJ)", FieldType.NUMBER),
        Field("Heart Rate [Max] (bpm)", FieldType.NUMBER),
        Field("Heart Rate [Min] (bpm)", FieldType.NUMBER),
        Field("Walking + Running Distance (km)", FieldType.NUMBER),
        Field("Walking Speed (km/hr)", FieldType.NUMBER),
        Field("Apple Stand Hour (hours)", FieldType.NUMBER),
    ),
    cleaned_folder="HealthAutoExport",
    curated_folder="HealthData",
)

WORKOUTS = Dataset(
    name="workouts",
    message_kind="workout",
    file_template="Workouts-{y}{m}{d}_000000-{y}{m}{d}_235959.csv",
    fields=(
        Field("Workout Type", FieldType.TEXT),
        Field("Start", FieldType.TIME),
        Field("Duration", FieldType.DURATION),
        Field("Active Energy (kcal)", FieldType.NUMBER),
        Field("Intensity (kcal/hr·kg)", FieldType.NUMBER),
        Field("Max. Heart Rate (bpm)", FieldType.NUMBER),
        Field("Avg. Heart Rate (bpm)", FieldType.NUMBER),
        Field("Step Count", FieldType.WHOLE_NUMBER),
        Field("Distance (km)", FieldType.NUMBER),
    ),
    cleaned_folder="Workouts",
    curated_folder="Workouts",
)

DATASETS = (HEALTH, WORKOUTS)

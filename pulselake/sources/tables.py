"""The input tables, each a Parquet file or folder ``NAME.parquet`` with a declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import HEALTH, WORKOUTS

# By default a stream silently skips a file that is a week older than the newest, such as a restored one.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = 32 * 2**30
    ) -> DataFrame:
        """Read the table as a stream. A backlog is processed and committed ``batch_bytes`` at a time."""
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        )
        # The file source requires a folder or a glob; the braces form a glob that also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


EXPORT_FILES = InputTable(
    "export_files",
    "version_id bigint, account_id bigint, file_name string, arrived_at timestamp_ntz, content string",
)
HEALTH_READINGS = InputTable("health_readings", HEALTH.schema)
WORKOUT_SESSIONS = InputTable("workout_sessions", WORKOUTS.schema)
STREAM_RECORDS = InputTable(
    "stream_records",
    "record_id bigint, account_id bigint, arrived_at timestamp_ntz, value string",
)
OBJECT_EVENTS = InputTable(
    "object_events",
    "event_id string, event_time timestamp_ntz, source string, detail_type string, version_id bigint, "
    "detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>",
)
ERASURE_REQUESTS = InputTable(
    "erasure_requests", "account_id bigint, requested_at timestamp_ntz"
)

# The table that holds each dataset's cleaned history.
HISTORY = {HEALTH: HEALTH_READINGS, WORKOUTS: WORKOUT_SESSIONS}

"""Event notifications from the object store that holds the raw zone."""

from pyspark.sql import DataFrame

from pulselake.functions.sql import literal

RAW_BUCKET = "raw-zone"

# Source and detail type of S3 object-created events.
_SOURCE = "aws.s3"
_OBJECT_CREATED = "Object Created"


def upload_events(events: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Filter a batch or stream to object-created events for ``bucket``. Redelivered events are not deduplicated."""
    return events.filter(
        f"source = '{_SOURCE}' AND detail_type = '{_OBJECT_CREATED}' AND detail.bucket.name = {literal(bucket)}"
    )

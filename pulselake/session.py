"""SparkSession helpers. The library accepts any session and restores any settings it changes."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Writers rely on adaptive query execution to split large date partitions and coalesce small ones.
    "spark.sql.adaptive.enabled": "true",
}

# Number of active default_settings contexts per (session ID, config key).
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pulselake").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all executors on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session.

    Defaults are reference-counted across threads and unset only when the last context using them exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _setting_ref_counts_lock:
        acquired_keys = [
            key
            for key in defaults
            if _setting_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _setting_ref_counts[session_id, key]:
                spark.conf.set(key, defaults[key])
            _setting_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)

"""Fault injection that simulates a node failure at a chosen table write."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(
    table_path: str, *, after_write: bool = False, losing: str | None = None
) -> Iterator[None]:
    """Inject a crash at the write to ``table_path`` and assert that the block fails with it.

    ``losing`` names a partition directory to delete before the crash, simulating an interrupted overwrite.
    """
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer: DataFrameWriter, path: str) -> None:
        if path != table_path or after_write:
            original_write(writer, path)
        if path == table_path:
            if losing:
                shutil.rmtree(Path(path.removeprefix("file:"), losing))
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(DataFrameWriter, "parquet", write_or_crash)
        yield
    assert "stopped on purpose" in f"{exc_info.value} {exc_info.value.__cause__}"

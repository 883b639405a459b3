"""Read a folder of uploaded files with the schema of the ``export_files`` table.

A file's account ID is the name of the directory directly under ``ROOT``, at any nesting depth. In a
single-user lake the caller supplies the account for all other files; otherwise their account is null and
the load rejects them. Each file is read whole by the task that parses it, so every file is matched against
its own header; Spark's CSV reader would apply one column order to all of them.

If pyarrow can open the folder, executors list it into a table. Otherwise Spark's reader lists it, which
keeps every file name in driver memory.
"""

import datetime as dt
import re
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.datasets import DATASETS
from pulselake.functions.sql import (
    literal,
    string_literals,
    aliased_columns,
    with_columns,
)
from pulselake.session import default_settings
from pulselake.sources.storage import Storage
from pulselake.sources.workspace import materialize

# File names that Spark's readers ignore, and the characters that they escape in a file's URI.
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")
_URI_ESCAPE_PATTERN = re.compile(r'[\s"#%<>?\[\\\]^`{|}]')

_LISTING_BATCH = 10_000


def read_export_folder(
    spark: SparkSession,
    root: str,
    account_id: int | None = None,
    export_date: dt.date | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read the folder's CSV files, or only the exports for ``export_date``.

    A file whose modification time or size has changed is a new version. Files with a ``version_id`` in
    ``known`` are skipped without being opened. Zero-byte files have null ``content`` and ``arrived_at``.
    """
    names = (
        [dataset.file_name(export_date) for dataset in DATASETS]
        if export_date
        else ["*.csv"]
    )
    if arrow_location := _open_folder(Storage(spark, root).qualified(root)):
        files = _read_in_tasks(spark, root, names, known, *arrow_location)
    else:
        files = _read_with_spark_reader(spark, root, names, known)

    default_account_id = "NULL" if account_id is None else account_id
    output_columns = aliased_columns(
        account_id=f"coalesce(try_cast(place[0] AS bigint), {default_account_id})",
        file_name="element_at(place, -1)",
        arrived_at="TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL '0.000001' SECOND",
        content="make_valid_utf8(string(content))",
    )
    return files.select("version_id", *output_columns)


def _open_folder(uri: str) -> tuple[FileSystem, str] | None:
    """Return the folder's pyarrow file system and path, or None if pyarrow can't open it."""
    try:
        file_system, folder = FileSystem.from_uri(quote(uri, safe=":/@"))
        return (
            (file_system, folder)
            if file_system.get_file_info(folder).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _list_files(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    file_system: FileSystem,
    folder: str,
    tasks: int,
) -> DataFrame:
    """List each file's ``relative`` path, ``uri``, ``millis`` and ``length``, distributing accounts across tasks."""

    def list_children(parent: dict) -> Iterator[dict]:
        for entry in file_system.get_file_info(
            FileSelector(folder + parent["relative"])
        ):
            name = entry.base_name
            is_match = entry.is_file and any(
                fnmatchcase(name, pattern) for pattern in names
            )
            if (
                is_match or entry.type == FileType.Directory
            ) and not _HIDDEN_NAME_PATTERN.fullmatch(name):
                yield {
                    "relative": f"{parent['relative']}/{name}",
                    "uri": f"{parent['uri']}/{escape_path(name)}",
                    "millis": entry.mtime_ns // 10**6 if is_match else None,
                    "length": entry.size if is_match else None,
                }

    def walk_files(entry: dict) -> Iterator[dict]:
        if entry["length"] is None:
            for child in list_children(entry):
                yield from walk_files(child)
        else:
            yield entry

    def escape_path(path: str) -> str:
        return _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)

    root_uri = escape_path(re.sub(r"^(\w+):/(?!/)", r"\1:///", root))
    root_columns = aliased_columns(
        relative="''",
        uri=literal(root_uri),
        millis="bigint(NULL)",
        length="bigint(NULL)",
    )
    accounts = _flat_map_entries(
        spark.range(0, 1, numPartitions=1).select(*root_columns), list_children
    )
    return _flat_map_entries(accounts.repartition(tasks, "relative"), walk_files)


def _flat_map_entries(
    entries: DataFrame, func: Callable[[dict], Iterator[dict]]
) -> DataFrame:
    """Apply ``func`` to each entry and flatten the results."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (result for entry in batch.to_pylist() for result in func(entry))
            while chunk := list(islice(results, _LISTING_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return entries.mapInArrow(map_batches, entries.schema)


def _read_in_tasks(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    known: DataFrame | None,
    file_system: FileSystem,
    folder: str,
) -> DataFrame:
    """List and read files with pyarrow on the executors. Versions and IDs match ``_read_with_spark_reader``."""

    # Disable Arrow: a batch would hold thousands of whole files at once.
    @F.udf("binary", useArrow=False)
    def read_file(relative_path: str | None) -> bytes | None:
        if relative_path is None:
            return None
        with file_system.open_input_file(folder + relative_path) as file:
            return file.read()

    root = Storage(spark, root).qualified(root).rstrip("/")
    tasks = max(16, spark.sparkContext.defaultParallelism)
    listing = _list_files(spark, root, names, file_system, folder, tasks)
    depth_expr = "regexp_count(relative, '/')"
    path_expr = f"concat({literal(root)}, relative)"
    files = with_columns(
        with_columns(
            listing, modificationTime="if(length > 0, timestamp_millis(millis), NULL)"
        ),
        version_id=f"if(length > 0, xxhash64({path_expr}, modificationTime, length), xxhash64(uri))",
        place=f"slice(split(uri, '/'), -{depth_expr}, {depth_expr})",
    ).drop("uri", "millis")
    new_files = materialize(
        files if known is None else files.join(known, "version_id", "anti"),
        "export-listing",
    )
    return new_files.repartition(tasks, "version_id").withColumn(
        "content", read_file(F.expr("if(length > 0, relative, NULL)"))
    )


def _read_with_spark_reader(
    spark: SparkSession, root: str, names: Sequence[str], known: DataFrame | None
) -> DataFrame:
    """Read each file's ``version_id``, ``place`` (relative path segments), ``modificationTime`` and ``content``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(names)}}}"
    )
    # Limit listing parallelism: account folders are too quick to list to justify one task each.
    listing_tasks = str(max(64, spark.sparkContext.defaultParallelism))
    with default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        listing = reader.load(root)

    root_depth = sum(map(bool, Storage(spark, root).qualified(root).split("/")))
    segments_expr = (
        f"slice(array_remove(split(uri, '/'), ''), {root_depth + 1}, length(uri))"
    )
    files = with_columns(
        with_columns(listing, uri="_metadata.file_path"), place=segments_expr
    )
    # Spark lists zero-byte files but returns no rows for them.
    all_files = spark.createDataFrame(
        pa.table({"uri": pa.array(listing.inputFiles(), pa.string())})
    )
    empty_files = with_columns(all_files, place=segments_expr).join(
        files.select("place"), "place", "anti"
    )
    files = with_columns(files, version_id="xxhash64(path, modificationTime, length)")
    empty_files = with_columns(empty_files, version_id="xxhash64(uri)")
    if known is not None:
        new_uris = [
            file.uri
            for file in files.join(known, "version_id", "anti").select("uri").collect()
        ]
        files, empty_files = files.filter(
            f"uri IN ({string_literals(['', *new_uris])})"
        ), empty_files.join(known, "version_id", "anti")
    return files.unionByName(empty_files, allowMissingColumns=True)

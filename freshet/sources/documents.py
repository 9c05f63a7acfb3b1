"""Load text files from a directory tree into a DataFrame."""

import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.filesystem import Folder, get_task_file_system
from freshet.session import PARTITIONS_SETTING, materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_BYTES = 8 * 2**20


def load_documents(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively load UTF-8 files whose names match the glob `pattern`, one row per file.

    `file_name` is the path relative to `folder` and `content` is the full, unmodified text. Empty
    files and names starting with `_` or `.` are included. Spark's file sources would skip those,
    so the executors list the tree directly, one directory level per pass.
    """
    uri = Folder(spark, folder).uri()
    num_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    list_entries = partial(_list_entries, uri=uri, pattern=pattern)
    folders = spark.sql("SELECT '' AS name")
    entries_by_level = []
    while not folders.isEmpty():
        entries = folders.mapInArrow(list_entries, "name string, is_folder boolean")
        entries_by_level.append(materialize(entries))
        folders = (
            entries_by_level[-1].filter("is_folder").repartition(num_partitions, "name")
        )
    files = (
        reduce(DataFrame.union, entries_by_level)
        .filter("NOT is_folder")
        .repartition(num_partitions, "name")
    )
    documents = files.mapInArrow(
        partial(_read_files, uri=uri), "file_name string, content binary"
    )
    return documents.withColumn("content", col("content").cast("string"))


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """Iterate over paths relative to the root, each with a leading slash."""
    return (path for batch in batches for path in batch["name"].to_pylist())


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(uri)
    for folder in _iter_paths(batches):
        entries = [
            {"name": f"{folder}/{entry.base_name}", "is_folder": not entry.is_file}
            for entry in fs.get_file_info(FileSelector(root + folder))
            if entry.type == FileType.Directory
            or (entry.is_file and fnmatchcase(entry.base_name, pattern))
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(uri)
    rows, batch_bytes = [], 0
    for path in _iter_paths(batches):
        with fs.open_input_file(root + path) as file:
            rows.append({"file_name": path[1:], "content": file.read()})
        batch_bytes += len(path) + len(rows[-1]["content"])
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)

"""Distributed listing and reading of directory trees with one folder of small files per company.

Spark's file sources keep the entire listing in one process, which does not scale to millions of files, and they skip
empty files. Listing and reading therefore run on the executors, using Arrow's file systems (local, HDFS, S3, GCS and
Azure).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.operators.relational import union_panels
from ledgercast.runtime import materialize, get_parallelism
from ledgercast.sources.filesystem import Location, open_file_system
from ledgercast.sources.tables import SCHEMAS

FOLDERS_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 << 20

_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "file_text": pa.string(),
    }
)


def read_small_files(
    root: Location, parent_folders: Sequence[str], extension: str
) -> DataFrame:
    """Read files with ``extension`` from the immediate subfolders of ``parent_folders``, which are relative to ``root``.

    Returns ``file_path`` (relative to ``root``), ``modified_at`` and ``file_text``. Invalid UTF-8 bytes are decoded as
    backslash escapes.
    """
    spark, uri = root.spark, root.uri

    def list_company_folders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, folder, entries in _list_folders(uri, batches):
            subfolders = (
                f"{folder}/{entry.base_name}"
                for entry in entries
                if entry.type == fs.FileType.Directory
            )
            for folder_batch in batched(subfolders, FOLDERS_PER_BATCH):
                yield pa.record_batch({"folder": folder_batch})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for filesystem, folder, entries in _list_folders(uri, batches):
            for entry in entries:
                if entry.is_file and entry.extension == extension:
                    path = f"{folder}/{entry.base_name}"
                    text = _read_text(filesystem, entry.path)
                    rows.append(
                        {
                            "file_path": path,
                            "modified_at": entry.mtime,
                            "file_text": text,
                        }
                    )
                    n_bytes += len(path) + len(text)
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)

    folders = spark.createDataFrame(
        pa.table({"folder": pa.array(parent_folders, pa.string())})
    )
    company_folders = folders.mapInArrow(
        list_company_folders, "folder STRING"
    ).repartition(get_parallelism(spark), "folder")
    return company_folders.mapInArrow(read_files, SCHEMAS["raw_files"])


def list_files(root: Location, depth: int | None = None) -> DataFrame:
    """List the relative ``file_path``, ``size`` and ``modified_at`` of files under ``root``, down to ``depth`` if given.

    Folders at the same depth are listed in parallel.
    """
    spark, uri = root.spark, root.uri

    def list_entries(folder: dict) -> Iterator[dict]:
        filesystem, base_path = open_file_system(uri)
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{folder['prefix']}")
        ):
            path = folder["prefix"] + entry.base_name
            yield {
                "file_path": path,
                "size": entry.size,
                "modified_at": entry.mtime,
                "kind": entry.type.name,
            }

    folders = spark.sql("SELECT '' AS prefix")
    levels = []
    while len(levels) != depth and not folders.isEmpty():
        entries = flat_map_rows(
            folders,
            list_entries,
            "file_path STRING, size BIGINT, modified_at TIMESTAMP, kind STRING",
        )
        levels.append(
            materialize(entries.repartition(get_parallelism(spark), "file_path"))
        )
        folders = (
            levels[-1]
            .where("kind = 'Directory'")
            .selectExpr("file_path || '/' AS prefix")
        )
    return union_panels(levels).where("kind = 'File'").drop("kind")


def read_files_recursively(root: Location) -> DataFrame:
    """Add ``file_text`` to the output of :func:`list_files`. Files are only read if the query plan uses that column."""
    uri = root.uri

    @F.arrow_udf("STRING")
    def read_file_text(paths: pa.Array) -> pa.Array:
        filesystem, base_path = open_file_system(uri)
        return pa.array(
            (
                _read_text(filesystem, f"{base_path}/{path}")
                for path in paths.to_pylist()
            ),
            pa.string(),
        )

    return list_files(root).withColumn("file_text", read_file_text("file_path"))


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results. Intended for per-row file I/O. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = chain.from_iterable(
            func(row) for batch in batches for row in batch.to_pylist()
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            for rows in batched(output_rows, FOLDERS_PER_BATCH)
        )

    return df.mapInArrow(map_batches, schema)


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[fs.FileSystem, str, list[fs.FileInfo]]]:
    filesystem, base_path = open_file_system(uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            yield filesystem, folder, filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}")
            )


def _read_text(filesystem: fs.FileSystem, path: str) -> str:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read().decode(errors="backslashreplace")

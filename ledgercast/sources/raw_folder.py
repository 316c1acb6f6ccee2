"""Read and write the raw folder: a directory tree with one small JSON file per snapshot, ticker and endpoint.

An empty file represents a failed download and must not be skipped.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.operators.envelopes import LAYOUT_PREFIX
from ledgercast.sources.filesystem import Location, open_file_system
from ledgercast.sources.small_files import read_small_files

MAX_NAME_BYTES = 255


def read_raw_folder(
    spark: SparkSession, root: str, snapshots: Sequence[str] | None = None
) -> DataFrame:
    """Read the JSON files in all company folders of both layouts as ``file_path``, ``modified_at`` and ``file_text``.

    If ``snapshots`` is given, only those snapshots' folders are listed. Invalid UTF-8 bytes are decoded as backslash
    escapes, so the content is preserved but remains invalid JSON.
    """
    location = Location(spark, root)
    if not location.exists():
        raise MissingInputError(f"the raw folder {root} does not exist")
    snapshot_folders = location.folders() + [
        f"{LAYOUT_PREFIX}/{name}" for name in (location / LAYOUT_PREFIX).folders()
    ]
    selected_folders = [
        folder
        for folder in snapshot_folders
        if snapshots is None or folder.rpartition("/")[2] in snapshots
    ]
    return read_small_files(location, selected_folders, "json")


def is_safe_path(path: str) -> str:
    """Return a SQL predicate that checks no segment of ``path`` is empty, ``.``, ``..``, too long or contains a NUL."""
    is_invalid_segment = f"part IN ('', '.', '..') OR octet_length(part) > {MAX_NAME_BYTES} OR contains(part, chr(0))"
    return f"NOT exists(split({path}, '/'), part -> {is_invalid_segment})"


def write_raw_folder(files: DataFrame, root: str) -> int:
    """Write each ``file_text`` to its ``file_path`` under the new folder ``root`` and return the file count."""
    location = Location(files.sparkSession, root)
    if location.exists():
        raise ConfigurationError(f"{root} exists already")
    uri = location.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a plain relative path")
                try:
                    filesystem.create_dir(f"{base_path}/{path}".rpartition("/")[0])
                    with filesystem.open_output_stream(
                        f"{base_path}/{path}", compression=None
                    ) as stream:
                        stream.write(text.as_buffer())
                except (OSError, ValueError) as error:
                    raise OSError(f"cannot write {path!r}: {error}") from error
            yield pa.record_batch({"n_files": [batch.num_rows]})

    batch_counts = files.select("file_path", "file_text").mapInArrow(
        write_files, "n_files BIGINT"
    )
    n_files = batch_counts.selectExpr("coalesce(sum(n_files), 0)").first()[0]
    (location / "_SUCCESS").write_text("")
    return n_files

"""List, read and write individual files with arbitrary names from Spark tasks.

Spark's readers skip names that start with ``_`` or ``.`` and fail on some others, so directories
written by other tools are accessed through PyArrow.
"""

import os
import posixpath
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    substring,
)

from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import create_small_df
from aerostrata.sources.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_BATCH = 256
# Spark sends Python 10,000 rows per Arrow batch, which is about 5 MB at this chunk size.
_CHUNK_BYTES = 512
_BUFFER_BYTES = 64 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``path`` and ``modified_at`` (GMT) of every file under ``root``.

    The driver lists only the top-level entries; executors traverse them recursively.
    """
    uri = StoragePath(spark, root).qualified()

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open_filesystem(uri)
        stack = [
            filesystem.get_file_info(path)
            for batch in batches
            for path in batch[0].to_pylist()
        ]
        if any(entry.type == fs.FileType.NotFound for entry in stack):
            raise FileNotFoundError(f"{uri} is not shared by all executors")
        while stack:
            entry = stack.pop()
            entries = (
                [entry]
                if entry.is_file
                else filesystem.get_file_info(fs.FileSelector(entry.path))
            )
            stack += [info for info in entries if info.type == fs.FileType.Directory]
            files = [info for info in entries if info.is_file]
            paths = pa.array(
                [file.path[len(base) + 1 :] for file in files], pa.string()
            )
            mtimes = pa.array(
                [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
            )
            yield pa.record_batch({"path": paths, "modified_at": mtimes})

    filesystem, base = _open_filesystem(uri)
    entries = [
        (entry.path,) for entry in filesystem.get_file_info(fs.FileSelector(base))
    ]
    entries_df = _repartition_files(create_small_df(spark, entries, "path string"))
    return checkpoint(
        entries_df.mapInArrow(
            list_recursively, "path string, modified_at timestamp_ntz"
        )
    )


def folder_date() -> Column:
    """Parse the first directory of a relative ``path`` as a date, or return null if invalid."""
    return regexp_extract("path", r"\A(\d{4}-\d\d-\d\d)/", 1).try_cast("date")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read the file at each relative ``path`` into a binary ``content`` column."""
    uri = StoragePath(files.sparkSession, root).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base}/{path}", compression=None
            ) as stream:
                return stream.read()

        filesystem, base = _open_filesystem(uri)
        for batch in batches:
            for indices in batched(range(len(batch)), _FILES_PER_BATCH):
                sub_batch = batch.slice(indices[0], len(indices))
                contents = pa.array(
                    map(read_bytes, sub_batch["path"].to_pylist()), pa.binary()
                )
                yield sub_batch.append_column("content", contents)

    return _repartition_files(files).mapInArrow(
        read_partition, f"{files.schema.toDDL()}, content binary"
    )


def write_files(
    files: DataFrame, root: str, format_path: Callable[..., str] = str
) -> int:
    """Write each ``content`` to its relative ``path`` and return the number of files written.

    Contents are streamed in chunks, so Python memory use is independent of file count and size.
    ``format_path`` converts each ``path`` value to a string inside the write task, because a
    separate UDF would double the number of Python workers.
    """
    output_dir = StoragePath(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, staging_path = _open_filesystem(staging_uri)
        if (
            filesystem.get_file_info(f"{staging_path}/probe").type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(f"{root} is not shared by all executors")
        create_dir = cache(filesystem.create_dir)
        rows = (row for batch in batches for row in zip(*batch.columns))
        file_count = 0
        for (_, path), chunks in groupby(rows, itemgetter(0, 1)):
            target = f"{posixpath.dirname(staging_path)}/{format_path(path.as_py())}"
            create_dir(posixpath.dirname(target))
            # Write to a temporary file first so that a failed task never leaves a partial target.
            temp_path = f"{staging_path}/{uuid4().hex}"
            stream = filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            )
            with stream:
                stream.writelines(chunk.as_py() for *_, chunk in chunks)
            filesystem.move(temp_path, target)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    with output_dir.staging() as staging_dir:
        staging_dir.publish_text("probe", "")
        staging_uri = staging_dir.qualified()
        return (
            _split_into_chunks(files)
            .mapInArrow(write_partition, "files long")
            .agg(F.sum("files"))
            .first()[0]
            or 0
        )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode each file into one or more consecutive ``(file, path, piece)`` chunk rows."""
    content = col("content")
    file_id = monotonically_increasing_id().alias("file")
    offsets = sequence(lit(1), greatest(length(content), lit(1)), lit(_CHUNK_BYTES))
    return (
        files.select(file_id, "path", content.cast("binary"))
        .withColumn("start", explode(offsets))
        .select(
            "file",
            "path",
            substring(content, col("start"), _CHUNK_BYTES).alias("piece"),
        )
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Fix the partition count so Spark does not coalesce these small but I/O-heavy rows by size."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def _open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

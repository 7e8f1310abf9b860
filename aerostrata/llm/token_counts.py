"""Count tokens per document in flat token files that have separators but no index."""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from aerostrata.sources.workspace import checkpoint

_BLOCK_SCHEMA = (
    "path string, first long, end long, is_last boolean, separators array<int>"
)


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list each token file's ``path`` and ``length`` in bytes without reading it."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(directory, recursiveFileLookup=True).select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start`` and ``n_tokens`` for each document in ``files``.

    Each file is an array of token ids of the given NumPy ``dtype``. ``separator`` ends a document
    and is not counted. Tasks scan blocks of ``block_tokens`` independently, using range reads on
    any filesystem PyArrow supports, so files can be of any size. A prefix scan over per-block
    summaries then gives each block its preceding document count and its first document's start.

    A document may span any number of blocks, and consecutive separators yield an empty document.
    Tokens after a file's last separator form a document with ``terminated`` set to false. Paths
    are deduplicated. Rows with a null ``path`` or ``length``, empty files and empty input produce
    no rows. Other columns and any bytes after the last complete token are ignored.
    """
    itemsize = np.dtype(dtype).itemsize
    if block_tokens < 1 or not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"Blocks must hold tokens, and the separator must fit {dtype}")

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                data = _read_range(
                    block["path"], block["first"] * itemsize, block["end"] * itemsize
                )
                offsets = np.flatnonzero(
                    np.frombuffer(data, dtype) == separator
                ).astype(np.int32)
                separators = pa.ListArray.from_arrays([0, len(offsets)], offsets)
                yield batch.slice(i, 1).append_column("separators", separators)

    n_tokens, start = col("tokens"), col("first")
    end = least(start + block_tokens, n_tokens)
    cores = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        cores, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    blocks = (
        files.groupBy("path")
        .agg(expr(f"max(length) div {itemsize}").alias("tokens"))
        .filter(isnotnull("path") & (n_tokens > 0))
        .withColumn("first", explode(sequence(lit(0), n_tokens - 1, lit(block_tokens))))
        .select("path", start, end.alias("end"), (end == n_tokens).alias("is_last"))
        # Rows are small but expensive to process, so stop Spark from coalescing partitions by size.
        .repartition(n_partitions, "path", "first")
    )
    return _merge_blocks(checkpoint(blocks.mapInArrow(find_separators, _BLOCK_SCHEMA)))


def _read_range(path: str, start: int, end: int) -> bytes:
    filesystem, file_path = FileSystem.from_uri(quote(path, safe="/:@"))
    with filesystem.open_input_file(file_path) as file:
        data = file.read_at(end - start, start)
    if len(data) != end - start:
        raise OSError(f"{path} is shorter than it was listed")
    return data


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    block_start = col("first")
    separators = col("separators")
    summaries = blocks.select(
        "path",
        "first",
        "end",
        "is_last",
        size(separators).alias("closed"),
        (block_start + try_element_at(separators, lit(-1)) + 1).alias("reopened"),
    )
    window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = summaries.withColumns(
        {
            "before": coalesce(F.sum("closed").over(window), lit(0)),
            "opened": coalesce(F.max("reopened").over(window), lit(0)),
        }
    )

    def build_doc(ordinal, start, end, terminated: bool):
        return struct(
            ordinal.alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            lit(terminated).alias("terminated"),
        )

    def build_terminated_doc(offset, i):
        start = coalesce(block_start + get(separators, i - 1) + 1, "opened")
        return build_doc(col("before") + i, start, block_start + offset, True)

    joined = blocks.join(
        cumulative.select("path", "first", "before", "opened"), ["path", "first"]
    )
    tail_start = coalesce("reopened", "opened")
    tail_doc = build_doc(col("before") + col("closed"), tail_start, col("end"), False)
    tail_blocks = cumulative.filter(col("is_last") & (tail_start < col("end")))
    return joined.select(
        "path", inline(transform(separators, build_terminated_doc))
    ).unionByName(tail_blocks.select("path", inline(array(tail_doc))))

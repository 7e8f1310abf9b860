"""A landing folder with one file per document: ``<root>/<ds>/<feed>/<city_name>.json``.

This is the exchange format for single-machine tools. Listing millions of files is slow on any
file system, so the jobs land data in a Parquet table, and a large folder is best read date by date.
This library escapes the names it writes, whereas other tools leave them unescaped.
"""

import re
import sys
from collections.abc import Iterable
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    try_element_at,
    url_decode,
    when,
)

from aerostrata.functions.clock import to_utc_ntz
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.plain_files import folder_date, read_files, write_files
from aerostrata.sources.tables import create_empty_df, make_schema

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_SCHEMA = make_schema(
    ds="date",
    feed="string",
    city_name="string",
    body="string",
    received_at="timestamp_ntz",
)

# Percent-encode characters unsafe in file system or Hadoop paths, and hidden-file prefixes.
_UNSAFE_PATTERN = r"[\x00-\x1f\x7f%/\\:]|^[._]"
_NON_ASCII_PATTERN = r"[^\x00-\x7f]"
# A name too long for one path segment continues in a subfolder; "%-" encodes the empty string.
_MAX_SEGMENT_BYTES = 240
_EMPTY_MARKER = "%-"
_CONTINUATION_MARKER = "%~/" + _EMPTY_MARKER


def write_json_folder(documents: DataFrame, root: str) -> int:
    """Write one file per document from the executors and return the document count.

    ``documents`` has one row per ``ds``, ``feed`` and ``city_name``, with a ``body`` column.
    """
    # A JVM that runs under a non-UTF-8 locale cannot list files with non-ASCII names.
    name_encoding = documents.sparkSession._jvm.System.getProperty("sun.jnu.encoding")
    unsafe_pattern = (
        _UNSAFE_PATTERN
        if name_encoding == "UTF-8"
        else f"{_UNSAFE_PATTERN}|{_NON_ASCII_PATTERN}"
    )

    def format_path(components: list[str]) -> str:
        day, feed, city = components
        return f"{day}/{_escape(feed, unsafe_pattern)}/{_escape(city, unsafe_pattern)}.json"

    path = array(col("ds").cast("string"), "feed", "city_name").alias("path")
    return write_files(
        documents.select(path, col("body").alias("content")), root, format_path
    )


def read_json_folder(
    spark: SparkSession, root: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the documents for ``dates`` (all by default) from files with escaped names.

    Date, feed and city are parsed from the path. Files that do not match the layout are skipped.
    """
    folder = StoragePath(spark, root)
    date_folders = {
        name for name in folder.names() if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    }
    if dates is not None:
        date_folders &= {str(day) for day in dates}
    if not date_folders:
        return create_empty_df(spark, DOCUMENTS_SCHEMA)
    files = spark.read.format("binaryFile").load(
        [(folder / name).uri for name in sorted(date_folders)],
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    segments = split(
        regexp_replace("path", rf"{_CONTINUATION_MARKER}|\.json\z", ""), "/"
    )
    day = try_element_at(segments, lit(-3)).try_cast("date")
    matches_layout = (
        size(segments) == len(folder.qualified().split("/")) + 3
    ) & day.isNotNull()
    return files.filter(matches_layout).select(
        day.alias("ds"),
        _unescape(element_at(segments, -2)).alias("feed"),
        _unescape(element_at(segments, -1)).alias("city_name"),
        col("content").cast("string").alias("body"),
        to_utc_ntz(col("modificationTime")).alias("received_at"),
    )


def parse_literal_paths(files: DataFrame) -> DataFrame:
    """Add ``ds``, ``feed`` and ``city_name`` columns parsed from unescaped file paths.

    ``ds`` is null for paths that do not match the layout.
    """
    path_pattern = r"(?s)\A[^/]*/([^/]+)/([^/]*)\.json\z"
    return files.withColumns(
        {
            "ds": when(col("path").rlike(path_pattern), folder_date()),
            "feed": regexp_extract("path", path_pattern, 1),
            "city_name": regexp_extract("path", path_pattern, 2),
        }
    )


def read_literal_documents(files: DataFrame, root: str) -> DataFrame:
    """Read the documents listed by ``parse_literal_paths``, skipping files with a null ``ds``."""
    documents = read_files(files.filter(isnotnull("ds")), root)
    body = col("content").cast("string")
    return documents.withColumns({"body": body, "received_at": col("modified_at")}).to(
        DOCUMENTS_SCHEMA
    )


def _escape(name: str, unsafe_pattern: str) -> str:
    escaped = re.sub(
        unsafe_pattern,
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
        name,
    )
    segments = []
    while escaped:
        segments.append(escaped.encode()[:_MAX_SEGMENT_BYTES].decode(errors="ignore"))
        escaped = escaped[len(segments[-1]) :]
    return _CONTINUATION_MARKER.join(segments) or _EMPTY_MARKER


def _unescape(segment: Column) -> Column:
    # Treat "+" and any "%" outside an escape sequence as literal; other tools write them unescaped.
    text = regexp_replace(segment, rf"\A{_EMPTY_MARKER}\z", "")
    text = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(regexp_replace(text, r"\+", "%2B"))

"""Readers for raw snapshots landed as one JSON file per series and run date."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, substr, unix_millis, when
from pyspark.sql.streaming import DataStreamReader

from serieslake.functions.addresses import extract_series_code, extract_run_date
from serieslake.functions.strict_json import parse_object
from serieslake.operators.relational import with_columns_evaluated_once
from serieslake.schemas import POINTS, FieldNames
from serieslake.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, Folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = "path string, modified_at timestamp, size bigint"
_LISTING_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "modified_at": pa.timestamp("us", "UTC"), "size": pa.int64()}
)


def read_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read files under ``landing_dir`` as relative ``path``, ``modified_at`` and ``content``.

    Spark skips zero-byte files. They indicate failed uploads, so they are added back explicitly.
    """
    files = _to_file_rows(
        _load_binary_files(spark.read, landing_dir), _prefix(spark, landing_dir)
    )
    return files.union(list_empty_files(spark, landing_dir))


def list_empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List zero-byte files as ``read_folder`` rows. Listing is distributed by series directory."""
    prefix = _prefix(spark, landing_dir)
    root_df = spark.range(1, numPartitions=1).select(lit("bronze").alias("path"))
    series_dirs = root_df.mapInArrow(
        partial(_list_folders, prefix, recursive=False), _LISTING_SCHEMA
    ).filter("size IS NULL")
    repartitioned_df = series_dirs.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    listing_df = repartitioned_df.mapInArrow(
        partial(_list_folders, prefix, recursive=True), _LISTING_SCHEMA
    )
    return listing_df.filter("size = 0").select(
        "path", "modified_at", lit("").alias("content")
    )


def stream_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream files as ``read_folder`` rows. Each path is read once; empty files are skipped."""
    files = _load_binary_files(
        spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS), landing_dir
    )
    return _to_file_rows(files, _prefix(spark, landing_dir))


def _list_folders(
    prefix: str, folders: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """List each directory ``path`` under ``prefix``. Subdirectories have a null size."""
    filesystem, root = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", prefix), safe=":/@")
    )
    root = root.rstrip("/") + "/"
    for path in (path for batch in folders for path in batch["path"].to_pylist()):
        selector = fs.FileSelector(
            root + path, allow_not_found=True, recursive=recursive
        )
        entries = filesystem.get_file_info(selector)
        rows = [(e.path.removeprefix(root), e.mtime, e.size) for e in entries]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _LISTING_ENTRY_TYPE))


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    return reader.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _prefix(spark: SparkSession, landing_dir: str) -> str:
    return Folder(spark, landing_dir).qualified().rstrip("/") + "/"


def _to_file_rows(files: DataFrame, prefix: str) -> DataFrame:
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )


def scan_files(files: DataFrame, field_names: FieldNames = FieldNames()) -> DataFrame:
    """Parse each file with a valid snapshot path into a row with ``status`` ``ok`` or ``corrupt``.

    The series and run date come from the path, regardless of content; other paths are ignored.
    A file is ``ok`` if it contains a well-formed JSON object with a points array. Corrupt files
    have a null source, point count and points, and never fail the read.
    """
    path = col("path")
    snapshot_files = with_columns_evaluated_once(
        files, series_code=extract_series_code(path), run_date=extract_run_date(path)
    )
    snapshot_files = snapshot_files.filter(col("run_date").isNotNull())
    parsed_df = with_columns_evaluated_once(
        snapshot_files, file=parse_object(col("content"), field_names.file_type)
    )
    payload = col("file")
    is_valid = payload[field_names.points].isNotNull()
    return parsed_df.select(
        "path",
        "modified_at",
        "series_code",
        "run_date",
        when(is_valid, "ok").otherwise("corrupt").alias("status"),
        when(is_valid, payload[field_names.source]).alias("source"),
        when(is_valid, payload[field_names.point_count]).alias("point_count"),
        payload[field_names.points].cast(POINTS).alias("points"),
    )


def files_to_snapshots(scanned_df: DataFrame) -> DataFrame:
    """Convert valid files to bronze snapshots. The ID is the mtime, so the last write wins."""
    return scanned_df.filter(col("status") == "ok").select(
        unix_millis("modified_at").alias("snapshot_id"),
        "series_code",
        "run_date",
        "source",
        "point_count",
        "points",
        col("modified_at").alias("landed_at"),
    )


def corrupt_files(scanned_df: DataFrame) -> DataFrame:
    """Return files that have a valid snapshot path but cannot be parsed as a snapshot."""
    corrupt_df = scanned_df.filter(col("status") == "corrupt")
    return corrupt_df.select("series_code", "run_date", "path", "modified_at")

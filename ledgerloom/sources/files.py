"""Read project directory trees and manually maintained spreadsheets as rows, and write rows out as files."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import sql_text
from ledgerloom.operators.columns import conform, union_all
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.schemas import get_schema_ddl
from ledgerloom.workspace import materialize_and_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A directory whose path contains one of these substrings is treated as build output or a cache.
BUILD_FOLDER_MARKERS = ("target", ".dbt")

FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"

MODEL_SUFFIXES = (".sql", ".yml", ".yaml")
ANY_SUFFIX = ("",)

_PATHS_PER_TASK = 1000


def exclude_build_folders(files_df: DataFrame) -> DataFrame:
    build_folder_pattern = (
        f"(?s)(?:{'|'.join(map(re.escape, BUILD_FOLDER_MARKERS))}).*/"
    )
    return files_df.filter(f"file_path NOT RLIKE {sql_text(build_folder_pattern)}")


def read_tree(
    spark: SparkSession, root: str, suffixes: tuple[str, ...] = MODEL_SUFFIXES
) -> DataFrame:
    """Recursively read files matching ``suffixes`` as a relative ``file_path`` and ``file_text`` (null if unreadable).

    Spark's built-in file sources skip empty files and names that start with an underscore, and
    projects contain both. Instead, tasks list the tree breadth-first and then read the files.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"no project at {root}")
    parallelism = spark.sparkContext.defaultParallelism
    folders_df = spark.sql("SELECT '' AS file_path")
    pending_count = 1
    path_dfs = []
    while pending_count:
        repartitioned_df = folders_df.repartition(
            min(pending_count, max(parallelism, pending_count // _PATHS_PER_TASK))
        )
        listing_df = repartitioned_df.mapInArrow(
            partial(_list_folders, folder.uri, suffixes),
            "file_path string, is_folder boolean",
        )
        entries_df, pending_count = materialize_and_count(listing_df, "is_folder")
        folders_df = entries_df.filter("is_folder").select("file_path")
        path_dfs.append(entries_df.filter("NOT is_folder").select("file_path"))
    paths_df = union_all(path_dfs)
    repartitioned_df = paths_df.repartition(
        max(parallelism, paths_df.count() // _PATHS_PER_TASK)
    )
    return repartitioned_df.mapInArrow(
        partial(_read_files, folder.uri), get_schema_ddl("project_files")
    )


def read_text(spark: SparkSession, path: str | Path) -> str:
    """Read a small config file: locally if given a ``Path``, otherwise through Spark's Hadoop file system."""
    if isinstance(path, Path):
        return path.read_bytes().decode()
    parent, separator, name = path.rpartition("/")
    folder = Folder(spark, f"{parent}{separator}.")
    if not folder.exists(name):
        raise FileNotFoundError(f"no file at {path}")
    return folder.read_note(name)


def create_project_files_df(
    spark: SparkSession, contents_by_path: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with the ``project_files`` schema from a small mapping of file path to content."""
    return spark.createDataFrame(
        pa.table(
            {
                "file_path": list(contents_by_path),
                "file_text": list(contents_by_path.values()),
            }
        )
    )


def read_sheet(spark: SparkSession, path: str, sheet_name: str) -> DataFrame:
    """Read a spreadsheet exported as CSV with a header and conform it to the ``sheet_rows`` schema.

    ``row_id`` follows file order. The headers ``database`` and ``schema`` are accepted as aliases.
    """
    raw_df = spark.read.csv(str(path), header=True, multiLine=True, escape='"')
    renamed_df = raw_df.withColumnsRenamed(
        {"database": "database_name", "schema": "schema_name"}
    )
    indexed_df = renamed_df.withColumns(
        {"row_id": F.monotonically_increasing_id() + 1, "sheet": F.lit(sheet_name)}
    )
    return conform(indexed_df, StructType.fromDDL(get_schema_ddl("sheet_rows")))


def write_tree(pieces: DataFrame, root: str, order: Sequence[str] = ()) -> int:
    """Write one file per ``file_path`` under a new directory, concatenating its ``text`` sorted by ``order``.

    Sorting and concatenating adjacent fragments into chunks is distributed across all tasks. One task
    per file then streams the chunks out, so a file may be larger than memory. Task retries are
    idempotent. Returns the number of files written.
    """
    folder = Folder(pieces.sparkSession, root)
    if folder.names():
        raise FileExistsError(f"{root} is not empty")
    folder.create()
    # Paths come from data, so escape ".." segments to prevent path traversal.
    sanitized_path = F.regexp_replace(
        "file_path", r"(?<![^/\\])\.\.(?![^/\\])", "%2E%2E"
    )
    chunks_df = pieces.withColumn("file_path", sanitized_path)
    chunks_df = (
        concat_sorted_fragments(chunks_df, order)
        if order
        else chunks_df.withColumn("place", F.lit(0))
    )
    sorted_df = (
        chunks_df.repartition("file_path")
        .sortWithinPartitions("file_path", "place")
        .select("file_path", "text")
    )
    counts_df = sorted_df.mapInArrow(partial(_write_files, folder.uri), "files long")
    return counts_df.agg(F.sum("files")).first()[0] or 0


def concat_sorted_fragments(pieces: DataFrame, order: Sequence[str]) -> DataFrame:
    """Concatenate each file's consecutive fragments into ``text`` chunks, with ``place`` as their sort key."""
    sorted_df = pieces.repartitionByRange("file_path", *order).sortWithinPartitions(
        "file_path", *order
    )
    indexed_df = sorted_df.select(
        "file_path", F.monotonically_increasing_id().alias("place"), "text"
    )
    return indexed_df.mapInArrow(
        _concat_fragments, "file_path string, place long, text string"
    )


def _concat_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), "")
        yield pa.record_batch(
            {
                "file_path": runs.values,
                "place": batch["place"].take(offsets[:-1]),
                "text": chunks,
            }
        )


def _list_folders(
    root_uri: str, suffixes: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(root_uri)
    for batch in batches:
        is_folder_by_path = {
            posixpath.join(folder, entry.base_name): not entry.is_file
            for folder in batch["file_path"].to_pylist()
            for entry in file_system.get_file_info(
                FileSelector(posixpath.join(root, folder))
            )
            if entry.type == FileType.Directory
            or entry.is_file
            and entry.base_name.lower().endswith(suffixes)
        }
        if is_folder_by_path:
            yield pa.record_batch(
                {
                    "file_path": list(is_folder_by_path),
                    "is_folder": list(is_folder_by_path.values()),
                }
            )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, since Python tasks cannot use the Hadoop API."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _read_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(root_uri)

    def read_file_text(file_path: str) -> str | None:
        try:
            with file_system.open_input_stream(f"{root}/{file_path}") as stream:
                return stream.read().decode()
        except (FileNotFoundError, PermissionError, UnicodeDecodeError):
            return None

    for batch in batches:
        contents = [
            read_file_text(file_path) for file_path in batch["file_path"].to_pylist()
        ]
        yield batch.append_column("file_text", pa.array(contents, pa.string()))


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(root_uri)
    chunks = (
        (path.as_py(), text.as_py())
        for batch in batches
        for path, text in zip(*batch.columns)
    )
    files_written = 0
    for file_path, file_chunks in groupby(chunks, key=itemgetter(0)):
        target_path = posixpath.normpath(f"{root}/{file_path}")
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            for _, text in file_chunks:
                stream.write(text.encode())
        file_system.move(temp_path, target_path)
        files_written += 1
    yield pa.record_batch({"files": [files_written]})

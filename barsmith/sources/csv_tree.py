"""Read and write a tree of downloaded files, ``ROOT/EXCHANGE/csv/TICKER.csv``, as ``path`` and ``content`` columns.

Paths are relative to the root. Content is null for files that cannot be read as UTF-8 text.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote as url_quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from barsmith.settings import preferring, task_count
from barsmith.sources import files
from barsmith.sources.tables import file_stream_reader, create_local_dataframe

_FILE_SCHEMA = "path STRING, content STRING"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_READ_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "true",
}
# Spark treats names with a leading dot or underscore as metadata, and Hadoop cannot open names containing a colon.
# Both occur in ticker symbols.
_HAS_HIDDEN_NAME = "substring_index(path, '/', -1) RLIKE '^[._]|:'"
_LISTING_BATCH_SIZE = 1000
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def scan_csv_tree(
    spark: SparkSession, root: str, exchanges: Sequence[str]
) -> DataFrame:
    """Read the CSV files with Spark's file source, skipping missing exchange directories.

    The file source ignores empty files, hidden files and files that fail to open; ``list_csv_tree`` includes them.
    """
    root = files.qualify_path(spark, root)
    folders = (files.join(root, exchange, "csv") for exchange in exchanges)
    existing_folders = [
        files.escape_glob(folder) for folder in folders if files.exists(spark, folder)
    ]
    if not existing_folders:
        return create_local_dataframe(spark, [], _FILE_SCHEMA)
    return _with_relative_paths(
        spark.read.format("binaryFile").options(**_READ_OPTIONS).load(existing_folders),
        root,
    )


def stream_csv_tree(
    spark: SparkSession,
    root: str,
    exchanges: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``scan_csv_tree``. Exchange directories may be created after the stream starts."""
    root = files.qualify_path(spark, root)
    reader = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_READ_OPTIONS)
    )
    exchange_glob = "{" + ",".join(map(files.escape_glob, exchanges)) + "}"
    return _with_relative_paths(
        reader.load(files.join(files.escape_glob(root), exchange_glob, "csv")), root
    )


def list_csv_tree(
    spark: SparkSession, root: str, exchanges: Sequence[str]
) -> DataFrame:
    """List the ``path``, ``size`` and ``modified`` time of every ``.csv`` file, using one task per exchange."""
    root = files.qualify_path(spark, root)
    exchanges = list(exchanges)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _open_filesystem(root)
        for index in (
            index for batch in batches for index in batch.column("id").to_pylist()
        ):
            folder = f"{exchanges[index]}/csv"
            entries = filesystem.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            csv_files = [
                {
                    "path": f"{folder}/{entry.base_name}",
                    "size": entry.size,
                    "modified": entry.mtime_ns or 0,
                }
                for entry in entries
                if entry.is_file and entry.base_name.endswith(".csv")
            ]
            yield from pa.Table.from_pylist(csv_files).to_batches(_LISTING_BATCH_SIZE)

    exchange_indices_df = spark.range(len(exchanges), numPartitions=len(exchanges))
    return exchange_indices_df.mapInArrow(
        list_files, "path STRING, size BIGINT, modified BIGINT"
    )


def fingerprint_tree(spark: SparkSession, root: str, exchanges: Sequence[str]) -> str:
    """Return a fingerprint that changes whenever a file in the tree is added, removed or modified."""
    listing_df = list_csv_tree(spark, root, exchanges)
    count, digest = listing_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, size, modified))"
    ).first()
    return f"{files.qualify_path(spark, root)} ({count} files, {digest})"


def read_hidden_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` and ``content`` of listed files that Spark's file source skips because of their names."""
    root = files.qualify_path(listing_df.sparkSession, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _open_filesystem(root)
        for path in (
            path for batch in batches for path in batch.column("path").to_pylist()
        ):
            try:
                with filesystem.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    content = stream.read().decode()
            except (OSError, UnicodeDecodeError):
                content = None
            yield pa.record_batch(
                {"path": [path], "content": pa.array([content], pa.string())}
            )

    hidden_df = listing_df.filter(_HAS_HIDDEN_NAME).select("path")
    return hidden_df.repartition(
        task_count(listing_df.sparkSession), "path"
    ).mapInArrow(read_files, _FILE_SCHEMA)


def write_file_tree(files_df: DataFrame, root: str) -> str:
    """Write each ``path`` and ``content`` row as a file under ``root``, and return ``root``.

    Null content produces an empty file. Paths that would escape the root are skipped. Tasks write complete files
    with deterministic names, so task retries are idempotent.
    """
    spark = files_df.sparkSession
    root_uri = files.qualify_path(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _open_filesystem(root_uri)
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch.column("path").to_pylist()]
            for folder in set(map(posixpath.dirname, paths)):
                filesystem.create_dir(folder)
            for path, content in zip(paths, batch.column("content")):
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer() or b"")
            yield pa.record_batch({"files": [len(paths)]})

    valid_df = files_df.filter(r"NOT path RLIKE r'(\A|/)\.{0,2}(/|\z)'").select(
        "path", "content"
    )
    write_counts_df = valid_df.repartition(task_count(spark), "path").mapInArrow(
        write_files, "files BIGINT"
    )
    with preferring(spark, _SMALL_ARROW_BATCH_CONF):
        write_counts_df.write.format("noop").mode("append").save()
    return root


def _with_relative_paths(files_df: DataFrame, root: str) -> DataFrame:
    return files_df.selectExpr(
        f"substr(path, {len(root.rstrip('/')) + 2}) AS path",
        "try_validate_utf8(string(content)) AS content",
    ).filter(f"NOT {_HAS_HIDDEN_NAME}")


def _open_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use on executors."""
    return arrow_fs.FileSystem.from_uri(
        url_quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@")
    )

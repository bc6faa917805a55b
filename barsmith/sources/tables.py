"""Parquet readers and writers for input tables and pipeline stage outputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from barsmith.schemas import MEASURES, TABLES
from barsmith.settings import SHUFFLE_CLEANUP_CONF, preferring
from barsmith.sources import files

# If a dictionary exceeds its page size, Parquet falls back to plain encoding and writes every window step in full.
_WINDOWS_PER_ROW_GROUP = 50_000
# Tickers share a calendar, prices move in ticks and volumes in lots, so these values repeat.
_DICTIONARY_ENCODED_COLUMNS = ("date", *MEASURES, "volume_delta")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_stage(spark, table_path(data_dir, name), TABLES[name])


def read_stage(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, using its stored schema unless one is provided."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes new files oldest first, including those with old modification times."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema."""
    # The file source treats a plain path as a directory. A glob matching only this path also works for a file.
    parent, _, name = files.escape_glob(files.qualify_path(spark, path)).rpartition("/")
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}/{{{name}}}")
    )


def write_stage(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str = "snappy"
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    writer = df.write.options(
        compression=codec,
        partitionOverwriteMode="static",
        **_get_encoding_options(df.schema),
    )
    with preferring(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_stage(df.sparkSession, path, df.schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
    return files.exists(spark, files.join(path, "_SUCCESS"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame held in the JVM from local rows, such as statistics or model weights."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _get_encoding_options(schema: StructType) -> dict[str, str]:
    """Return Parquet options that enable dictionary encoding only for columns with repeated values.

    Attempting it on indicator columns costs a third of the write time.
    """
    options = {"parquet.enable.dictionary": "false"}
    for field in schema:
        if (
            isinstance(field.dataType, StringType)
            or field.name in _DICTIONARY_ENCODED_COLUMNS
        ):
            options[f"parquet.enable.dictionary#{field.name}"] = "true"
        elif field.dataType.simpleString() == "array<binary>":
            # Each packed time step appears in many windows. A dictionary sized for the row group stores it only once.
            options[f"parquet.enable.dictionary#{field.name}.list.element"] = "true"
            options[f"parquet.column.statistics.enabled#{field.name}.list.element"] = (
                "false"
            )
            options["parquet.dictionary.page.size"] = str(32 << 20)
            options["parquet.block.row.count.limit"] = str(_WINDOWS_PER_ROW_GROUP)
            # With one page per row group, dictionary indices are byte-aligned (two bytes each), so the codec can
            # compress the overlap between windows.
            options["parquet.page.row.count.limit"] = str(_WINDOWS_PER_ROW_GROUP)
            options["parquet.page.size"] = str(160 << 20)
    return options

"""Reading the delivered tables.

Each raw input is kept as a Parquet table named after its dataset inside one
data folder (``<folder>/<name>.parquet``). Reads stay lazy so that Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of new files.

    The table may be a single Parquet file or a folder of them; a one-character
    glob lets the file source watch either form.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)

"""Plain Parquet tables, always read with an explicit schema."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.session import new_scratch_path
from txrisk.sources import files

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory. Schema columns missing from the files are null."""
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest file first."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.options(**options).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table that can be rebuilt from its inputs, and return the reloaded table.

    To prevent data loss from a wrong path, raise if it holds anything but one plain table or is an input of ``df``.
    """
    existing_files = files.list_names(df.sparkSession, path)
    if not all(name.startswith("part-") for name in existing_files):
        raise ValueError(
            f"{path} holds something other than a plain table, so it is not replaced."
        )
    if existing_files and any(
        input_file.endswith(f"/{existing_files[0]}") for input_file in df.inputFiles()
    ):
        raise ValueError(f"{path} cannot be replaced by rows that are read from it.")
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, where it is kept until the application exits.

    Unlike a checkpoint, the copy is stored as Parquet, so later reads benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path)
    files.delete_temp_path(df.sparkSession, path, at_exit=True)
    return read_table(df.sparkSession, path, df.schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few records (e.g. a model or run summary) without Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)

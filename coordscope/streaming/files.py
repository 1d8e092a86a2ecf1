"""Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coordscope import artifacts


def read_files(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files of a folder, or a single file."""
    if artifacts.is_file(spark, source):
        # A single file is given to the file source as a glob that matches only that file.
        source = source[:-1] + "[" + source[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

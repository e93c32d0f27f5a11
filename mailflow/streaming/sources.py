"""Streaming file sources with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mailflow.schemas import DAILY_SCHEMA, LANDING_SCHEMA, REQUESTS_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream; a single file is streamed through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, path, LANDING_SCHEMA, max_files)


def requests_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, path, REQUESTS_SCHEMA, max_files)


def daily_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, path, DAILY_SCHEMA, max_files)

"""Intermediate tables of the text jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from mailflow.sources.workspace import new_work_dir

#: Folders of the tables that this process wrote and has not removed.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor repeats only its own part of them.
    What the write shuffled is of no use after it and leaves the executors' disks at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def removed(*tables: DataFrame) -> None:
    """Remove the files of tables that came from `written` and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

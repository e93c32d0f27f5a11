"""Output folders for jobs that write tables.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder,
so every executor and a restarted driver see the same files. Only a
local-mode session without that setting gets a fresh temporary folder, set
as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster "
                "or pass an explicit output path"
            )
        folder = tempfile.mkdtemp(prefix="mailflow-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder, for one run of job ``name``."""
    return f"{shared_dir(spark)}/mailflow/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once and read it back.

    What several later steps read is then computed once, and a lost executor
    doesn't repeat it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system Spark knows."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def append_new(rows: DataFrame, path: str, day: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet, one folder per ``day``.

    Only the days of ``rows`` are looked at. A repeated or resumed run
    therefore adds what is missing and nothing twice.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        days = [r[0] for r in rows.select(day).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col(day).isin(days) | F.col(day).isNull())
        rows = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").partitionBy(day).parquet(path)

"""Where jobs keep their own files: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

#: Intermediate tables that this process has written, deleted when it ends.
_written: list[tuple[SparkSession, str]] = []


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and ``path`` as it takes it."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs need it to be set."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if not root:
        raise ValueError(f"{CHECKPOINT_DIR} must name a folder every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{shared_root(spark)}/ledgerlens/{purpose}-{uuid.uuid4().hex}"


def passing_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path whose files are deleted when the process ends."""
    path = fresh_folder(spark, purpose)
    if not _written:
        atexit.register(delete_intermediate)
    _written.append((spark, path))
    return path


def materialised(df: DataFrame, purpose: str = "materialised") -> DataFrame:
    """Write ``df`` once as parquet in a new folder under the shared root and read it back.

    Used where a costly input (such as parsed CSV text or the vendor-day aggregate)
    feeds many branches of one plan: it is computed in a single job, later plans
    start from the written files, and losing an executor never sends them back to
    the raw scan. The files stay readable until the process ends, and go with it.
    """
    spark = df.sparkSession
    path = passing_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def delete_intermediate() -> None:
    """Delete the intermediate tables that this process wrote; results built on them can no longer be read."""
    while _written:
        spark, path = _written.pop()
        try:
            fs, hadoop_path = file_system(spark, path)
            fs.delete(hadoop_path, True)
        except Exception:  # the JVM has gone first, and nothing can be deleted any more
            _written.clear()

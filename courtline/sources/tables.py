"""Reading and writing stage tables.

Inputs are read with their declared schema. Outputs are written as Parquet and read back,
so a caller gets a DataFrame whose lineage starts at the written files: a lost executor
re-reads the table instead of recomputing every upstream stage.
"""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table under `root`, read with its declared schema when one is known."""
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(root, name))


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and return the table as written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage outputs, checkpoints and stream state.

    The cluster names it in `spark.checkpoint.dir`; the same folder is then used for
    `DataFrame.checkpoint()`. Only when the session has none (a local test session, say)
    does this fall back to a folder under the session's warehouse directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    fallback = posixpath.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"),
                              "_courtline_work")
    sc.setCheckpointDir(fallback)
    return fallback


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(work_dir(spark), "courtline", *parts)


def job_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Where jobs over the input tables under `root` put their outputs: every input has a
    folder of its own, so a run over other data leaves these tables alone."""
    name = re.sub(r"[^A-Za-z0-9.]+", "-", posixpath.basename(root.rstrip("/")))
    return output_path(spark, f"{name}-{zlib.crc32(root.rstrip('/').encode()):08x}", *parts)


class Scratch:
    """Tables that are needed only while a job runs. They are written to a new shared folder,
    which is deleted at the end of the `with` block; results must not read from it later."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = output_path(spark, "scratch", uuid.uuid4().hex)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

"""Tables that streams append to: one folder of Parquet files for each micro-batch.

A batch writes the folder named after its id, so a batch replayed after a failure replaces what it
wrote before, and nothing else changes. Readers take the newest row of each key. What counts as newest
is up to the data, not to the order of arrival, so late rows can't undo newer ones.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline import schemas
from courtline.sources.tables import output_path, table_path

# Layout of stream state and tables; part of every stream folder's name, so a changed
# layout starts fresh instead of resuming state written in an older shape.
STATE_LAYOUT = "6"


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(table_dir, f"batch={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows with their `batch`, or those of batches before `before`; none if nothing was written yet."""
    with_batch = StructType([*schema.fields]).add("batch", "long")
    try:
        rows = spark.read.schema(with_batch).parquet(table_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_batch)
    return rows if before is None else rows.filter(F.col("batch") < before)


def newest(rows: DataFrame, keys: list[str], order: list[str] = []) -> DataFrame:
    """The last row of each key by `order`, then by batch. No batch holds a key twice. Only
    keys and order are aggregated; the other columns, whole pages for one, are not sorted."""
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order, "batch")).alias("last")).select(*keys, "last.batch")
    return rows.join(last, [*keys, "batch"], "left_semi").select(*rows.columns)


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and table folder of one stream over one source folder."""
    tag = hashlib.sha1(f"{STATE_LAYOUT}:{source}".encode()).hexdigest()[:12]
    return output_path(spark, "streams", name, tag)


def read_site_pages_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                           source_path: str | None = None) -> DataFrame:
    """site_pages as a stream of Parquet files, with the declared schema.

    `source_path` is a folder whose files all belong to the table (new files arrive
    there). Without it the table under `root` is read, be it a folder of part files or one
    file.
    """
    reader = spark.readStream.schema(schemas.SITE_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_path:
        return reader.parquet(source_path)
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "site_pages"))
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return reader.parquet(table_path(root, "site_pages"))
    return reader.option("pathGlobFilter", "site_pages*.parquet").parquet(root)


def run_to_end(writer, checkpoint: str) -> int | None:
    """Processes everything available now, then stops; resumes from `checkpoint`. Returns the
    last batch's id, or None if nothing was new."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress["batchId"] if query.lastProgress else None

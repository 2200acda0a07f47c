"""Shared streaming plumbing: sources, exactly-once batch sinks, run-to-end.

Every job writes each micro-batch's output under ``<root>/batch_id=<id>``
with overwrite.  A restarted query re-runs an unfinished batch with the
same id and the same input, so the rewrite replaces the partial output:
each batch lands exactly once.  Stateful de-duplication and panes live in
the query's checkpoint.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyloom.sources.paths import stream_source_path

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table (file, folder or glob) as a stream of new files.

    The schema is taken from the existing files once, at start; the stream
    then picks up each new file as it lands.
    """
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(stream_source_path(path))
    return df.select(*columns) if columns else df


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output idempotently under ``root/batch_id=<id>``."""
    target = os.path.join(root, f"{BATCH_COLUMN}={batch_id}")
    if fmt == "text":
        df.write.mode("overwrite").text(target)
    else:
        df.write.mode("overwrite").parquet(target)


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Everything landed under ``root`` so far (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input.

    A failed query raises.  So does one still running at the limit, if there
    is one: it is stopped, and what it has written is incomplete.
    """
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if timeout_seconds and not finished:
        query.stop()
        raise TimeoutError(f"streaming query still running after {timeout_seconds} seconds")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None,
          output_mode: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint and trigger."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

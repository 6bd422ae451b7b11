"""Structured Streaming over folders of Parquet files.

A landing folder grows by whole files.  The file source remembers in its checkpoint
which files it has taken, so a run with ``availableNow`` takes every file present and
not yet taken, then stops by itself; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_parquet_files(
    spark: SparkSession, landing: str, schema: T.StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet files of ``landing`` (and its subfolders) as a stream of rows.

    A streaming source needs its schema up front; it is not inferred per run.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def append_to_parquet(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, take everything available, and wait for it.

    The sink keeps a commit log in ``_spark_metadata``; batch readers of the folder see
    committed files only, so each streamed row is read back exactly once even when a run
    is retried.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query

"""Incremental ingest and change streams on Structured Streaming."""
from strata.streaming.files import append_to_parquet, stream_parquet_files

__all__ = [
    "append_to_parquet",
    "stream_parquet_files",
]

"""Table I/O: scans, sinks, catalog registration and landing-schema rescue."""

from strata.sources.rescue import RESCUED, fit_to_schema, widen_schema
from strata.sources.tables import (
    Lakehouse,
    create_or_upsert,
    merge_partitions,
    overwrite_folder,
    publish,
    publish_partitions,
    read_parquet,
    read_path,
    read_table,
    register_external,
    save_as_table,
    table_exists,
    table_location,
)

__all__ = [
    "RESCUED",
    "fit_to_schema",
    "widen_schema",
    "Lakehouse",
    "create_or_upsert",
    "merge_partitions",
    "overwrite_folder",
    "publish",
    "publish_partitions",
    "read_parquet",
    "read_path",
    "read_table",
    "register_external",
    "save_as_table",
    "table_exists",
    "table_location",
]

"""Reading, writing and registering tables.

Tables are Parquet folders with a name in the session catalog.  A rewrite never
overwrites a folder that the same plan reads: the new contents go to a fresh version
folder, and only once they are complete is the catalog entry repointed to it, so a
failed run leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.merge import check_unique_keys, key_condition, merge_upsert
from strata.session import ensure_checkpoint_dir

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """Where a lakehouse keeps its layers: a root folder and a catalog namespace.

    ``namespace`` prefixes the layer databases (``bronze`` becomes
    ``<namespace>bronze``) so separate lakehouses can share one session.
    """

    root: str
    namespace: str = ""

    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def state(self, name: str) -> str:
        """Folder for a job's checkpoints and remembered schemas."""
        return f"{self.root}/_state/{name}"

    def landing(self, dataset: str) -> str:
        return f"{self.root}/landing/{dataset}"

    def create_layers(self, spark: SparkSession, layers: Sequence[str] = LAYERS) -> None:
        for layer in layers:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/_catalog/{layer}'"
            )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Batch-read Parquet; without a schema the files' own schema is used."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table's current contents by folder path."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by catalog name; an unknown name is an error, not an empty result."""
    return spark.read.table(name)


def overwrite_folder(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a folder's whole contents with ``df``.

    ``df`` must not read from ``path`` itself; use :func:`publish` for rewrites of a
    table from its own contents.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Give existing files a catalog name; repeating it is harmless."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")


def save_as_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` and register it as ``name`` in one step."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)


def record_failures(spark: SparkSession, failures: Mapping[str, int], name: str, path: str) -> None:
    """Add one run's rejected rows per quality rule to table ``name``: ``run, rule, failed_rows``."""
    run = uuid.uuid4().hex[:16]
    rows = [(run, rule, n) for rule, n in failures.items()]
    spark.createDataFrame(rows, "run string, rule string, failed_rows long").coalesce(1).write.mode("append").parquet(path)
    register_external(spark, name, path)
    spark.catalog.refreshTable(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table currently points to."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def new_version_path(base: str) -> str:
    return f"{base}/v-{uuid.uuid4().hex[:16]}"


def widen_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that catalog table ``name`` does not have yet."""
    known = {f.name.lower() for f in read_table(spark, name).schema.fields}
    added = [f for f in schema.fields if f.name.lower() not in known]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")


def publish(spark: SparkSession, df: DataFrame, name: str, base: str) -> str:
    """Write ``df`` as the next version of table ``name`` kept under folder ``base``.

    The new version is written completely first; then the table is created or
    repointed to it.  ``df`` may read the table's current version, which stays intact.
    Older versions remain on storage for readers still using them.
    """
    path = new_version_path(base)
    df.write.mode("errorifexists").parquet(path)
    if table_exists(spark, name):
        widen_table(spark, name, df.schema)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        register_external(spark, name, path)
    return path


# --- partitioned tables ---------------------------------------------------------------
#
# A partitioned table keeps each partition's location in the catalog.  A rewrite writes
# the new contents of the partitions it touches as one new version folder, then repoints
# each touched partition to it -- or unregisters a partition left without rows.  Untouched
# partitions are neither read nor written, and no file is deleted.  Partition values are
# integers (or NULL), e.g. an order year.


def _partition_spec(column: str, value: int | None) -> str:
    return f"`{column}`=NULL" if value is None else f"`{column}`={int(value)}"


def _partition_folder(version: str, column: str, value: int | None) -> str:
    return f"{version}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else int(value)}"


def registered_partitions(spark: SparkSession, name: str) -> set[int | None]:
    """The partition values a partitioned table currently has."""
    values: set[int | None] = set()
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        raw = row[0].split("=", 1)[1]
        values.add(None if raw == "__HIVE_DEFAULT_PARTITION__" else int(raw))
    return values


def _written_partitions(spark: SparkSession, schema: T.StructType, version: str, column: str) -> set[int | None]:
    """Partition values that received files in a write, from the file listing alone."""
    values: set[int | None] = set()
    marker = f"/{column}="
    for path in spark.read.schema(schema).parquet(version).inputFiles():
        raw = path[path.rindex(marker) + len(marker) :].split("/", 1)[0]
        values.add(None if raw == "__HIVE_DEFAULT_PARTITION__" else int(raw))
    return values


def create_partitioned(spark: SparkSession, name: str, base: str, schema: T.StructType, column: str) -> None:
    """Register an empty external Parquet table partitioned by ``column`` (placed last)."""
    fields = [f for f in schema.fields if f.name != column] + [schema[column]]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{base}'")


def publish_partitions(
    spark: SparkSession, rows: DataFrame, name: str, base: str, column: str, touched: set[int | None] | None = None
) -> str:
    """Make ``rows`` the complete contents of the ``touched`` partitions of table ``name``.

    ``rows`` may read the table's current partitions: the new version is written in full
    first, and only then are the touched partitions repointed, added or unregistered.
    ``touched`` defaults to the partitions present in ``rows``.
    """
    version = new_version_path(base)
    rows.write.mode("errorifexists").partitionBy(column).parquet(version)
    written = _written_partitions(spark, rows.schema, version, column)
    current = registered_partitions(spark, name)
    for value in (touched or set()) | written:
        spec = _partition_spec(column, value)
        if value in written:
            folder = _partition_folder(version, column, value)
            if value in current:
                spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}'")
            else:
                spark.sql(f"ALTER TABLE {name} ADD PARTITION ({spec}) LOCATION '{folder}'")
        elif value in current:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({spec})")
    spark.catalog.refreshTable(name)
    return version


def merge_partitions(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    base: str,
    keys: Sequence[str],
    column: str,
    null_safe: bool = False,
    check_keys: bool = True,
) -> str:
    """Create or merge into a table partitioned by ``column``, rewriting only touched partitions.

    The touched partitions are those the source rows fall in plus those holding rows
    whose key the source replaces (a key may move between partitions).  Finding the
    latter reads only the key and partition columns of the table; the rewrite reads and
    writes only the touched partitions.
    """
    ensure_checkpoint_dir(spark)
    # The source feeds several passes below; materialise it once so all see the same rows.
    source = source.checkpoint(eager=True)
    if not table_exists(spark, name):
        create_partitioned(spark, name, base, source.schema, column)
        return publish_partitions(spark, source, name, base, column)
    if check_keys:
        check_unique_keys(source, keys)
    widen_table(spark, name, source.schema)
    target = read_table(spark, name)
    src_keys = source.select(*keys)
    holding = target.select(*keys, column).join(src_keys, key_condition(target, src_keys, keys, null_safe), "left_semi")
    touched = {r[0] for r in source.select(column).union(holding.select(column)).distinct().collect()}
    present = [v for v in touched if v is not None]
    in_touched = F.col(column).isin(present) if present else F.lit(False)
    if None in touched:
        in_touched = in_touched | F.col(column).isNull()
    existing = target.where(in_touched)
    merged = merge_upsert(existing, source, keys, null_safe=null_safe, check_keys=False)
    return publish_partitions(spark, merged, name, base, column, touched)


def create_or_upsert(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    base: str,
    keys: Sequence[str],
    null_safe: bool = False,
    check_keys: bool = True,
) -> str:
    """Create table ``name`` from ``rows`` on the first load, merge into it afterwards.

    Only whether the table exists decides the path; there is no first-load flag.  A
    merge replaces matched rows whole, inserts new ones and keeps the others; its
    source keys must be unique; ``check_keys=False`` skips that check for sources that
    are unique by construction (deduplicated on ``keys``).
    """
    if table_exists(spark, name):
        merged = merge_upsert(read_table(spark, name), rows, keys, null_safe=null_safe, check_keys=check_keys)
        return publish(spark, merged, name, base)
    return publish(spark, rows, name, base)

"""Keyed tables that grow by what changes: a base and change sets, merged when read.

Every load writes only its new and replaced rows, as one partition of a Parquet table, and then swaps the
table's catalog view for one that includes it.  The swap is a single catalog operation: a reader sees all
rows of a load or none, a load that breaks off leaves the table as it was, and a read that has begun keeps
its files.  When the change sets hold twice as many rows as the base, the next load folds everything into a new
base; a load therefore costs, on average, in proportion to its own rows.

Stored rows are bucketed by key.  Spark merges the sets, groups by key, and joins on equal keys bucket by bucket,
so stored rows do not cross the network however often they are read.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import widen_table

BUCKET, LOAD, SET = "_bucket", "_load", "_set"
_PROPERTY = "strata.state"
#: With more change sets than this, the newest ones of similar size are combined.
MOST_SETS = 24
#: Rows of a large first load that share a bucket.  One task sorts a bucket, so this bounds its memory.
ROWS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class ChangeSet:
    """One load's rows: the name of their partition, and their number."""

    name: str
    rows: int


@dataclass(frozen=True)
class TableState:
    """What a keyed table consists of at one moment; earlier states stay readable."""

    columns: tuple[tuple[str, str], ...] = ()
    sets: tuple[ChangeSet, ...] = ()
    #: Name of the last load that said who it was, so that a repeated one is recognised.
    load: str | None = None
    #: Number of the last load.
    number: int = 0
    #: Rows written to storage so far, by loads and by folding.
    written: int = 0
    #: Buckets that the stored rows are dealt to; fixed by the first load.
    dealt: int = 0

    def dump(self) -> str:
        sets = [(s.name, s.rows) for s in self.sets]
        return json.dumps([self.columns, sets, self.load, self.number, self.written, self.dealt], separators=(",", ":"))

    @staticmethod
    def parse(text: str) -> TableState:
        columns, sets, *others = json.loads(text)
        return TableState(tuple(map(tuple, columns)), tuple(ChangeSet(*s) for s in sets), *others)


def _quoted(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}`" for n in names)


def newest_of_similar_size(rows: Sequence[int]) -> int:
    """How many of the newest change sets to combine: back to the first that is over twice as large as all after it."""
    total, count = 0, 0
    for size in reversed(rows):
        if size > 2 * total and count:
            break
        total, count = total + size, count + 1
    return count


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, read by its catalog name.

    ``cluster`` names a column to sort stored rows by, such as an order year.  Rows are dealt out to files by a hash
    of their key; with ``buckets``, by one of the first key column, so that looking up a few keys reads a few buckets; with
    ``together``, by one of so many leading key columns, so that rows that share these lie together.  ``shown`` is an
    SQL condition on the rows that the catalog name offers; columns whose names begin with ``_`` are never
    offered.  Null keys are keys like any other.  One writer at a time.
    """

    name: str
    base: str
    keys: tuple[str, ...]
    cluster: str | None = None
    buckets: int | None = None
    shown: str | None = None
    together: int | None = None

    # --- state ---

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def state(self, spark: SparkSession) -> TableState:
        """The table's present state; an empty one before the first load."""
        if not self.exists(spark):
            return TableState()
        found = spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{_PROPERTY}')").first()
        return TableState.parse(found["value"])

    @property
    def _stored(self) -> str:
        """The catalog table that holds the rows of all sets."""
        return f"{self.name}_rows"

    @property
    def _dealt_by(self) -> list[str]:
        return list(self.keys[: 1 if self.buckets else self.together])

    @property
    def _extra(self) -> list[tuple[str, str]]:
        return [(LOAD, "int"), *([(BUCKET, "int")] if self.buckets else [])]

    def _select(self, state: TableState, sets: Sequence[ChangeSet]) -> str:
        """SQL for all rows of some sets."""
        names = _quoted([n for n, _ in (*state.columns, *self._extra)])
        among = ", ".join(f"'{s.name}'" for s in sets if s.rows)
        return f"SELECT {names} FROM {self._stored} WHERE " + (f"`{SET}` IN ({among})" if among else "false")

    def _merged(self, state: TableState, where: str = "true") -> str:
        """SQL for the latest row of every key, among the stored rows that meet ``where``."""
        rows = f"{self._select(state, state.sets)} AND {where}"
        if sum(s.rows > 0 for s in state.sets) < 2:
            return rows
        keys = [*self.keys, *([BUCKET] if self.buckets else [])]
        place = f"row_number() OVER (PARTITION BY {_quoted(keys)} ORDER BY `{LOAD}` DESC)"
        return f"SELECT * EXCEPT (`_place`) FROM (SELECT *, {place} AS `_place` FROM ({rows})) WHERE `_place` = 1"

    def _publish(self, spark: SparkSession, state: TableState) -> None:
        offered = [n for n, _ in state.columns if not n.startswith("_")]
        where = f" WHERE {self.shown}" if self.shown else ""
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('{_PROPERTY}' = '{state.dump()}') AS "
            f"SELECT {_quoted(offered)} FROM ({self._merged(state)}){where}"
        )

    # --- reading ---

    def read(self, spark: SparkSession, state: TableState | None = None) -> DataFrame:
        """All rows and columns, hidden ones included, as of ``state`` or now."""
        state = state or self.state(spark)
        return spark.sql(f"SELECT {_quoted([n for n, _ in state.columns])} FROM ({self._merged(state)})")

    def read_since(self, spark: SparkSession, column: str, value: int) -> DataFrame:
        """The rows whose ``column`` is at least ``value``, for a column that never falls when a row is replaced.

        A delivery number is such a column.  Files with smaller values only are skipped.
        """
        state = self.state(spark)
        return spark.sql(f"SELECT {_quoted([n for n, _ in state.columns])} FROM ({self._merged(state, f'`{column}` >= {value}')})")

    def read_changes(self, spark: SparkSession, before: TableState, after: TableState) -> DataFrame:
        """The rows, in their state ``after``, that loads since ``before`` wrote."""
        columns = _quoted([n for n, _ in after.columns])
        return spark.sql(f"SELECT {columns} FROM ({self._merged(after)}) WHERE `{LOAD}` > {before.number}")

    def difference(self, spark: SparkSession, before: TableState, after: TableState) -> DataFrame:
        """One row: offered rows ``inserted``, ``changed``, ``deleted`` and ``unchanged`` between two states.

        Rows are told apart by key.  A column that ``before`` lacks was NULL.  Only rows written since are compared.
        """
        then = replace(before, columns=after.columns)
        shown = F.coalesce(F.expr(self.shown), F.lit(False)) if self.shown else F.lit(True)
        offered = [n for n, _ in after.columns if not n.startswith("_")]
        side = lambda rows, name: rows.select(*[F.col(k).alias(f"{name}_{k}") for k in self.keys], shown.alias(f"{name}_shown"), F.struct(*offered).alias(name))
        new = side(self.read_changes(spark, before, after), "new")
        old = self.read(spark, then) if before.sets else self.read(spark, after).limit(0)
        same = reduce(and_, [F.col(f"new_{k}").eqNullSafe(F.col(f"old_{k}")) for k in self.keys])
        was, now = F.coalesce("old_shown", F.lit(False)), F.col("new_shown")
        differs = ~F.col("new").eqNullSafe(F.col("old"))
        counts = new.join(side(old, "old"), same, "left").agg(
            F.count_if(now & ~was).alias("inserted"), F.count_if(now & was & differs).alias("changed"), F.count_if(was & ~now).alias("deleted")
        )
        total = old.where(shown).agg(F.count("*").alias("total"))
        return counts.crossJoin(total).select(  # one row each
            "inserted", "changed", "deleted", (F.col("total") - F.col("changed") - F.col("deleted")).alias("unchanged")
        )

    def highest(self, spark: SparkSession, column: str) -> int:
        """The highest value of a column that rows keep for good, such as a surrogate key; 0 without rows."""
        state = self.state(spark)
        return spark.sql(f"SELECT coalesce(max(`{column}`), 0) FROM ({self._select(state, state.sets)})").first()[0]

    def rows_of(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """The stored rows whose first key column occurs in ``keys``; other buckets are not read."""
        first = self.keys[0]
        wanted = keys.select(F.col(first).alias("_wanted")).distinct()
        state = self.state(spark)
        stored = spark.sql(self._merged(state))
        if self.buckets:
            # At most one number per bucket reaches the driver.
            touched = [r[0] for r in wanted.select(self._bucket("_wanted")).distinct().collect()]
            stored = stored.where(F.col(BUCKET).isin(touched))
        return stored.join(wanted, F.col(first).eqNullSafe(F.col("_wanted")), "left_semi").select(*[n for n, _ in state.columns])

    def _bucket(self, column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    # --- writing ---

    def _prepare(self, spark: SparkSession, state: TableState) -> None:
        """Create the table of stored rows, or add the columns that are new."""
        columns = [*state.columns, *self._extra]
        if spark.catalog.tableExists(self._stored):
            widen_table(spark, self._stored, spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in columns)).schema)
            return
        order = f" SORTED BY (`{self.cluster}`)" if self.cluster else ""
        spark.sql(
            f"CREATE TABLE {self._stored} ({', '.join(f'`{n}` {t}' for n, t in columns)}, `{SET}` string) USING parquet "
            f"PARTITIONED BY (`{SET}`) CLUSTERED BY ({_quoted(self._dealt_by)}){order} INTO {state.dealt} BUCKETS LOCATION '{self.base}'"
        )

    def _write(self, rows: DataFrame, dealt: int) -> ChangeSet:
        """Store rows, with the number of their load, as one set; sorted so that scans can skip row groups."""
        spark, name = rows.sparkSession, f"s-{uuid.uuid4().hex[:12]}"
        if self.buckets:
            rows = rows.withColumn(BUCKET, self._bucket(self.keys[0]))
        rows = rows.repartition(dealt, *self._dealt_by).withColumn(SET, F.lit(name))
        rows.select(spark.table(self._stored).columns).write.insertInto(self._stored)
        # Counted in what was stored; Parquet footers answer this.
        return ChangeSet(name, spark.table(self._stored).where(F.col(SET) == name).count())

    def dealt(self, spark: SparkSession, expected: int = 0) -> int:
        """How many buckets the stored rows are dealt to, or will be by a first load of ``expected`` rows."""
        return self._dealt(spark, self.state(spark), expected)

    def _dealt(self, spark: SparkSession, state: TableState, expected: int) -> int:
        usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return state.dealt or self.buckets or max(usual, math.ceil(expected / ROWS_PER_BUCKET))

    def upsert(self, rows: DataFrame, load: str | None = None, expected: int = 0) -> TableState:
        """Add ``rows``, one per key, replacing stored rows of the same keys.

        Creates the table on the first load; new columns come last.  A load that names itself is done once:
        repeating the last ``load`` changes nothing.  If the caller knows about how many rows come, ``expected``
        gives a new table enough buckets for them.  Returns the new state.
        """
        spark = rows.sparkSession
        state = self.state(spark)
        if load is not None and load == state.load:
            return state
        known = {n.lower() for n, _ in state.columns}
        columns = state.columns + tuple((f.name, f.dataType.simpleString()) for f in rows.schema.fields if f.name.lower() not in known)
        given = {c.lower() for c in rows.columns}
        full = rows.select(*[(F.col(n) if n.lower() in given else F.lit(None)).cast(t).alias(n) for n, t in columns])
        number, dealt = state.number + 1, self._dealt(spark, state, expected)
        state = replace(state, columns=columns, load=load, number=number, dealt=dealt)
        self._prepare(spark, state)
        added = self._write(full.withColumn(LOAD, F.lit(number)), dealt)
        state = replace(state, written=state.written + added.rows)
        if added.rows or not state.sets:
            state = self._fold(spark, replace(state, sets=(*state.sets, added)))
        self._publish(spark, state)
        return state

    def _fold(self, spark: SparkSession, state: TableState) -> TableState:
        """Merge change sets where they have come to weigh twice as much as the base, or are too many."""
        base, changes = state.sets[0], state.sets[1:]
        if sum(s.rows for s in changes) >= 2 * max(1, base.rows):
            kept, merged = (), state.sets
        elif len(changes) > MOST_SETS:
            count = newest_of_similar_size([s.rows for s in changes])
            kept, merged = state.sets[:-count], changes[-count:]
        else:
            return state
        rows = spark.sql(self._merged(replace(state, sets=merged)))
        whole = self._write(rows, state.dealt)
        return replace(state, sets=(*kept, whole), written=state.written + whole.rows)

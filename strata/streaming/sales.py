"""Daily sales kept current while order lines stream in.

The stream keeps the state of every order line that counts at present, as a keyed table.  A newer state of
a line takes the old amount back and adds the new one, wherever they fall; an older state that arrives late
changes nothing.  No line is too late to count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.times import parse_order_time
from strata.operators.dedup import latest_per_key
from strata.session import ensure_checkpoint_dir
from strata.sources.keyed import KeyedTable
from strata.sources.tables import Lakehouse

LINE = ["order_id", "line_no"]
SEQUENCE = ["updated_at", "batch_id"]
GROUP = ["order_day", "currency"]
_SUMS = ["order_lines", "amounts", "cents"]


def sales_lines(orders: DataFrame) -> DataFrame:
    """What daily sales need of raw order lines: key, sequence, UTC day, currency and amount in cents."""
    return orders.select(
        *LINE,
        *SEQUENCE,
        parse_order_time("order_date").cast("date").alias("order_day"),
        F.upper(F.trim("currency")).alias("currency"),
        F.round(F.col("total_amount") * 100).cast("long").alias("cents"),
    )


@dataclass(frozen=True)
class DailySales:
    """The totals, the lines behind them and the stream's progress, kept in one lakehouse."""

    lake: Lakehouse

    def _table(self, name: str, keys: list[str], cluster: str | None = None) -> KeyedTable:
        return KeyedTable(self.lake.table("gold", name), self.lake.path("gold", name), tuple(keys), cluster=cluster)

    @property
    def lines(self) -> KeyedTable:
        return self._table("sales_lines", LINE, cluster="order_id")

    @property
    def sums(self) -> KeyedTable:
        return self._table("daily_sales", GROUP)

    def newer_lines(self, batch: DataFrame) -> DataFrame:
        """Lines of a batch in their latest state where it is newer than the stored one, kept in ``old``."""
        spark = batch.sparkSession
        latest = latest_per_key(sales_lines(batch), LINE, [F.col(c).desc_nulls_last() for c in SEQUENCE])
        if not self.lines.exists(spark):
            return latest.withColumn("old", F.lit(None).cast("struct<order_day: date, currency: string, cents: bigint>"))
        # Orders come about in order, so the range of their ids lets the scan skip most stored lines.
        low, high = batch.agg(F.min("order_id"), F.max("order_id")).first()
        stored = self.lines.read(spark).where(F.col("order_id").between(low, high) | F.col("order_id").isNull())
        old = stored.select(
            *[F.col(c).alias(f"old_{c}") for c in (*LINE, *SEQUENCE)], F.struct("order_day", "currency", "cents").alias("old")
        )
        # Plain equality joins stored lines where they are; lines that lack a part of their key are matched apart.
        whole, stored_whole = [F.col(f"{p}order_id").isNotNull() & F.col(f"{p}line_no").isNotNull() for p in ("", "old_")]
        equal = [F.col(k) == F.col(f"old_{k}") for k in LINE]
        alike = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in LINE]
        joined = latest.where(whole).join(old.where(stored_whole), equal, "left").unionByName(
            latest.where(~whole).join(old.where(~stored_whole), alike, "left")
        )
        newer = F.struct(*SEQUENCE) > F.struct(*[F.col(f"old_{c}").alias(c) for c in SEQUENCE])
        return joined.where(F.col("old").isNull() | newer).select(*latest.columns, "old")

    def apply(self, batch: DataFrame, number: int) -> None:
        """Count one micro-batch.

        Both tables remember the number of their last batch.  The totals change first, so a batch that broke
        off between them finds the old lines again, gets the same differences and leaves the totals alone.
        """
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        lines = self.newer_lines(batch).checkpoint()
        counted = lambda row, sign: F.struct(
            row["order_day"].alias("order_day"),
            row["currency"].alias("currency"),
            F.lit(sign).alias("order_lines"),
            F.when(row["cents"].isNull(), 0).otherwise(sign).alias("amounts"),
            (sign * F.coalesce(row["cents"], F.lit(0))).alias("cents"),
        )
        new = F.struct(*GROUP, "cents")
        sides = F.when(F.col("old").isNull(), F.array(counted(new, 1))).otherwise(F.array(counted(new, 1), counted(F.col("old"), -1)))
        parts = lines.select(F.inline(sides))
        if self.sums.exists(spark):
            changed = parts.select(*[F.col(c).alias(f"new_{c}") for c in GROUP]).distinct()
            same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in GROUP]
            parts = parts.unionByName(self.sums.read(spark).join(changed, same[0] & same[1], "left_semi"))
        sums = parts.groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in _SUMS])
        self.sums.upsert(sums, load=str(number))
        self.lines.upsert(lines.drop("old"), load=str(number))

    def update(self, orders: DataFrame) -> StreamingQuery:
        """Count everything that the stream ``orders`` holds now; a broken-off run continues where it was."""
        self.lake.create_layers(orders.sparkSession, ["gold"])
        query = (
            orders.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.lake.state("daily_sales"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def totals(self, spark: SparkSession) -> DataFrame:
        """Order lines and revenue per UTC order day and currency, as of the last finished micro-batch.

        ``revenue`` is null where no line has an amount.  Unreadable days and missing currencies are groups
        of their own.
        """
        revenue = F.when(F.col("amounts") > 0, F.col("cents") / 100)
        return spark.table(self.sums.name).where("order_lines > 0").select(*GROUP, "order_lines", revenue.alias("revenue"))

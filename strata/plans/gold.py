"""Gold layer: the customer dimension (type 1), the product history (type 2) and the order fact.

Loads are incremental: one run per delivery, each reading the stored gold table by
name and adding the rows that it changes (see :mod:`strata.sources.keyed`), so a load costs in
proportion to its delivery.  Which path a load takes -- create or merge -- depends only on whether the
table exists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.times import quarter_start_after
from strata.operators.dedup import (
    ORDER_LINE_KEY,
    dedup_order_lines,
    latest_per_key,
    latest_version_order,
    order_line_order,
)
from strata.operators.keys import assign_dense_keys
from strata.operators.quality import PRODUCT_RULES, all_rules_pass
from strata.operators.scd import current_versions, scd1_changes, scd2_history
from strata.sources.feeds import FEED_RANK, PRODUCT_TRACKED, product_tie_order
from strata.sources.keyed import KeyedTable, TableState
from strata.sources.tables import Lakehouse, publish, read_table
from strata.streaming.changes import HistorySpec, changed_history, history_table

CUSTOMER_DIM = "dimcustomers"
PRODUCT_DIM = "dim_products"
FACT = "factorders"
CUSTOMER_SK = "DimCustomerKey"
PRODUCT_SK = "dim_product_id"


# --- customer dimension (type 1) ---------------------------------------------------------


def customer_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(lake.table("gold", CUSTOMER_DIM), lake.path("gold", CUSTOMER_DIM), ("customer_id",))


def fact_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(lake.table("gold", FACT), lake.path("gold", FACT), tuple(ORDER_LINE_KEY), cluster="Year", together=2)


def load_customer_dimension(spark: SparkSession, lake: Lakehouse, silver_rows: DataFrame, run_ts: dt.datetime) -> TableState:
    """One type 1 load: the latest row per customer of this run, merged on customer_id.

    Rows of an earlier delivery than the stored one change nothing.
    """
    table = customer_table(lake)
    incoming = latest_per_key(silver_rows, ["customer_id"], latest_version_order())
    stored = table.read(spark) if table.exists(spark) else None
    highest = None if stored is None else table.highest(spark, CUSTOMER_SK)
    return table.upsert(scd1_changes(incoming, stored, "customer_id", CUSTOMER_SK, run_ts, highest, newer="batch_id"))


# --- product history (type 2) ------------------------------------------------------------


def product_history(changes: DataFrame, with_feed_rank: bool = False) -> DataFrame:
    """The product type 2 history from a product change log, rules applied first."""
    passing = changes.where(all_rules_pass(PRODUCT_RULES))
    return scd2_history(
        passing, ["product_id"], "updated_at", PRODUCT_TRACKED, product_tie_order(with_feed_rank)
    )


def product_spec() -> HistorySpec:
    """How product changes become the product history."""
    return HistorySpec(
        keys=["product_id"],
        sequence="updated_at",
        tracked=PRODUCT_TRACKED,
        tie_order=product_tie_order(True),
        derived={"discounted_price": F.col("price") * F.lit(0.90)},
    )


def product_table(lake: Lakehouse) -> KeyedTable:
    return history_table(lake.table("gold", PRODUCT_DIM), lake.path("gold", PRODUCT_DIM), product_spec())


def load_product_history(spark: SparkSession, lake: Lakehouse, changes: DataFrame) -> TableState:
    """Apply product changes, in :data:`RANKED_CHANGE_SCHEMA`, to the stored history; rules first."""
    table = product_table(lake)
    return table.upsert(changed_history(spark, table, changes.where(all_rules_pass(PRODUCT_RULES)), product_spec()))


def with_discount(history: DataFrame, discount: F.Column | None = None) -> DataFrame:
    """Add ``discounted_price`` (price times 0.90) before the validity columns."""
    price = discount if discount is not None else F.col("price") * F.lit(0.90)
    return history.select(
        "product_id", *PRODUCT_TRACKED, price.alias("discounted_price"), "valid_from", "valid_to", "is_current"
    )


def product_keys(history_or_changes: DataFrame) -> DataFrame:
    """Product ids that the product dimension knows, once each."""
    if "is_current" in history_or_changes.columns:
        return current_versions(history_or_changes).select(F.col("product_id").alias(PRODUCT_SK))
    passing = history_or_changes.where(all_rules_pass(PRODUCT_RULES))
    return passing.select(F.col("product_id").alias(PRODUCT_SK)).distinct()


# --- order fact -----------------------------------------------------------------------


def lookup_keys(lines: DataFrame, customer_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the customer key and the product key to order lines by two left lookups.

    Each dimension side holds one row per natural key, so no line is lost or multiplied,
    and an unknown or NULL id gives a NULL key; the natural ids stay beside the keys.
    Spark picks a broadcast only when the measured dimension size allows it, else a
    sort-merge join whose hot keys (the guest account, NULL ids) are split by adaptive
    skew handling.
    """
    cust = customer_dim.select(F.col("customer_id").alias("__cust_id"), CUSTOMER_SK)
    keyed = lines.join(cust, lines["customer_id"] == cust["__cust_id"], "left").drop("__cust_id")
    return keyed.join(products, keyed["product_id"] == products[PRODUCT_SK], "left")


def fact_rows(silver_orders: DataFrame, customer_dim: DataFrame, products: DataFrame, parts: int | None = None) -> DataFrame:
    """One fact row per order line key with both dimension keys, as :func:`lookup_keys` would attach them.

    Only ids meet the dimensions: each order's customer once, and the products of lines.  What they find, the
    customer keys and the few unknown products, joins the whole lines by order, as the fact stores them, so
    whole lines are moved once, into ``parts`` partitions if given, and sorted once.
    """
    order = ["order_id", "customer_id"]
    customers = silver_orders.select(*order).distinct().join(customer_dim.select("customer_id", CUSTOMER_SK), "customer_id")
    ids = silver_orders.select(*ORDER_LINE_KEY).where("product_id IS NOT NULL")
    unknown = ids.join(products, ids["product_id"] == products[PRODUCT_SK], "left_anti").withColumn("__unknown", F.col("product_id"))
    lines = silver_orders.withColumn("__line", F.lit(True))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [lines, customers, unknown])
    together = found.repartition(*([parts] if parts else []), *order)
    # What was found has no line, so it is set apart from the lines of its product.  The keys need no further sort.
    picked = dedup_order_lines(together, "__line")
    of_order = Window.partitionBy(*order)
    keys = {
        CUSTOMER_SK: F.max(CUSTOMER_SK).over(of_order),
        PRODUCT_SK: F.when(~F.array_contains(F.collect_set("__unknown").over(of_order), F.col("product_id")), F.col("product_id")),
    }
    return picked.withColumns(keys).where("__line").select(*silver_orders.columns, *keys)


def without_superseded(rows: DataFrame, stored: DataFrame, keys: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Incoming rows, less those whose key is stored from a later delivery already.

    A row that repeats its key's stored delivery keeps the stored values of the ``keep`` columns, so
    loading a delivery again changes nothing.
    """
    old = stored.select(*[F.col(k).alias(f"__{k}") for k in (*keys, "batch_id", *keep)])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    joined = rows.join(old, same, "left").where("__batch_id IS NULL OR __batch_id <= batch_id")
    again = F.coalesce(F.col("__batch_id") == F.col("batch_id"), F.lit(False))
    kept = {k: F.when(again, F.col(f"__{k}")).otherwise(F.col(k)) for k in keep}
    return joined.withColumns(kept).select(rows.columns) if keep else joined.select(rows.columns)


def load_fact(
    spark: SparkSession, lake: Lakehouse, silver_orders: DataFrame, customer_dim: DataFrame, products: DataFrame
) -> TableState:
    """Create the fact on the first load, merge later deliveries into it (NULL-safe keys).

    All order years of a load become visible together; years without a changed line are left alone.  Stored lines
    matter only if they came with the same or a later delivery, so a new delivery is not compared with any.
    """
    table = fact_table(lake)
    earliest, count = silver_orders.agg(F.min("batch_id"), F.count("*")).first()
    rows = fact_rows(silver_orders, customer_dim, products, table.dealt(spark, count))
    if earliest is not None and table.exists(spark):
        stored = table.read_since(spark, "batch_id", earliest)
        if not stored.isEmpty():
            rows = without_superseded(rows, stored, ORDER_LINE_KEY, keep=(CUSTOMER_SK, PRODUCT_SK))
    return table.upsert(rows, expected=count)


def read_fact(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_table(spark, lake.table("gold", FACT))


def repair_fact_keys(spark: SparkSession, lake: Lakehouse, customer_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Fill the fact's missing keys whose customer or product has arrived since; return the rows that gained one.

    Keys already held stay.  The repaired rows are stored first, and then merged into the
    fact; a second repair finds nothing.
    """
    table, repairs = fact_table(lake), lake.table("gold", "fact_repairs")
    fact = table.read(spark)
    lacking = fact.where(F.col(CUSTOMER_SK).isNull() | F.col(PRODUCT_SK).isNull())
    held = {k: F.col(f"__{k}") for k in (CUSTOMER_SK, PRODUCT_SK)}
    found = lookup_keys(lacking.withColumnsRenamed({k: f"__{k}" for k in held}), customer_dim, products)
    gained = {
        "customer_repaired": held[CUSTOMER_SK].isNull() & F.col(CUSTOMER_SK).isNotNull(),
        "product_repaired": held[PRODUCT_SK].isNull() & F.col(PRODUCT_SK).isNotNull(),
    }
    flagged = found.withColumns(gained).where("customer_repaired OR product_repaired")
    repaired = flagged.withColumns({k: F.coalesce(old, k) for k, old in held.items()})
    publish(spark, repaired.select(*fact.columns, *gained), repairs, lake.path("gold", "fact_repairs"))
    stored = read_table(spark, repairs)
    table.upsert(stored.select(fact.columns))
    return stored.select(*ORDER_LINE_KEY, CUSTOMER_SK, PRODUCT_SK, *gained)


def changed_years(spark: SparkSession, lake: Lakehouse, before: TableState, after: TableState, delivery: int) -> DataFrame:
    """The order years in which a fact load placed or replaced a line, with their rows before and after it."""
    table = fact_table(lake)
    written, old, new = table.read_changes(spark, before, after), table.read(spark, before), table.read(spark, after)
    # Grouped by key, as both are stored, instead of joined: that moves no row.
    sides = [rows.select(*ORDER_LINE_KEY, "Year", F.lit(new).alias("__new")) for rows, new in ((old, False), (written, True))]
    again = F.max("__new").over(Window.partitionBy(*ORDER_LINE_KEY))
    replaced = sides[0].unionByName(sides[1]).withColumn("__again", again).where("__again AND NOT __new")
    per_year = reduce(
        DataFrame.unionByName,
        [
            rows.groupBy("Year").agg(*[(F.count("*") if kind == name else F.lit(0)).cast("long").alias(name) for name in _YEAR_COUNTS])
            for kind, rows in (
                ("rows_before", old), ("rows_after", new), ("rows_merged", new.where(F.col("batch_id") == delivery)),
                ("touched", written), ("touched", replaced),
            )
        ],
    )
    sums = per_year.groupBy("Year").agg(*[F.sum(name).alias(name) for name in _YEAR_COUNTS])
    return sums.where("touched > 0").select(F.lit(delivery).alias("batch_id"), "Year", *_YEAR_COUNTS[:3])


_YEAR_COUNTS = ["rows_before", "rows_after", "rows_merged", "touched"]


# --- delivery replay ------------------------------------------------------------------


@dataclass(frozen=True)
class Schedule:
    """Which deliveries each load takes: a first load up to ``initial_through``, then one
    load per later delivery up to ``last``.  Each load runs at the start of the quarter
    after its last delivery."""

    initial_through: int = 8
    last: int = 16

    def runs(self) -> list[tuple[F.Column, int]]:
        first = (F.col("batch_id") <= self.initial_through, self.initial_through)
        return [first] + [(F.col("batch_id") == b, b) for b in range(self.initial_through + 1, self.last + 1)]

    def loads(self, deliveries: Iterable[int]) -> list[tuple[int, list[int]]]:
        """The loads for the deliveries at hand: the last delivery of each load, and those it takes."""
        known = sorted(deliveries)
        first = [b for b in known if b <= self.initial_through]
        later = [(b, [b]) for b in known if b > self.initial_through]
        return ([(self.initial_through, first)] if first else []) + later

    def run_ts(self, delivery: int) -> dt.datetime:
        return quarter_start_after(delivery)


def replay_customer_dimension(
    spark: SparkSession, lake: Lakehouse, silver_customers: DataFrame, schedule: Schedule, through: int | None = None
) -> None:
    """Run the customer dimension load for each scheduled delivery, up to ``through``."""
    lake.create_layers(spark, ["gold"])
    for rows, delivery in schedule.runs():
        if through is not None and delivery > through:
            break
        load_customer_dimension(spark, lake, silver_customers.where(rows), schedule.run_ts(delivery))


def replay_star(
    spark: SparkSession,
    lake: Lakehouse,
    silver_customers: DataFrame,
    silver_orders: DataFrame,
    product_changes: DataFrame,
    schedule: Schedule,
    through: int | None = None,
    after_load: Callable[[int], None] | None = None,
) -> None:
    """Load the customer dimension and the order fact delivery by delivery.

    For each run the customer dimension is loaded first; the fact then looks up keys in
    the dimension as it stands after that run, and product keys among products known up
    to that delivery.  ``after_load`` is called with each delivery once it is loaded.
    """
    lake.create_layers(spark, ["gold"])
    dim_name = lake.table("gold", CUSTOMER_DIM)
    for rows, delivery in schedule.runs():
        if through is not None and delivery > through:
            break
        load_customer_dimension(spark, lake, silver_customers.where(rows), schedule.run_ts(delivery))
        known_products = product_keys(product_changes.where(F.col("batch_id") <= delivery))
        load_fact(spark, lake, silver_orders.where(rows), read_table(spark, dim_name), known_products)
        if after_load is not None:
            after_load(delivery)


# --- one-pass rebuild ---------------------------------------------------------------


def _load_of(schedule: Schedule) -> F.Column:
    """The scheduled load that takes a row: the first load up to ``initial_through``,
    then one load per delivery."""
    return F.greatest(F.col("batch_id"), F.lit(schedule.initial_through))


def _load_ts(load: F.Column) -> F.Column:
    """Start of the quarter after delivery ``load`` (the load's run time), as a UTC timestamp."""
    return F.add_months(F.lit("2021-01-01").cast("date"), load * 3).cast("timestamp")


def finished_customers(silver_customers: DataFrame, schedule: Schedule) -> DataFrame:
    """The customers that the dimension holds after every scheduled load, without surrogate keys.

    Attributes are those of a customer's latest row in the last load that carried it; ``create_date`` and
    ``update_date`` are the run times of the first and the last such load.
    """
    rows = silver_customers.where(F.col("batch_id") <= schedule.last).withColumn("__load", _load_of(schedule))
    picked = latest_per_key(rows, ["customer_id"], [F.col("__load").desc(), *latest_version_order()])
    first = rows.groupBy(F.col("customer_id").alias("__cid")).agg(F.min("__load").alias("__first"))
    attrs = [c for c in silver_customers.columns if c != "customer_id"]
    return picked.join(first, picked["customer_id"] == first["__cid"]).select(
        "customer_id", *attrs, _load_ts(F.col("__first")).alias("create_date"), _load_ts(F.col("__load")).alias("update_date")
    )


def rebuild_customer_dimension(silver_customers: DataFrame, schedule: Schedule) -> DataFrame:
    """The customer dimension after every scheduled load, computed in one pass.

    Equal to replaying the loads: a customer's key follows the order of (first load that
    carried it, customer_id).  One deduplication shuffle, one small aggregate and one numbering, instead
    of one full merge per delivery -- the way to rebuild the table from history.
    """
    customers = finished_customers(silver_customers, schedule)
    return assign_dense_keys(customers, ["create_date", "customer_id"], CUSTOMER_SK, 0).select(CUSTOMER_SK, *customers.columns)


def finished_products(product_changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Each product's current tracked values, with ``first_load``: the load from which the fact knows it.

    The current version of a product holds the values of its latest change, so no history is built.
    """
    passing = product_changes.where(all_rules_pass(PRODUCT_RULES))
    latest = latest_per_key(passing, ["product_id"], [F.col("updated_at").desc(), *product_tie_order(FEED_RANK in passing.columns)])
    known = passing.where(F.col("batch_id") <= schedule.last)
    first = known.groupBy(F.col("product_id").alias("__pid")).agg(F.min(_load_of(schedule)).alias("first_load"))
    return latest.join(first, latest["product_id"] == first["__pid"]).select("product_id", *PRODUCT_TRACKED, "first_load")


def finished_lines(silver_orders: DataFrame, schedule: Schedule) -> DataFrame:
    """The order lines that the fact holds after every scheduled load, with their load in ``__load``."""
    lines = silver_orders.where(F.col("batch_id") <= schedule.last).withColumn("__load", _load_of(schedule))
    return latest_per_key(lines, ORDER_LINE_KEY, [F.col("__load").desc(), *order_line_order()])


def lines_with(
    silver_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    schedule: Schedule,
    of_customer: Mapping[str, str],
    of_product: Mapping[str, str],
) -> DataFrame:
    """The finished fact's lines with columns of their customer and product, each dimension joined once.

    ``of_customer`` and ``of_product`` map new names to columns.  They are NULL where the fact has no key: for a customer
    created after the line's load, or a product first delivered after it.
    """
    picked = finished_lines(silver_orders, schedule)
    cust = customers.select(
        F.col("customer_id").alias("__cid"), F.col("create_date").alias("__created"), *[F.col(c).alias(f"__{n}") for n, c in of_customer.items()]
    )
    prod = products.select(
        F.col("product_id").alias("__pid"), F.col("first_load").alias("__pfirst"), *[F.col(c).alias(f"__{n}") for n, c in of_product.items()]
    )
    lines = picked.join(cust, picked["customer_id"] == cust["__cid"], "left").join(prod, picked["product_id"] == prod["__pid"], "left")
    return lines.select(
        *silver_orders.columns,
        *[F.when(F.col("__created") <= _load_ts(F.col("__load")), F.col(f"__{n}")).alias(n) for n in of_customer],
        *[F.when(F.col("__pfirst") <= F.col("__load"), F.col(f"__{n}")).alias(n) for n in of_product],
    )


def rebuild_fact(
    silver_orders: DataFrame, customer_dim: DataFrame, product_changes: DataFrame, schedule: Schedule
) -> DataFrame:
    """The order fact after every scheduled load, computed in one pass.

    Each (order_id, customer_id, product_id) keeps its row from the last load that
    carried it (chosen within that load as a load would choose it); its keys are those
    known at that load: the customer's key when the customer was created in the
    dimension at or before that load's run, the product id once a rule-passing row of
    the product has been delivered.
    """
    passing = product_changes.where(all_rules_pass(PRODUCT_RULES) & (F.col("batch_id") <= schedule.last))
    first = passing.groupBy("product_id").agg(F.min(_load_of(schedule)).alias("first_load"))
    return lines_with(silver_orders, customer_dim, first, schedule, {CUSTOMER_SK: CUSTOMER_SK}, {PRODUCT_SK: "product_id"})

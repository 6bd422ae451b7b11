"""Retail jobs with one entry point each: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is the folder holding the delivered feeds (see
:mod:`strata.sources.feeds`).  Jobs that store tables put them in a fresh lakehouse
below the session's shared checkpoint folder, under their own catalog namespace, so
runs never see each other's tables.  Every job works on whole feeds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.catalog import define_discount_function, discount_call, register_upper_function
from strata.functions.text import email_domain, full_name
from strata.functions.times import order_year, parse_order_time
from strata.operators.columns import drop_columns, rename_columns, select_alias
from strata.operators.conform import conform
from strata.operators.dedup import dedup_order_lines, latest_per_key, latest_version_order
from strata.operators.quality import PRODUCT_RULES, expect_all_or_drop, rule_failure_counts
from strata.operators.ranking import dense_rank_by, group_ranks, rank_by, row_number_by
from strata.plans import gold, reports, silver
from strata.session import fresh_dir, fresh_namespace, use_utc
from strata.sources import feeds
from strata.sources.keyed import TableState
from strata.sources.tables import Lakehouse, read_table, record_failures, save_as_table

FREE_MAIL_HOSTS = ["quickmail.example", "postbox.example", "webmail.example"]

ORDER_RANK_COLUMNS = ["order_id", "line_no", "updated_at", "batch_id", "Year", "total_amount"]


def _lakehouse(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(fresh_dir(spark, purpose), fresh_namespace(purpose))


def _silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.customers(feeds.read_feed(spark, source_dir, feeds.CUSTOMERS))


def _silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return silver.orders(feeds.read_feed(spark, source_dir, feeds.ORDERS))


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feed as stored, read with the files' own schema."""
    from strata.sources.tables import read_parquet

    return read_parquet(spark, feeds.feed_path(source_dir, feeds.CUSTOMERS))


# --- customers -------------------------------------------------------------------------


def customers_per_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per mail domain (every delivered row counts)."""
    return reports.count_per_domain(_silver_customers(spark, source_dir))


def sort_domains_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mail domains by customer rows, largest first, with their position."""
    return reports.positioned(customers_per_domain(spark, source_dir), "total_customers")


def email_domain_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with its mail domain."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS)
    return df.select("customer_id", "updated_at", "batch_id", "email", email_domain("email").alias("domain"))


def full_name_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with its full name."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS)
    return df.select(
        "customer_id", "updated_at", "batch_id", "first_name", "last_name", full_name("first_name", "last_name").alias("fullname")
    )


def filter_by_domain(spark: SparkSession, source_dir: str, hosts: list[str] | None = None) -> DataFrame:
    """Customer rows of each free-mail host, compared exactly, labelled by host."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS).withColumn("domain", email_domain("email"))
    hosts = hosts or FREE_MAIL_HOSTS
    # One scan: a row matches at most one host, so an IN filter labelled by its own
    # domain equals the union of one exact filter per host.
    return df.where(F.col("domain").isin(hosts)).select(
        F.col("domain").alias("filter_domain"), "customer_id", "email", "domain", "updated_at", "batch_id"
    )


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivered version of every customer."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS)
    return latest_per_key(df, ["customer_id"], latest_version_order())


def drop_name_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows without name parts (and without a rescued column, if any)."""
    return drop_columns(feeds.read_feed(spark, source_dir, feeds.CUSTOMERS), "first_name", "last_name", "_rescued_data")


def rename_for_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with ``old_`` names on the columns a stored-row join compares."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS)
    return rename_columns(
        df, {"customer_id": "old_customer_id", "updated_at": "old_updated_at", "batch_id": "old_batch_id"}
    )


def empty_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """A typed zero-row stand-in for a customer dimension that does not exist yet."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS)
    return df.select(
        F.lit(None).cast("bigint").alias(gold.CUSTOMER_SK),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("timestamp").alias("create_date"),
        F.lit(None).cast("timestamp").alias("update_date"),
    ).limit(0)


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers conformed to a declared schema: dated signup, region default, one row each."""
    df = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS)
    declared = T.StructType(
        [T.StructField(f.name, T.DateType() if f.name == "signup_date" else f.dataType) for f in df.schema.fields]
    )
    return conform(
        df,
        declared,
        keys=["customer_id"],
        order=latest_version_order(),
        defaults={"region_id": 0},
        required=["customer_id"],
    )


# --- products --------------------------------------------------------------------------


def _products_view(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    df = feeds.read_feed(spark, source_dir, feeds.PRODUCTS)
    df.createOrReplaceTempView(view)
    return df


def sql_udf_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Define the catalog discount function and call it from SQL."""
    ns = fresh_namespace("udf")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}bronze")
    fn = define_discount_function(spark, f"{ns}bronze.discount_func")
    view = f"{ns}products"
    _products_view(spark, source_dir, view)
    return spark.sql(f"SELECT product_id, price, {fn}(price) AS discounted_price FROM {view}")


def sql_udf_in_dataframe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row with ``discounted_price`` from the catalog function."""
    ns = fresh_namespace("udf")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}bronze")
    fn = define_discount_function(spark, f"{ns}bronze.discount_func")
    return feeds.read_feed(spark, source_dir, feeds.PRODUCTS).withColumn("discounted_price", discount_call(fn))


def python_udf_upper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper-case brands through a registered Python function called from SQL."""
    ns = fresh_namespace("udf")
    fn = register_upper_function(spark, f"{ns}uppercase_func")
    view = f"{ns}products"
    _products_view(spark, source_dir, view)
    return spark.sql(f"SELECT product_id, brand, {fn}(brand) AS brand_upper FROM {view}")


def select_alias_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows as a lookup side: ``dim_product_id``, name and price."""
    df = feeds.read_feed(spark, source_dir, feeds.PRODUCTS)
    return select_alias(df, {"product_id": "dim_product_id", "product_name": "product_name", "price": "price"})


def temp_view_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products exposed as the session view ``products`` and queried with SQL."""
    _products_view(spark, source_dir, "products")
    return spark.sql("SELECT product_id, brand, price FROM products")


def _silver_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.product_changes(spark, source_dir)


def expect_all_or_drop_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows passing both product rules; the table ``product_failures`` keeps what each rule rejected."""
    rows = _silver_product_rows(spark, source_dir)
    counts = {r.rule: r.failed_rows for r in rule_failure_counts(rows, PRODUCT_RULES).collect()}
    lake = _lakehouse(spark, "expect_all_or_drop")
    lake.create_layers(spark, ["silver"])
    failures = {rule: counts[rule] for rule in PRODUCT_RULES}
    record_failures(spark, failures, lake.table("silver", "product_failures"), lake.path("silver", "product_failures"))
    return expect_all_or_drop(rows, PRODUCT_RULES).select("product_id", "product_name", "brand", "updated_at", "batch_id")


def quality_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each product rule rejected, and how many passed both."""
    return rule_failure_counts(_silver_product_rows(spark, source_dir), PRODUCT_RULES)


def save_as_table_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the later product layout to a folder and register it in one step."""
    lake = _lakehouse(spark, "save_as_table")
    lake.create_layers(spark, ["bronze"])
    name, path = lake.table("bronze", "products_v2"), lake.path("bronze", "products_v2")
    save_as_table(feeds.read_feed(spark, source_dir, feeds.PRODUCTS_V2), name, path)
    return read_table(spark, name)


def scd2_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product type 2 history from both product feeds, built in one batch."""
    return gold.product_history(feeds.product_changes(spark, source_dir, with_feed_rank=True), with_feed_rank=True)


def current_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every product."""
    history = scd2_apply_changes(spark, source_dir)
    return history.where(F.col("is_current")).select("product_id", *feeds.PRODUCT_TRACKED, "valid_from")


# --- orders ----------------------------------------------------------------------------


def star_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its customer key and product key looked up.

    The customer dimension keys every delivered customer id 1, 2, 3 in id order; the
    product dimension holds each product with a rule-passing row, once however many
    versions it has.
    """
    from strata.operators.keys import assign_dense_keys

    ids = feeds.read_feed(spark, source_dir, feeds.CUSTOMERS).select("customer_id").distinct()
    customers = assign_dense_keys(ids, ["customer_id"], gold.CUSTOMER_SK, 0)
    products = gold.product_keys(feeds.product_changes(spark, source_dir))
    lines = feeds.read_feed(spark, source_dir, feeds.ORDERS).select(
        "order_id", "line_no", "updated_at", "batch_id", "customer_id", "product_id"
    )
    return gold.lookup_keys(lines, customers, products)


def dedup_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One order line per (order, customer, product), the latest and largest."""
    return dedup_order_lines(feeds.read_feed(spark, source_dir, feeds.ORDERS))


def derive_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with ``order_date`` parsed in place and ``Year`` appended."""
    return _silver_orders(spark, source_dir)


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-time text beside its parsed timestamp."""
    use_utc(spark)
    df = feeds.read_feed(spark, source_dir, feeds.ORDERS)
    return df.select("order_id", "line_no", "updated_at", "batch_id", "order_date", parse_order_time("order_date").alias("order_ts"))


def order_year_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the calendar year of their order time."""
    use_utc(spark)
    df = feeds.read_feed(spark, source_dir, feeds.ORDERS)
    return df.select("order_id", "line_no", "updated_at", "batch_id", order_year(parse_order_time("order_date")).alias("Year"))


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of rows in silver orders."""
    return silver.silver_row_count(_silver_orders(spark, source_dir))


def window_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their dense rank by amount within the order year."""
    df = _silver_orders(spark, source_dir).select(*ORDER_RANK_COLUMNS).transform(dense_rank_by())
    return df.select(*ORDER_RANK_COLUMNS, "flag")


def window_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their rank by amount within the order year."""
    df = _silver_orders(spark, source_dir).select(*ORDER_RANK_COLUMNS).transform(rank_by())
    return df.select(*ORDER_RANK_COLUMNS, "rank_flag")


def window_row_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines numbered by amount within the order year, ties broken."""
    df = _silver_orders(spark, source_dir).select(*ORDER_RANK_COLUMNS).transform(row_number_by(name="row_flag"))
    return df.select(*ORDER_RANK_COLUMNS, "row_flag")


def window_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All three ranks of silver orders by amount within the order year, in one pass."""
    df = _silver_orders(spark, source_dir).select(*ORDER_RANK_COLUMNS).transform(group_ranks())
    return df.select(*ORDER_RANK_COLUMNS, "flag", "rank_flag", "row_number")


def top_orders_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's ten largest order lines in their latest state."""
    return reports.top_lines_per_year(_silver_orders(spark, source_dir), 10)


# --- gold ------------------------------------------------------------------------------


def _replayed_star(
    spark: SparkSession,
    source_dir: str,
    purpose: str,
    through: int | None = None,
    after_load: Callable[[Lakehouse, int], None] | None = None,
) -> Lakehouse:
    use_utc(spark)
    lake = _lakehouse(spark, purpose)
    gold.replay_star(
        spark,
        lake,
        _silver_customers(spark, source_dir),
        _silver_orders(spark, source_dir),
        feeds.product_changes(spark, source_dir),
        gold.Schedule(),
        through=through,
        after_load=partial(after_load, lake) if after_load else None,
    )
    return lake


def _replayed_customers(spark: SparkSession, source_dir: str, purpose: str, through: int | None = None) -> Lakehouse:
    use_utc(spark)
    lake = _lakehouse(spark, purpose)
    gold.replay_customer_dimension(spark, lake, _silver_customers(spark, source_dir), gold.Schedule(), through=through)
    return lake


def dim_customers_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after its first load (the first two years of deliveries)."""
    lake = _replayed_customers(spark, source_dir, "dim_customers_initial", through=gold.Schedule().initial_through)
    return read_table(spark, lake.table("gold", gold.CUSTOMER_DIM))


def dim_customers_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after one type 1 load per delivery."""
    lake = _replayed_customers(spark, source_dir, "dim_customers_scd1")
    return read_table(spark, lake.table("gold", gold.CUSTOMER_DIM))


def _rebuilt_star(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The customer dimension and the order fact after every scheduled load, rebuilt in one pass."""
    use_utc(spark)
    schedule = gold.Schedule()
    dim = gold.rebuild_customer_dimension(_silver_customers(spark, source_dir), schedule)
    fact = gold.rebuild_fact(_silver_orders(spark, source_dir), dim, feeds.product_changes(spark, source_dir), schedule)
    return dim, fact


def _described_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finished fact's lines with their customer's ``domain`` and ``region_id`` and their product's ``brand``."""
    use_utc(spark)
    schedule = gold.Schedule()
    customers = gold.finished_customers(_silver_customers(spark, source_dir), schedule)
    products = gold.finished_products(feeds.product_changes(spark, source_dir, with_feed_rank=True), schedule)
    of_customer = {"domain": "domain", "region_id": "region_id"}
    return gold.lines_with(_silver_orders(spark, source_dir), customers, products, schedule, of_customer, {"brand": "brand"})


def dim_customers_per_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the finished dimension per mail domain, largest first."""
    dim, _ = _rebuilt_star(spark, source_dir)
    counts = dim.groupBy("domain").agg(F.count(F.lit(1)).alias("customers"))
    return reports.positioned(counts, "customers")


def fact_orders_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact after its first load."""
    lake = _replayed_star(spark, source_dir, "fact_orders_initial", through=gold.Schedule().initial_through)
    return gold.read_fact(spark, lake)


def fact_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact after merging every later delivery."""
    lake = _replayed_star(spark, source_dir, "fact_orders_upsert")
    return gold.read_fact(spark, lake)


def star_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and revenue by year, mail domain and brand over the finished star."""
    return reports.revenue_per(_described_lines(spark, source_dir), "Year", "domain", "brand")


def fact_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows lacking a customer or product key."""
    _, fact = _rebuilt_star(spark, source_dir)
    return reports.orphan_fact_rows(fact)


def delivery_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order delivery: lines, exact repeats, unchanged re-sends, late lines, unreadable times."""
    use_utc(spark)
    return reports.delivery_quality(feeds.read_feed(spark, source_dir, feeds.ORDERS))


def region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and revenue by order year and sales region over the finished star."""
    return reports.region_revenue(_described_lines(spark, source_dir), feeds.read_feed(spark, source_dir, feeds.REGIONS))


CUSTOMER_TRACKED = ["email", "phone", "segment", "region_id", "city", "address", "signup_date", "domain", "fullname"]


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """A type 2 history of customer records: a version wherever a delivered attribute changes.

    Complements the type 1 dimension, which keeps only the latest attributes: here a
    customer's earlier mail address, segment or region stay visible with their validity.
    """
    from strata.operators.scd import scd2_history

    rows = _silver_customers(spark, source_dir)
    tie = [F.col("batch_id").desc(), *[F.col(c).asc_nulls_last() for c in CUSTOMER_TRACKED]]
    return scd2_history(rows, ["customer_id"], "updated_at", CUSTOMER_TRACKED, tie)


def product_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line of the finished fact with the product version and price valid at its order time."""
    return reports.price_as_of_order(_finished_lines(spark, source_dir), scd2_apply_changes(spark, source_dir))


def fact_key_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that gain a key because their customer or product arrived after the order."""
    lake = _replayed_star(spark, source_dir, "fact_key_repair")
    customers = read_table(spark, lake.table("gold", gold.CUSTOMER_DIM))
    return gold.repair_fact_keys(spark, lake, customers, gold.product_keys(feeds.product_changes(spark, source_dir)))


def fact_partitions_touched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order years that each delivery's fact merge rewrote, with their rows before and after."""
    states: dict[int, TableState] = {}

    def remember(lake: Lakehouse, delivery: int) -> None:
        states[delivery] = gold.fact_table(lake).state(spark)

    lake = _replayed_star(spark, source_dir, "fact_partitions", after_load=remember)
    loads = sorted(states)
    # One delivery after the other: together, each task would hold buffers for all of them.
    changes = [gold.changed_years(spark, lake, states[a], states[b], b).checkpoint() for a, b in zip(loads, loads[1:])]
    return reduce(DataFrame.unionByName, changes)


def _finished_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order lines of the finished fact; reports that use no dimension key need no lookups."""
    return gold.finished_lines(_silver_orders(spark, source_dir), gold.Schedule())


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each starting quarter order again in later quarters."""
    return reports.customer_retention(_finished_lines(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance."""
    return reports.products_bought_together(_finished_lines(spark, source_dir))


def rejected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values the source systems sent that the layers drop, blank out or set aside."""
    use_utc(spark)
    names = (feeds.ORDERS, feeds.PRODUCTS, feeds.PRODUCTS_V2, feeds.CUSTOMERS)
    return reports.rejected_values(*[feeds.read_feed(spark, source_dir, name) for name in names])


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines on which the finished fact and the source's latest state differ, with the cause."""
    return reports.fact_differences(_silver_orders(spark, source_dir), _finished_lines(spark, source_dir))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order quarter and currency as it stood after every delivery, and why it changed."""
    return reports.revenue_restatements(_silver_orders(spark, source_dir))
